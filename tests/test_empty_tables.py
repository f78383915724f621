"""Test that fitting, sampling and layout jobs return empty results for empty input tables instead of failing."""

from __future__ import annotations

import pytest

from tasteloom.plans import embeddings, ranking
from tasteloom.sources.tables import SCHEMAS
from tests import tables
from tests.frames import to_sorted_tuples


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


def test_builtin_estimator_has_null_auc_on_empty_input(spark, empty_dir):
    assert (
        to_sorted_tuples(
            ranking.linear_model_cross_validation(spark, empty_dir).drop("split")
        )
        == [(0, None)] * 6
    )
