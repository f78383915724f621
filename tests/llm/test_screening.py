"""Test that Bloom-filtered joins match plain joins at any level of filter saturation."""

from __future__ import annotations

import pytest

from tasteloom.llm import screening
from tests.frames import to_sorted_tuples
from tests.sessions import LARGE_SCALE_CONFIG, get_executed_plan, settings


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("nullif(id, 1) AS key", "string(id) AS text")


@pytest.fixture
def few(spark):
    return spark.range(0, 20_000, 10).selectExpr("id AS key", "-id AS mark")


@pytest.mark.parametrize("most_words", [screening.MOST_WORDS, 200, 1])
def test_join_results_are_independent_of_filter_size(
    rows, few, monkeypatch, most_words
):
    monkeypatch.setattr(screening, "MOST_WORDS", most_words)
    assert to_sorted_tuples(
        screening.bloom_anti_join(rows, few, "key")
    ) == to_sorted_tuples(rows.join(few, "key", "left_anti"))
    assert to_sorted_tuples(
        screening.bloom_left_join(rows, few, "key")
    ) == to_sorted_tuples(rows.join(few, "key", "left"))


def test_semi_join_has_few_false_positives_and_none_for_empty_filter(
    rows, few, monkeypatch
):
    monkeypatch.setattr(screening, "FEWEST_WORDS", 1)
    assert 2000 <= screening.bloom_semi_join(rows, few, "key").count() <= 2200
    assert screening.bloom_semi_join(rows, few.limit(0), "key").isEmpty()


def test_exceeding_filter_capacity_skips_broadcast_and_second_scan(
    spark, rows, few, monkeypatch
):
    monkeypatch.setattr(screening, "MOST_WORDS", 1)
    with settings(spark, LARGE_SCALE_CONFIG):
        plan = get_executed_plan(screening.bloom_anti_join(rows, few, "key"))
    assert "Broadcast" not in plan and "Union" not in plan
