from __future__ import annotations

import pytest

from tasteloom.models.factor_training import read_losses
from tasteloom.models.gradient_factors import BiasedSGD


@pytest.mark.parametrize(
    ("options", "versions"),
    [({}, [1, 3, 4, 5]), ({"keep_epochs": True}, [1, 2, 3, 4, 5])],
)
def test_old_checkpoints_are_pruned_unless_keep_epochs_and_losses_are_retained(
    spark, output, options, versions
):
    ratings = spark.range(60).selectExpr(
        "id % 10 AS user_id", "id % 7 AS movie_id", "int(1 + id % 4) AS rating"
    )
    BiasedSGD(rank=2, max_epochs=4).fit(ratings, output, **options)
    assert (
        output.table("factors").versions() == versions
        and read_losses(output).count() == 4
    )
