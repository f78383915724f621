from __future__ import annotations

from tasteloom.models.implicit_als import ImplicitALS
from tasteloom.sources.store import CheckpointTable


def test_long_fit_retains_only_latest_checkpoints(spark, output):
    pairs = spark.range(30).selectExpr(
        "id % 10 AS who", "id % 7 AS what", "1 AS weight"
    )
    learner = ImplicitALS(rank=2, iterations=5, iterations_per_save=1)
    assert (
        learner.fit_vectors(pairs, {"member": "who", "song": "what"}, output).count()
        == 17
    )
    assert sorted((output / "iterations").names()) == [
        "version=3",
        "version=4",
        "version=5",
    ]
    assert len(output.table("iterations").notes()["log"]) == 5


def test_checkpoints_from_previous_run_are_never_pruned(spark, output):
    CheckpointTable(output).advance(spark.range(1))
    resumed_table = CheckpointTable(output)
    for num_rows in range(2, 6):
        resumed_table.advance(spark.range(num_rows))
    assert resumed_table.versions() == [1, 3, 4, 5] and (
        resumed_table.read(1).count(),
        resumed_table.read().count(),
    ) == (1, 5)
