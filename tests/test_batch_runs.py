from __future__ import annotations

from pathlib import Path

import pytest

from tasteloom import cli
from tasteloom.plans import batch_runs
from tasteloom.plans.factorization import LEARNERS
from tests.frames import to_sorted_tuples


def stop(*_):
    raise InterruptedError


def find_rewritten_tables(folder) -> list[Path]:
    return [
        path
        for path in Path(folder.path).rglob("version=2")
        if path.parent.name != "factors"
    ]


def test_cli_runs_job_with_setting_overrides(spark, small_dir, output):
    cli.main(
        ["song_length_frequency_histogram", small_dir, output.path, "--set", "bins=3"]
    )
    assert to_sorted_tuples(output.table("result").read().select("bin")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_override_setting_handles_nested_mappings_and_dataclasses():
    updated = cli.override_setting(
        {"learners": LEARNERS}, ["learners", "bpr", "rank"], "32"
    )
    assert (
        updated["learners"]["bpr"].rank,
        updated["learners"]["warp"].rank,
        LEARNERS["bpr"].rank,
    ) == (32, 64, 64)
    assert (
        cli.override_setting(
            batch_runs.MusicRunConfig(), ["files", "plays"], "log.csv"
        ).files.plays
        == "log.csv"
    )
    with pytest.raises(ValueError, match="no setting 'depth'"):
        cli.override_setting(LEARNERS, ["bpr", "depth"], "3")
