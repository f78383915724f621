"""Helpers for configuring and inspecting the shared test SparkSession."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tasteloom.session import get_checkpoint_dir

# Simulate large-scale execution on small test data: disable automatic broadcast joins and lower the AQE
# thresholds so that skewed partitions are split.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_step_columns(
    df: DataFrame, operator_pattern: str = "Sort|Exchange"
) -> set[str]:
    """Return the input columns of the operators matching ``operator_pattern`` in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        rf"^\(\d+\) (?:{operator_pattern})\b.*\nInput(.*)",
        plan.getvalue(),
        re.MULTILINE,
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def list_checkpoints(spark: SparkSession) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).glob("rdd-*"))
