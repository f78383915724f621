"""Joins from a large fact table with skewed keys to a dimension table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed partitions.

    Adaptive query execution does not split a skewed partition if the operator before or after the join
    shares its partitioning, as a ``groupBy`` or window on the same key does. Joining on copies of the
    join keys hides the partitioning from those operators, so skew join optimization can always apply.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_keys = [f"_{key}_copy" for key in keys]
    copy_exprs = [
        f"greatest(`{key}`, `{key}`) AS `{join_key}`"
        for key, join_key in zip(keys, join_keys)
    ]
    joined_df = facts.selectExpr("*", *copy_exprs).join(
        dimension.selectExpr("*", *copy_exprs).drop(*keys), join_keys, how
    )
    return joined_df.drop(*join_keys)
