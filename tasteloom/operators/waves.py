"""Run shuffle-heavy transformations in sequential batches to limit disk usage.

Spark keeps all shuffle files of a write until it completes, so a transformation with several joins, or one that shuffles
a vector with each row, needs many times its table's size on disk. With batching, only one batch's files exist at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tasteloom.functions.draws import DEFAULT_SEED, random_int
from tasteloom.session import Store, get_total_cores, materialize, releasing_shuffles

ROWS_PER_CORE = 300_000
# Each batch repeats the joins with the other tables, so without a cap the work would grow faster than the input.
MOST_WAVES = 16


def split_into_batches(df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``df`` into batches with disjoint ``key`` values, each large enough to keep the cluster busy."""
    with releasing_shuffles(df.sparkSession):
        num_batches = min(
            math.ceil(df.count() / (ROWS_PER_CORE * get_total_cores(df.sparkSession))),
            MOST_WAVES,
        )
    if num_batches <= 1:
        return [df]
    return [
        df.filter(random_int(num_batches, DEFAULT_SEED, lit("wave"), key) == batch_id)
        for batch_id in range(num_batches)
    ]


def process_in_batches(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    store: Store = materialize,
) -> DataFrame:
    """Compute ``store(transform(df))`` in batches. ``transform`` must process each ``key`` value independently.

    ``df`` is scanned once per batch, so it must be deterministic.
    """
    return reduce(
        DataFrame.union,
        [store(transform(batch_df)) for batch_df in split_into_batches(df, key)],
    )
