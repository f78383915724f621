"""Row numbers and running totals that stay parallel under key skew.

A plain window sorts all rows of a key in one task. Here the sort order is split into ranges of roughly
equal size, each range runs its own window, and a key that spans ranges carries its total forward as an offset.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType

from tasteloom.functions.draws import DEFAULT_SEED, random_int
from tasteloom.session import get_total_cores, materialize, get_shuffle_partitions

SMALLEST_PIECE = 10_000
RANGES_PER_TASK = 4
MAX_RANGES = 20_000
SAMPLED_ROWS_PER_RANGE = 20

# A group known to have at most this many rows is sorted in a single task.
MAX_SMALL_GROUP_ROWS = 100_000

WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    name: str,
    *,
    stored: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of the integer ``amount`` per key, including the current row.

    ``order`` is ascending; negate a numeric column to sort descending. With no ``keys``, the total covers
    the whole table. The input is scanned multiple times, so it is materialized first unless ``stored``
    indicates that it already is. ``largest_group`` is a guaranteed upper bound on rows per key; if it
    is small, a plain window is used.
    """
    window_total = _window_running_total(keys, order, amount)
    if keys and largest_group is not None and largest_group <= MAX_SMALL_GROUP_ROWS:
        return rows.withColumn(name, window_total)

    rows = rows if stored else materialize(rows)
    keyed_df = rows.withColumn(
        "_place", struct(_to_struct(keys).alias("key"), _to_struct(order).alias("at"))
    )
    json_bounds = _sample_range_bounds(
        keyed_df.select("_place"),
        RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
    )
    boundary_keys = [json.loads(bound)["key"] for bound in json_bounds]
    if keys and all(left != right for left, right in pairwise(boundary_keys)):
        # No key spans two consecutive boundaries, so there are no hot keys.
        return rows.withColumn(name, window_total)

    bounds = _parse_range_bounds(json_bounds, keyed_df)
    keyed_df = _assign_range_ids(keyed_df, bounds, len(json_bounds))
    range_id = col("_piece")
    key = col("_place.key")
    spans_next_range = key == get(bounds, range_id)["key"]
    offsets = _compute_range_offsets(
        boundary_keys,
        keyed_df.groupBy(range_id).agg(F.sum(when(spans_next_range, amount))),
    )
    offset = when(
        key == get(bounds, range_id - 1)["key"], get(offsets, range_id - 1)
    ).otherwise(0)
    return keyed_df.withColumn(
        name, offset + _window_running_total([*keys, range_id], order, amount)
    ).drop("_piece", "_place")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    *,
    stored: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order``; see ``with_running_total``."""
    return with_running_total(
        rows, keys, order, lit(1), name, stored=stored, largest_group=largest_group
    )


def with_range_id(
    rows: DataFrame, order: Sequence[Column | str], name: str, size: int
) -> tuple[DataFrame, int]:
    """Return ``rows`` with a 0-based range ID over the sort ``order`` in column ``name``, and the number of ranges.

    ``rows`` must already be materialized. Each range has about ``size`` rows, or fewer if that would leave cores idle.
    Unlike range partitioning, this does not shuffle, so the sort columns need not be sent over the network.
    """
    keyed_df = rows.withColumn("_place", _to_struct(order))
    json_bounds = _sample_range_bounds(
        keyed_df.select("_place"),
        max(get_total_cores(rows.sparkSession), math.ceil(rows.count() / size)),
    )
    keyed_df = _assign_range_ids(
        keyed_df, _parse_range_bounds(json_bounds, keyed_df), len(json_bounds)
    )
    return (
        keyed_df.drop("_place").withColumnRenamed("_piece", name),
        len(json_bounds) + 1,
    )


def build_dense_index(rows: DataFrame, column: str, name: str = "code") -> DataFrame:
    """Map the distinct values of ``column`` to consecutive 0-based indices in sorted order."""
    numbered = with_row_number(rows.select(column).distinct(), [], [column], name)
    return numbered.withColumn(name, col(name) - 1)


def slice_rows(
    rows: DataFrame, order: Sequence[Column | str], start: int, stop: int
) -> DataFrame:
    """Return the rows at 0-based positions ``start`` (inclusive) to ``stop`` (exclusive) when sorted by ``order``."""
    return (
        with_row_number(rows, [], order, "_nth")
        .filter(col("_nth").between(start + 1, stop))
        .drop("_nth")
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in column ``name``.

    Spark also applies the limit map-side, so hot keys are reduced before the shuffle. If ``limit``
    exceeds the session's threshold for that optimization, a salted first pass has the same effect.
    """
    spark = rows.sparkSession
    partition_specs = [keys]
    if limit > int(spark.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        partition_specs.insert(
            0, [*keys, random_int(get_shuffle_partitions(spark), DEFAULT_SEED, *order)]
        )
    for partition_keys in partition_specs:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        rows = rows.withColumn(name, row_number).filter(col(name) <= limit)
    return rows


def _window_running_total(
    group: Sequence[Column | str], order: Sequence[Column | str], amount: Column
) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window)


def _to_struct(parts: Sequence[Column | str]) -> Column:
    columns = [col(part) if isinstance(part, str) else part for part in parts] or [
        lit(0)
    ]
    return struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])


def _sample_range_bounds(sort_keys: DataFrame, target_ranges: int) -> list[str]:
    """Sample sorted range boundaries as JSON strings. They affect load balancing only, never the result."""
    num_rows = sort_keys.count()
    num_ranges = min(num_rows // SMALLEST_PIECE, target_ranges, MAX_RANGES)
    if num_ranges < 2:
        return []
    sample_size = num_ranges * SAMPLED_ROWS_PER_RANGE
    sample = (
        sort_keys.sample(min(1.0, sample_size / num_rows), DEFAULT_SEED)
        .orderBy("_place")
        .limit(2 * sample_size)
    )
    sampled_keys = [row[0] for row in sample.select(to_json("_place")).collect()]
    return sampled_keys[SAMPLED_ROWS_PER_RANGE::SAMPLED_ROWS_PER_RANGE]


def _parse_range_bounds(json_bounds: Sequence[str], keyed_df: DataFrame) -> Column:
    return from_json(
        lit(f"[{','.join(json_bounds)}]"), ArrayType(keyed_df.schema["_place"].dataType)
    )


def _assign_range_ids(keyed_df: DataFrame, bounds: Column, length: int) -> DataFrame:
    """Add the range ID ``_piece``: the number of sorted ``bounds`` less than or equal to the row's ``_place``.

    The binary search is unrolled into one projection per step because projections, unlike lambdas, support codegen.
    """
    if not length:
        # The row count showed that the table fits in one small range. A literal 0 would trigger Spark's size warning.
        return keyed_df.withColumn("_piece", expr("pmod(hash(_place), 1)"))
    keyed_df = keyed_df.withColumns({"_bounds": bounds, "_piece": lit(0)})
    for bit in reversed(range(length.bit_length())):
        step = f"IF(get(_bounds, _piece + {2**bit - 1}) <= _place, {2**bit}, 0)"
        keyed_df = keyed_df.withColumn("_piece", expr(f"_piece + {step}"))
    return keyed_df.drop("_bounds")


def _compute_range_offsets(
    boundary_keys: list[dict], carryover_df: DataFrame
) -> Column:
    """Return the running total of each boundary's key before that boundary. ``carryover_df`` has one row per range."""
    carryover_by_range = dict(carryover_df.collect()) if boundary_keys else {}
    offsets: list[int] = []
    for i, key in enumerate(boundary_keys):
        previous_offset = offsets[-1] if i and boundary_keys[i - 1] == key else 0
        offsets.append(previous_offset + (carryover_by_range.get(i) or 0))
    return from_json(lit(json.dumps(offsets)), "array<bigint>")
