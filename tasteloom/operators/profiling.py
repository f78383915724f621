"""Data profiling summaries. Each aggregates map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8%.
SKETCH_BITS = 14


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column with each one's name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _unpivot_metrics(df: DataFrame, metric_exprs: Iterable[str]) -> DataFrame:
    structs = ", ".join(f"struct({expr})" for expr in metric_exprs)
    return df.selectExpr(f"array({structs}) AS columns").select(inline("columns"))


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = df.selectExpr(*[f"string(`{name}`) AS `{name}`" for name in columns])
    return string_df.unpivot([], list(columns), "column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and exact distinct count, counting null as a value."""
    schema_structs = ", ".join(
        f"struct('{name}' AS column_name, '{data_type}' AS data_type)"
        for name, data_type in df.dtypes
    )
    schema_df = df.sparkSession.sql(f"SELECT inline(array({schema_structs}))")
    counts = (
        _cells(df, df.columns)
        .groupBy("value", "column_name")
        .agg(count("*").alias("n"))
    )
    return (
        counts.unionByName(schema_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("max(data_type) AS data_type"),
            F.expr("coalesce(sum(n), 0) AS row_count"),
            F.expr("sum(IF(value IS NULL, 0, n)) AS non_null"),
            F.expr("count(n) > count(value) AS has_null"),
            F.expr("count(n) AS distinct_values"),
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count in a single scan that shuffles only sketches."""
    # The sketch ignores nulls and empty strings, so hash the values first to count those too.
    return _unpivot_metrics(
        df,
        (
            f"""'{name}' AS column_name, count(*) AS row_count,
                hll_sketch_estimate(hll_sketch_agg(xxhash64(`{name}`), {SKETCH_BITS})) AS distinct_estimate"""
            for name in df.columns
        ),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, frequency)`` for the non-null values of ``columns``, cast to string."""
    non_null = _cells(df, columns).filter("value IS NOT NULL")
    return non_null.groupBy("column_name", "value").agg(count("*").alias("frequency"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` in sorted order."""
    return df.select(column).distinct().orderBy(column)


def date_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum, non-null count and null count of each date column."""
    return _unpivot_metrics(
        df,
        (
            f"""'{name}' AS column_name, min(`{name}`) AS earliest, max(`{name}`) AS latest,
                count(`{name}`) AS valid_dates, count(*) - count(`{name}`) AS unusable_dates"""
            for name in columns
        ),
    )


def frequency_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return a histogram of the value frequencies in ``column``, using ``num_bins`` equal-width bins.

    Empty bins are kept. If all values have the same frequency, the range is widened by 0.5 on each side.
    """
    frequencies = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    # N rows have fewer than sqrt(2 N) distinct frequencies, so they can all be collected into one row.
    frequency_counts = frequencies.groupBy("n").agg(count("*").alias("times"))
    summary = frequency_counts.agg(
        F.min("n").alias("lo"),
        F.max("n").alias("hi"),
        collect_list(struct("n", "times")).alias("tally"),
    )
    bin_expr = f"IF(hi = lo, {num_bins // 2 + 1}, least({num_bins}, {num_bins} * (entry.n - lo) DIV (hi - lo) + 1))"
    return (
        summary.filter("lo IS NOT NULL")
        .selectExpr(
            "*", "lo - IF(hi = lo, 0.5D, 0D) AS start", "greatest(hi - lo, 1) AS span"
        )
        .withColumn("bin", explode(sequence(lit(1), lit(num_bins))))
        .selectExpr(
            "bin",
            f"start + (bin - 1) * span / {num_bins} AS lower_edge",
            f"start + bin * span / {num_bins} AS upper_edge",
            f"aggregate(tally, 0L, (total, entry) -> total + IF({bin_expr} = bin, entry.times, 0)) AS distinct_values",
        )
    )


def lossy_counts(df: DataFrame, column: str, max_error: float) -> DataFrame:
    """Return ``(column, count)`` for frequent values, undercounting by at most ``max_error`` times the row count.

    Each batch drops the values that make up no more than that fraction of it (based on Manku and Motwani
    2002), so the long tail of rare values never reaches the shuffle.
    """

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = batch[column].drop_null().value_counts().flatten()
            yield pa.record_batch({column: values, "count": counts}).filter(
                pc.greater(counts, max_error * len(batch))
            )

    keys = df.select(column)
    partial_counts = keys.mapInArrow(
        count_frequent_values, StructType([*keys.schema]).add("count", "long")
    )
    return partial_counts.groupBy(column).agg(F.sum("count").alias("count"))
