"""Data quality helpers for filling nulls, enforcing not-null constraints and comparing table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, inline, lit, struct

from tasteloom.functions.features import MISSING_LANGUAGE, MISSING_TEXT


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which are treated as categorical throughout the library."""
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def cast_to_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string so that models treat their values as unordered categories."""
    return df.withColumns({name: col(name).cast("string") for name in columns})


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in the given categorical columns (all by default) with a dedicated missing-value category."""
    categorical = get_categorical_columns(df)
    columns = categorical if columns is None else columns
    if non_categorical := [name for name in columns if name not in categorical]:
        raise TypeError(f"only text columns can be filled, not {non_categorical}")
    fill_values = {
        name: MISSING_LANGUAGE if name == "language" else MISSING_TEXT
        for name in columns
    }
    return df.fillna(fill_values) if fill_values else df


def require_no_nulls(df: DataFrame, allowed: Sequence[str] = ()) -> DataFrame:
    """Return ``df`` with a lazy check that fails on the first null in any column not in ``allowed``.

    The check is part of the query plan, so it needs no extra scan.
    """
    not_null_template = (
        "coalesce(`{0}`, raise_error('a null is left in column {0}')) AS `{0}`"
    )
    return df.selectExpr(
        *[
            f"`{name}`" if name in allowed else not_null_template.format(name)
            for name in df.columns
        ]
    )


def null_report(df: DataFrame, id_column: str) -> DataFrame:
    """Return each column's null count and the smallest ``id_column`` value among its null rows."""
    null_checks = [
        f"""struct('{name}' AS column_name, count(*) AS checked_rows, count_if(`{name}` IS NULL) AS null_cells,
                   count_if(`{name}` IS NULL) = 0 AS passed,
                   min(IF(`{name}` IS NULL, `{id_column}`, NULL)) AS `first_{id_column}`)"""
        for name in df.columns
        if name != id_column
    ]
    return df.selectExpr(f"array({', '.join(null_checks)}) AS findings").select(
        inline("findings")
    )


def checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that compute a row count and an order-independent checksum in a single scan."""
    row_hash = (
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )
    return [
        count("*").alias("rows"),
        expr(f"string(sum(CAST({row_hash} AS DECIMAL(28, 0))))").alias("checksum"),
    ]


def tables_match(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two tables have the same columns, types and, according to ``checksum_aggregates``, rows."""
    aggregates = checksum_aggregates(left.columns)
    return (
        left.dtypes == right.dtypes
        and left.agg(*aggregates).first() == right.agg(*aggregates).first()
    )


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows that are 'missing' from or 'extra' in ``actual``, labelled in ``fault``, preserving duplicates.

    The comparison is null-safe and ignores row order. The tables must have the same columns and types.
    """
    if expected.dtypes != actual.dtypes:
        raise TypeError(f"the columns are {actual.dtypes}, not {expected.dtypes}")
    missing = expected.exceptAll(actual)
    extra = actual.exceptAll(expected)
    return missing.selectExpr("'missing' AS fault", "*").union(
        extra.selectExpr("'extra' AS fault", "*")
    )


def detect_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key in either table, with the columns of ``new_df``, ``change`` and ``changed_columns``.

    ``change`` is 'inserted', 'deleted', 'updated' or 'unchanged'. For updated rows, ``changed_columns``
    lists the columns that differ, sorted by name. The comparison is null-safe.
    """
    value_columns = [name for name in new_df.columns if name != key]
    old_values = old_df.select(key, struct(*value_columns).alias("_old"))
    joined = new_df.withColumn("_kept", lit(True)).join(old_values, key, "full")
    diff_exprs = ", ".join(
        f"IF(`{name}` <=> _old.`{name}`, NULL, '{name}')"
        for name in sorted(value_columns)
    )
    change_expr = """CASE WHEN _old IS NULL THEN 'inserted' WHEN _kept IS NULL THEN 'deleted'
                     WHEN size(_differing) > 0 THEN 'updated' ELSE 'unchanged' END"""
    return (
        joined.withColumn("_differing", expr(f"array_compact(array({diff_exprs}))"))
        .withColumn("change", expr(change_expr))
        .select(
            *new_df.columns,
            "change",
            expr("IF(change = 'updated', _differing, NULL) AS changed_columns"),
        )
    )
