"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    zip_with,
)


def to_double_array(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>")


def zeros(size: int) -> Column:
    return array_repeat(lit(0.0), size)


def dot(left_col: str, right_col: str, expected_size: int | None = None) -> Column:
    """Return the dot product of two vector columns, or null if either vector is null.

    For vectors of ``expected_size`` the sum is unrolled so that Spark can generate code for it. This is about
    four times as fast as the higher-order function used for other sizes, and gives the same result.
    """
    generic_sql = f"aggregate(zip_with(`{left_col}`, `{right_col}`, (x, y) -> x * y), 0D, (so_far, term) -> so_far + term)"
    if not expected_size:
        return expr(generic_sql)
    unrolled_sql = " + ".join(
        f"`{left_col}`[{i}] * `{right_col}`[{i}]" for i in range(expected_size)
    )
    return expr(
        f"IF(size(`{left_col}`) = {expected_size}, {unrolled_sql}, {generic_sql})"
    )


def norm(vector_col: str) -> Column:
    return sqrt(dot(vector_col, vector_col))


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    # Referencing the divisor inside the lambda would re-evaluate it for every element.
    return zip_with(vector, array_repeat(divisor, F.size(vector)), lambda x, y: x / y)


def vector_sum(vector_col: str, size: int, weight: str | None = None) -> Column:
    """Aggregate ``vector_col`` into an element-wise sum, optionally scaling each row by ``weight``.

    One ``sum`` per element keeps the aggregation buffer fixed-width, so Spark combines map-side and
    shuffles only one row per task for a hot key.
    """
    weight_sql = f" * `{weight}`" if weight else ""
    return expr(
        "array("
        + ", ".join(f"sum(`{vector_col}`[{i}]{weight_sql})" for i in range(size))
        + ")"
    )


def sigmoid(x: Column) -> Column:
    return 1 / (1 + exp(-x))


def softplus(x: Column) -> Column:
    """Compute ``ln(1 + exp(x))`` without overflowing for any finite ``x``."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))
