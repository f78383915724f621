"""Element-wise sums and principal component analysis (PCA) over large tables of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, posexplode

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.functions.vectors import dot

# For vectors of roughly unit norm, variance below this threshold is rounding error.
MIN_VARIANCE = 1e-14


def sum_arrays(df: DataFrame, key: str) -> DataFrame:
    """Sum the ``vec`` arrays element-wise per ``key``. Handles arrays too long for one aggregate expression per element."""
    element_sums = (
        df.select(key, posexplode("vec"))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("total"))
    )
    return element_sums.groupBy(key).agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS vec")
    )


def with_principal_coordinates(
    vectors: DataFrame, size: int, output_columns: str = "xyz"
) -> DataFrame:
    """Project each centred ``vec`` onto the top principal components, one per character of ``output_columns``.

    Only one moment matrix is collected to the driver. Each component's sign is chosen so that its
    largest-magnitude element is positive, and a component with no variance yields 0.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([to_matrix(batch["vec"]), np.ones(len(batch))])
            yield pa.record_batch(
                {"row": np.arange(size + 1), "vec": to_list_array(matrix.T @ matrix)}
            )

    moments = np.zeros((size + 1, size + 1))
    partial_moments = vectors.select("vec").mapInArrow(
        compute_moments, "row BIGINT, vec ARRAY<DOUBLE>"
    )
    for row_index, sums in sum_arrays(partial_moments, "row").collect():
        moments[row_index] = sums
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, components = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    for column, variance, component in zip(
        output_columns, variances[::-1], components.T[::-1]
    ):
        component = (
            component
            * np.sign(component[np.abs(component).round(12).argmax()])
            * (variance > MIN_VARIANCE)
        )
        with_component = vectors.withColumn(
            "_axis", from_json(lit(str(component.tolist())), "array<double>")
        )
        vectors = with_component.withColumn(
            column, dot("vec", "_axis") - float(mean @ component)
        ).drop("_axis")
    return vectors
