"""PCA whitening for embeddings: center them and scale their principal components to unit variance.

The covariance is computed in two passes. Tasks center the vectors before multiplying, so a large common offset
causes no loss of precision, and only one aggregated matrix is collected to the driver. ``eigen`` computes the
eigenvectors in mixed precision. Applying the model is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, posexplode, size, struct, when
from pyspark.sql.types import IntegralType

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.llm.eigen import compute_eigenpairs
from tasteloom.llm.workers import tidy
from tasteloom.operators.matrices import sum_arrays
from tasteloom.sources.store import Folder

# The covariance matrix is collected to the driver and takes 128 MB at this size.
MAX_DIMENSIONS = 4096
MODEL_FILE = "whitening.json"


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    return forall(
        vector_col, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


@dataclass(frozen=True)
class Moments:
    """The element-wise ``sums`` (exact for integers) and population ``covariance`` of ``count`` vectors.

    The mean is ``origin + offset``. Subtracting them separately preserves precision that their sum would lose.
    """

    count: int
    sums: list
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of the finite vectors with the most common length. Ties go to the greater length.

    Duplicate rows are counted each time. If there are no such vectors, the count is 0 and all arrays are empty.
    """
    finite_df = df.filter(is_finite(vector_col)).select(col(vector_col).alias("vec"))
    size_counts = (
        finite_df.groupBy(size("vec").alias("size")).count().filter("size > 0")
    )
    count, dim = size_counts.agg(F.max(struct("count", "size"))).first()[0] or (0, 0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {dim} entries are longer than the {MAX_DIMENSIONS} that can be whitened"
        )
    vectors = finite_df.filter(size("vec") == dim)

    is_integral = isinstance(vectors.schema["vec"].dataType.elementType, IntegralType)
    sum_expr = F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double"))
    totals = sorted(
        vectors.select(posexplode("vec")).groupBy("pos").agg(sum_expr).collect()
    )
    sums = [int(total) if is_integral else total for _, total in totals]
    origin = np.array([total / count for total in sums], float)

    @tidy
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((dim + 1, dim))
        for batch in batches:
            centered = to_matrix(batch["vec"]) - origin
            partial_sums[:-1] += centered.T @ centered
            partial_sums[-1] += centered.sum(axis=0)
        if partial_sums.any():
            yield pa.record_batch(
                {"row": np.arange(dim + 1), "vec": to_list_array(partial_sums)}
            )

    aggregated = sum_arrays(
        vectors.mapInArrow(compute_partial_sums, "row BIGINT, vec ARRAY<DOUBLE>"), "row"
    ).toArrow()
    means = (
        to_matrix(aggregated.sort_by("row")["vec"]) / count
        if len(aggregated)
        else np.zeros((dim + 1, dim))
    )
    return Moments(
        count, sums, origin, means[-1], means[:-1] - np.outer(means[-1], means[-1])
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``axes`` are unit principal axes, ordered by descending ``variances``. ``explained`` holds their
    explained variance ratios. Each axis is oriented so that its largest-magnitude entry is positive.
    """

    origin: np.ndarray
    offset: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, moments: Moments, num_components: int | None = None) -> WhiteningModel:
        """Build a model from the top ``num_components`` principal components, or all of them by default.

        Zero-variance components cannot be scaled and are always dropped. For tied variances, the axes are an
        arbitrary orthonormal basis of the eigenspace.
        """
        eigvals, eigvecs = compute_eigenpairs(moments.covariance)
        indices = np.flatnonzero(
            eigvals > 8 * len(eigvals) * np.finfo(float).eps * eigvals.max(initial=0)
        )[::-1][:num_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in eigvecs.T[indices]]
        variance_ratios = eigvals[indices] / np.trace(moments.covariance)
        return cls(
            moments.origin,
            moments.offset,
            eigvecs[:, indices] * signs,
            eigvals[indices],
            variance_ratios,
        )

    def whitened(self, vector_col: str = "embedding") -> Column:
        """Return the whitened vector, or null if the input is null, non-finite or of the wrong length."""
        origin = self.origin
        offset = self.offset
        projection = self.axes / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = np.zeros((len(vectors), len(origin)))
            matrix[valid_mask] = to_matrix(vectors.drop_null()).reshape(
                valid_mask.sum(), len(origin)
            )
            projected = to_list_array((matrix - origin - offset) @ projection)
            return pa.ListArray.from_arrays(
                projected.offsets, projected.values, mask=pa.array(~valid_mask)
            )

        valid_vector = when(
            is_finite(vector_col) & (size(vector_col) == len(origin)),
            col(vector_col).cast("array<double>"),
        )
        # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
        return project.asNondeterministic()(valid_vector)

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        covariance = compute_moments(
            df.select(self.whitened(vector_col).alias("whitened")), "whitened"
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, folder: Folder) -> None:
        folder.write_json(
            MODEL_FILE, {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> WhiteningModel:
        arrays = {
            name: np.array(values, float)
            for name, values in folder.read_json(MODEL_FILE).items()
        }
        return cls(
            **arrays
            | {
                "axes": arrays["axes"].reshape(
                    len(arrays["origin"]), len(arrays["variances"])
                )
            }
        )


def whiten(
    df: DataFrame, vector_col: str = "embedding", num_components: int | None = None
) -> DataFrame:
    """Add a ``whitened`` column to ``df``, replacing any existing column of that name.

    The model is fitted on all rows, as described in ``compute_moments``. Rows excluded from the fit get null. If the
    vectors have zero variance, the remaining rows get an empty array. Empty input returns an empty DataFrame.
    """
    return df.withColumn(
        "whitened",
        WhiteningModel.of(compute_moments(df, vector_col), num_components).whitened(
            vector_col
        ),
    )
