"""Helpers for comparing results as pandas DataFrames, plus small independent reference implementations."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteloom.sources.store import VersionedTable
from tasteloom.sources.tables import SCHEMAS


def query_arrow(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def query_pandas(data_dir: str | Path, sql: str) -> pd.DataFrame:
    return query_arrow(data_dir, sql).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 2e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=0,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not left.equals(right):
            index = next(
                i
                for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist()))
                if a != b
            )
            raise AssertionError(
                f"{field.name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def roc_auc(scores, labels) -> float:
    """Compute ROC AUC from mid-ranks, or return NaN if only one class is present."""
    labels = np.asarray(labels, bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    if not (positives and negatives):
        return np.nan
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def to_matrix(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    """Expand the ``vec`` column into one column per element, indexed and sorted by ``key``."""
    return pd.DataFrame(
        np.stack(pdf["vec"].to_list()).astype(float), index=pdf[key]
    ).sort_index()


def normalize_rows(matrix: pd.DataFrame) -> pd.DataFrame:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[norms > 0] / norms[norms > 0, None]


def read_in_file_order(table: VersionedTable) -> pd.DataFrame:
    files = sorted(Path(table.folder.path).glob(f"version={table.latest()}/part-*"))
    return pd.concat(map(pd.read_parquet, files), ignore_index=True)
