"""Readers for the input tables, each stored as a Parquet file or directory ``NAME.parquet`` with a declared schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tasteloom.session import run_in_parallel

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT",
    "movies": "movie_id BIGINT, name STRING, category STRING",
    "plays": """row_id BIGINT, msno STRING, song_id STRING, source_system_tab STRING,
                source_screen_name STRING, source_type STRING, target INT""",
    "members": """msno STRING, city STRING, bd INT, gender STRING, registered_via STRING,
                  registration_init_time STRING, expiration_date STRING""",
    "songs": """song_id STRING, song_length INT, genre_ids STRING, artist_name STRING,
                composer STRING, lyricist STRING, language STRING""",
    "song_extra": "song_id STRING, name STRING, isrc STRING",
    "countries": "alpha2 STRING, country STRING, alpha3 STRING, numeric_code STRING, iso_3166_2 STRING",
    "file_lines": "line_id BIGINT, delivery_id BIGINT, file_name STRING, line_no BIGINT, content BINARY",
    "user_factors": "user_id BIGINT, vec ARRAY<FLOAT>, bias DOUBLE",
    "movie_factors": "movie_id BIGINT, vec ARRAY<FLOAT>, bias DOUBLE",
    "token_vectors": "token STRING, kind STRING, vec ARRAY<FLOAT>",
    "ranker_trees": """tree_id BIGINT, splits ARRAY<STRUCT<feature: STRING, border: DOUBLE, category: STRING>>,
                       leaf_values ARRAY<DOUBLE>, leaf_rows ARRAY<BIGINT>""",
}

# Vector dimensions of the stored models.
FACTOR_SIZE = 64
TOKEN_SIZES = {"song": 100, "artist": 30}

BYTES_PER_BATCH = 64 << 30


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the table's existing and new files in micro-batches of about ``bytes_per_batch``."""
    # The file source only accepts a single-file table through a glob pattern, hence the braces.
    return stream_files(
        spark, data_dir, f"{{{name}.parquet}}", SCHEMAS[name], bytes_per_batch
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files or directories in ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(f"{escaped_folder}/{pattern}")


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``SchemaError`` unless the files contain every declared column with its declared type.

    A plain read would not detect a missing column, because the Parquet reader fills it with nulls.
    """

    def find_mismatches(name: str) -> list[str]:
        actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')} but declared {declared_type}"
            for column, declared_type in read_table(spark, data_dir, name).dtypes
            if actual_types.get(column) != declared_type
        ]

    if errors := [
        error
        for table_errors in run_in_parallel(spark, find_mismatches, names)
        for error in table_errors
    ]:
        raise SchemaError("; ".join(errors))
