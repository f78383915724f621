"""Ingestion jobs that parse delivered text files into typed rows and quarantine invalid lines with a reason.

``data_dir`` holds either the ``file_lines`` table or the raw delivered files. For raw files,
the CSV readers accept ``multiline``, which allows line breaks in quoted fields.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, regexp_count

from tasteloom.operators.merging import latest_per_key
from tasteloom.sources import formats
from tasteloom.sources.exports import TypedExport
from tasteloom.sources.lines import read_delivery_lines, read_folder_lines
from tasteloom.sources.store import resolve_output_folder


def _read(
    file_format: formats.FileFormat,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    multiline: bool = False,
) -> DataFrame:
    lines = read_delivery_lines(
        spark, data_dir, file_format.file_name, multiline=multiline
    )
    return file_format.read(lines, resolve_output_folder(spark, output))


def read_csv_records(
    spark: SparkSession,
    folder: str,
    file_format: formats.FileFormat,
    output: str | None = None,
) -> DataFrame:
    """Read the valid records of all CSV files under ``folder``, regardless of name, with the number of ``lines`` each spans.

    Quoted fields may contain line breaks. Rejected records are quarantined in full.
    """
    parsed_df = file_format.parse_any(read_folder_lines(spark, folder, multiline=True))
    newline_count = regexp_count(concat_ws("", *file_format.columns), lit("\n"))
    valid_df = file_format.accepted(parsed_df, resolve_output_folder(spark, output))
    return valid_df.select(*file_format.columns, (1 + newline_count).alias("lines"))


def read_ratings_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read star ratings from headerless ``::``-delimited files. The timestamp field is dropped without validation."""
    return _read(formats.RATINGS, spark, data_dir, output)


def read_movies_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read titles and genres from Latin-1 ``::``-delimited files, preserving accents, quotes and single colons."""
    return _read(formats.MOVIES, spark, data_dir, output)


def read_members_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read members from CSV files. An invalid date becomes null and does not cause the line to be rejected."""
    return _read(formats.MEMBERS, spark, data_dir, output, multiline)


def read_songs_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read songs from CSV files. Numeric-looking codes are kept as strings."""
    return _read(formats.SONGS, spark, data_dir, output, multiline)


def read_song_extra_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read song titles and unvalidated recording codes (ISRCs) from CSV files."""
    return _read(formats.SONG_EXTRA, spark, data_dir, output, multiline)


def read_plays_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the labelled listening log from CSV files; ``line_id`` gives its order."""
    return _read(formats.PLAYS, spark, data_dir, output, multiline)


def read_country_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read country names, deduplicated to the latest line per two-letter country code."""
    countries = _read(formats.COUNTRIES, spark, data_dir, output)
    return latest_per_key(countries.select("alpha2", "country", "line_id"), ["alpha2"])


def restore_typed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per cell of the exported CSV files, typed according to the delivery's sidecar schema file."""
    export = TypedExport()
    return export.cells(
        read_delivery_lines(spark, data_dir, *astuple(export)),
        resolve_output_folder(spark, output),
    )


def restore_export_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each delivery's export as a typed wide table, then read it back and describe its columns."""
    export = TypedExport()
    return export.write_tables(
        read_delivery_lines(spark, data_dir, *astuple(export)),
        resolve_output_folder(spark, output),
    )


def delivery_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per delivered file, to detect a bad delivery before loading it."""
    lines = read_delivery_lines(
        spark, data_dir, *[file_format.file_name for file_format in formats.ALL_FORMATS]
    )
    validated_df = formats.validate_lines(lines, formats.ALL_FORMATS)
    return validated_df.groupBy("delivery_id", "file_name").agg(
        expr("count_if(is_data) AS data_lines"),
        expr("count_if(is_data) - count(reason) AS accepted"),
        expr("count(reason) AS rejected"),
        expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_rejected_line"),
    )
