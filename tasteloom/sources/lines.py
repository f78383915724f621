"""Read folders of delivered text files into a DataFrame of raw lines, the input to every file format parser."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import with_row_number, with_running_total
from tasteloom.session import materialize
from tasteloom.sources.records import assemble_records
from tasteloom.sources.store import Folder
from tasteloom.sources.tables import read_table

# The low bits of line_id hold the line number, leaving room in the high bits for delivery ids such as 20240131.
LINE_BITS = 36
FOLDER_SQL = "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder"


def read_delivery_lines(
    spark: SparkSession,
    location: str,
    *file_names: str,
    lasting_ids: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read the ``file_lines`` table at ``location`` if it exists, otherwise fall back to ``read_folder_lines``."""
    if Folder(spark, str(location)).holds("file_lines.parquet"):
        return read_table(spark, location, "file_lines")
    return read_folder_lines(
        spark, location, *file_names, lasting_ids=lasting_ids, multiline=multiline
    )


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    *file_names: str,
    lasting_ids: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read the files under ``folder`` into the ``file_lines`` schema. If given, only ``file_names`` are opened.

    Each folder containing files is a delivery, whose id is the digits in the folder name, as in ``delivery_10`` or
    ``2024-01-31``. ``line_id`` combines the delivery id and line number, so for a given file name it is unique,
    increases in arrival order, and does not depend on which other files are read.

    If the folder names do not yield unique ids, deliveries are numbered in path order. Those ids are not stable
    across runs, so ``lasting_ids`` raises an error instead. Raw bytes are preserved, and large files are split
    across tasks.

    With ``multiline``, files are treated as CSV whose quoted fields may contain line breaks. Each row is then a
    complete record, numbered by its first line.
    """
    name_patterns = (
        ",".join(re.sub(r"([*?\[\]{},\\])", r"\\\1", name) for name in file_names)
        or "*"
    )
    is_text = ~col("_metadata.file_name").endswith(".parquet")
    file_listing = (
        spark.read.format("binaryFile")
        .load(str(folder), recursiveFileLookup=True)
        .filter(is_text)
    )
    deliveries = _assign_delivery_ids(
        file_listing.selectExpr(FOLDER_SQL).distinct(), lasting_ids
    )

    text_df = spark.read.text(
        str(folder),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"{{{name_patterns}}}",
    )
    lines = materialize(
        text_df.filter(is_text).select(
            expr(FOLDER_SQL),
            expr(_url_decode_sql("_metadata.file_name")).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").cast("binary").alias("content"),
        )
    )

    # Serials are consecutive within a file split, so line numbering only needs one offset per split.
    file_key = ["folder", "file_name"]
    splits = lines.groupBy(*file_key, "split").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    offsets = with_running_total(splits, file_key, ["split"], col("size"), "end").join(
        deliveries, "folder"
    )
    line_no = col("end") - col("size") + col("serial") - col("first") + 1
    numbered_lines = lookup(lines, offsets, [*file_key, "split"])
    numbered_lines = numbered_lines.select(
        "delivery_id", "file_name", "split", line_no.alias("line_no"), "content"
    )
    return (
        assemble_records(numbered_lines) if multiline else numbered_lines
    ).selectExpr(
        f"shiftleft(delivery_id, {LINE_BITS}) + line_no AS line_id",
        "delivery_id",
        "file_name",
        "line_no",
        "substr(content, 1, length(content) - int(endswith(content, X'0D'))) AS content",
    )


def _assign_delivery_ids(folders: DataFrame, lasting_ids: bool) -> DataFrame:
    folder_name_sql = _url_decode_sql("substring_index(folder, '/', -1)")
    parsed_id = regexp_replace(expr(folder_name_sql), "[^0-9]", "").try_cast("bigint")
    deliveries = materialize(
        folders.withColumn(
            "delivery_id", when(parsed_id < 1 << 63 - LINE_BITS, parsed_id)
        )
    )
    if deliveries.selectExpr("count(*) = count(DISTINCT delivery_id)").first()[0]:
        return deliveries
    if lasting_ids:
        raise ValueError(
            "to be merged, each delivery needs its own number of up to 8 digits in its folder's name"
        )
    return with_row_number(
        deliveries.select("folder"), [], ["folder"], "delivery_id", stored=True
    )


def _url_decode_sql(path_part: str) -> str:
    return f"url_decode(replace({path_part}, '+', '%2B'))"
