"""Ingest CSV exports whose column types are declared in a companion file in the same delivery."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tasteloom.functions.parsing import null_if_missing, parse_double, parse_integer
from tasteloom.operators.joins import lookup
from tasteloom.session import run_in_parallel, get_shuffle_partitions
from tasteloom.sources.formats import (
    SPLIT_ERROR_SQL,
    write_quarantine,
    split_csv,
    with_fields,
)
from tasteloom.sources.store import Folder, resolve_output_folder

# Dtypes used in the types file: integers with their valid ranges, floats, and the default for strings.
INTEGER_RANGES = {
    "uint8": (0, 2**8 - 1),
    "int32": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
}
FLOAT_TYPE = "float64"
DEFAULT_TYPE = "object"
SQL_TYPES = {"uint8": "INT", "int32": "INT", "int64": "BIGINT", FLOAT_TYPE: "DOUBLE"}

DELIVERIES_PER_WAVE = 200
COLUMN_STATS_SCHEMA = """delivery_id BIGINT, position INT, column_name STRING, column_type STRING, row_count BIGINT,
                        filled BIGINT, distinct_values BIGINT, min_value DOUBLE, max_value DOUBLE"""


def parse_as_type(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``, returning null if invalid or out of range. Unknown dtypes stay strings."""
    if dtype in INTEGER_RANGES:
        number = parse_integer(text)
        return when(number.between(*INTEGER_RANGES[dtype]), number)
    return parse_double(text) if dtype == FLOAT_TYPE else text


@dataclass(frozen=True)
class TypedExport:
    """A CSV export and its companion types file. Column types are never inferred from the data."""

    data_file: str = "export.csv"
    types_file: str = "export_dtypes.csv"

    def layouts(self, lines: DataFrame) -> DataFrame:
        """Return each delivery's schema as ``layout``, an ordered array of ``(position, column_name, dtype)``."""
        headers = (
            self._split(lines, self.data_file)
            .filter("line_no = 1 AND fields IS NOT NULL")
            .groupBy("delivery_id")
            .agg(max_by("fields", "line_id").alias("names"))
            .select("delivery_id", posexplode("names").alias("at", "column_name"))
        )
        declared_types = (
            self._split(lines, self.types_file)
            .filter("line_no <> 1 AND size(fields) = 2")
            .groupBy("delivery_id", get("fields", 0).alias("column_name"))
            .agg(max_by(get("fields", 1), "line_id").alias("dtype"))
        )
        column_spec = struct(
            (col("at") + 1).alias("position"),
            "column_name",
            coalesce("dtype", lit(DEFAULT_TYPE)).alias("dtype"),
        )
        typed_columns = headers.join(
            declared_types, ["delivery_id", "column_name"], "left"
        )
        return typed_columns.groupBy("delivery_id").agg(
            sort_array(collect_list(column_spec)).alias("layout")
        )

    def cells(self, lines: DataFrame, output: Folder | None = None) -> DataFrame:
        """Unpivot all deliveries to one typed row per cell. Deliveries may have different schemas.

        Rejected lines are quarantined under ``output``, if given.
        """
        return self._cells(lines, output).drop("text")

    def _cells(self, lines: DataFrame, output: Folder | None) -> DataFrame:
        validated = self._checked(lines)
        if output:
            type_lines = self._split(lines, self.types_file).withColumn(
                "reason", _rejection_reason(lit(2))
            )
            write_quarantine(
                validated.drop("layout").unionByName(type_lines), output, self.data_file
            )

        text, dtype = col("text"), col("dtype")
        cells = (
            validated.filter("line_no <> 1 AND reason IS NULL")
            .select("line_id", "delivery_id", inline(arrays_zip("layout", "fields")))
            .select(
                "line_id",
                "delivery_id",
                "layout.*",
                null_if_missing(col("fields")).alias("text"),
            )
        )
        value_columns = {
            "text_value": when(~dtype.isin(*INTEGER_RANGES, FLOAT_TYPE), text),
            "int_value": coalesce(
                *[
                    when(dtype == name, parse_as_type(text, name))
                    for name in INTEGER_RANGES
                ]
            ),
            "float_value": when(dtype == FLOAT_TYPE, parse_as_type(text, FLOAT_TYPE)),
        }
        is_valid = expr(
            "text IS NULL OR text_value IS NOT NULL OR int_value IS NOT NULL OR float_value IS NOT NULL"
        )
        return cells.withColumns(value_columns).withColumn("valid", is_valid)

    def write_tables(self, lines: DataFrame, output: Folder) -> DataFrame:
        """Write ``exports/DELIVERY_ID`` for each non-empty delivery and return column statistics of the written data.

        Cells that fail to parse are written as null and quarantined. Columns with empty, invalid or duplicate
        names are stored as ``column_POSITION``. Planning a write requires the table's schema, so layouts are
        fetched to the driver one partition at a time. The statistics are never collected to the driver.
        """
        cells = self._cells(lines, output)
        invalid_cells = cells.filter("NOT valid").select(
            "line_id", "delivery_id", "position", "column_name", "dtype", "text"
        )
        (output / "quarantine").table("unfitting_cells").write(invalid_cells)
        valid_lines = (
            self._checked(lines)
            .filter("line_no <> 1 AND reason IS NULL")
            .select("line_id", "fields", "delivery_id")
        )
        staged = output.table("export_lines").write(
            valid_lines, partition_by="delivery_id"
        )
        stats_folder = resolve_output_folder(output.spark)

        def write_delivery(delivery: Row) -> None:
            column_names = _storage_column_names(
                [name for _, name, _ in delivery.layout]
            )
            columns = [
                parse_as_type(null_if_missing(get("fields", position - 1)), dtype).cast(
                    SQL_TYPES.get(dtype, "STRING")
                )
                for position, _, dtype in delivery.layout
            ]
            wide_df = staged.filter(col("delivery_id") == delivery.delivery_id).select(
                "line_id", *columns
            )
            table = (output / "exports").table(str(delivery.delivery_id))
            written_df = table.write(
                wide_df.toDF("line_id", *column_names), check_types=True
            ).drop("line_id")
            stats_folder.publish(
                f"delivery-{delivery.delivery_id}",
                _compute_column_stats(written_df, delivery),
            )

        spark = output.spark
        deliveries = self.layouts(lines).join(
            staged.select("delivery_id").distinct(), "delivery_id"
        )
        for batch in batched(
            deliveries.repartition(get_shuffle_partitions(spark)).toLocalIterator(),
            DELIVERIES_PER_WAVE,
        ):
            run_in_parallel(spark, write_delivery, batch)
        if staged.isEmpty():
            return spark.createDataFrame([], COLUMN_STATS_SCHEMA)
        return spark.read.schema(COLUMN_STATS_SCHEMA).parquet(
            stats_folder.path, recursiveFileLookup=True
        )

    def _checked(self, lines: DataFrame) -> DataFrame:
        lines_with_layout = lookup(
            self._split(lines, self.data_file), self.layouts(lines), "delivery_id"
        )
        return lines_with_layout.withColumn(
            "reason", _rejection_reason(array_size("layout"))
        )

    @staticmethod
    def _split(lines: DataFrame, file_name: str) -> DataFrame:
        return with_fields(
            lines.filter(col("file_name") == file_name), split_csv(col("content"))
        )


def _storage_column_names(header: list[str]) -> list[str]:
    name_counts = Counter(name.lower() for name in [*header, "line_id"])
    is_valid_name = re.compile(
        r"(?!column_\d+$)\w+", re.ASCII | re.IGNORECASE
    ).fullmatch
    return [
        (
            name
            if is_valid_name(name) and name_counts[name.lower()] == 1
            else f"column_{i}"
        )
        for i, name in enumerate(header, 1)
    ]


def _compute_column_stats(df: DataFrame, delivery: Row) -> DataFrame:
    """Return each column's type, its row, non-null and distinct counts, and its min and max if numeric."""
    cell_exprs = []
    for name, dtype in df.dtypes:
        # Adding 0 normalizes -0.0 to 0.0, so they count as one distinct value.
        value_sql, number_sql = (
            (f"`{name}`", "NULL")
            if dtype == "string"
            else (f"`{name}` + 0", f"`{name}`")
        )
        cell_exprs.append(
            f"struct(string({value_sql}) AS value, double({number_sql}) AS number)"
        )
    value_counts = (
        df.selectExpr(f"posexplode(array({', '.join(cell_exprs)}))")
        .groupBy("pos", "col")
        .count()
    )
    stats = value_counts.groupBy("pos").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(col.value IS NULL, 0, count)) AS filled"),
        expr("count(col.value) AS distinct_values"),
        expr("min(col.number) AS min_value"),
        expr("max(col.number) AS max_value"),
    )
    return stats.select(
        lit(delivery.delivery_id).cast("bigint").alias("delivery_id"),
        expr("pos + 1 AS position"),
        get(lit([name for _, name, _ in delivery.layout]), "pos").alias("column_name"),
        get(lit([dtype.upper() for _, dtype in df.dtypes]), "pos").alias("column_type"),
        *stats.drop("pos").columns,
    )


def _rejection_reason(expected_field_count: Column) -> Column:
    field_count_error = when(
        size("fields") != expected_field_count, "wrong_field_count"
    )
    return coalesce(
        expr(SPLIT_ERROR_SQL),
        when(expected_field_count.isNull(), "no_header"),
        field_count_error,
    )
