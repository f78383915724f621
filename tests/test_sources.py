from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tasteloom.plans.deliveries import (
    read_country_files,
    read_members_files,
    restore_export_tables,
    restore_typed_export,
)
from tasteloom.session import get_checkpoint_dir
from tasteloom.sources import exports, formats
from tasteloom.sources.lines import LINE_BITS, read_delivery_lines, read_folder_lines
from tasteloom.sources.tables import SchemaError, validate_table_schemas
from tests import tables
from tests.frames import to_sorted_tuples
from tests.sessions import settings


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_folder_read_in_many_splits_matches_file_lines_table(spark, tmp_path, line_end):
    deliveries = [
        *tables.edge_case_deliveries(),
        {"a b+c.csv": [b"line %d" % n for n in range(3000)]},
    ]
    folder = tables.write_files(tmp_path, deliveries, line_end)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = to_sorted_tuples(read_folder_lines(spark, folder))
    assert actual == sorted(
        ((line[1] << LINE_BITS) + line[3], *line[1:])
        for line in tables.file_lines(deliveries)
    )


def test_reader_does_not_open_unrelated_files(spark, tmp_path):
    folder = tables.write_files(tmp_path, tables.edge_case_deliveries())
    # Write an invalid checksum file so that Hadoop fails on any attempt to read train.csv.
    (tmp_path / "day-1" / ".train.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    assert to_sorted_tuples(read_country_files(spark, folder).drop("line_id")) == [
        ("NA", "Newland"),
        ("us", "NA"),
    ]
    with pytest.raises(Exception, match="train.csv"):
        read_folder_lines(spark, folder)


def test_unnumbered_deliveries_are_readable_but_do_not_support_stable_ids(
    spark, tmp_path
):
    for name in ("monday", "friday"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "notes.txt").write_text(name)
    assert to_sorted_tuples(
        read_folder_lines(spark, tmp_path).select("delivery_id", "content")
    ) == [(1, b"friday"), (2, b"monday")]
    with pytest.raises(ValueError, match="its own number"):
        read_folder_lines(spark, tmp_path, lasting_ids=True)


def test_titles_preserve_accents_quotes_and_colons(spark, odd_dir):
    movies_df = formats.MOVIES.read(read_delivery_lines(spark, odd_dir)).select(
        formats.MOVIES.columns
    )
    assert to_sorted_tuples(movies_df) == [
        (7, '"Café": a story (1999)', "Drama"),
        (8, None, None),
        (9, ":NA", " x "),
    ]


def test_rejected_lines_are_quarantined_with_raw_bytes_and_reason(
    spark, tmp_path, output
):
    deliveries = tables.edge_case_deliveries()
    accepted_df = read_members_files(
        spark, tables.write_files(tmp_path / "files", deliveries), output.path
    )
    rejected_df = (
        (output / "quarantine")
        .table("members.csv")
        .read()
        .select("line_no", "content", "reason")
    )
    reasons = ["invalid_bd", "missing_msno", "broken_quoting", "invalid_utf8"]
    assert to_sorted_tuples(rejected_df) == list(
        zip(range(4, 8), deliveries[0]["members.csv"][3:], reasons)
    )
    assert accepted_df.count() == 4


def test_each_export_is_restored_as_table_with_declared_types(spark, tmp_path, output):
    name_collision_delivery = {
        "export.csv": [b"a,A,,line_id,n", b"07,1,x,y,07", b"7,1,,y,7"],
        "export_dtypes.csv": [b"h", b"n,int64"],
    }
    folder = tables.write_tables(
        tmp_path / "in",
        file_lines=tables.file_lines(
            [*tables.edge_case_deliveries(), name_collision_delivery]
        ),
    )
    column_stats = to_sorted_tuples(restore_export_tables(spark, folder, output.path))
    restored_df = (output / "exports").table("1").read().drop("line_id")
    assert [sql_type for _, sql_type in restored_df.dtypes] == [
        "int",
        "string",
        "double",
        "int",
        "string",
    ]
    assert restored_df.columns == ["age", "code", "ratio", "size", "NA"]
    assert to_sorted_tuples(restored_df) == [
        (None,) * 5,
        (None, "a", None, None, None),
        (255, "007", 0.001, -(2**31), "x"),
    ]
    assert column_stats[0] == (1, 1, "age", "INT", 3, 1, 1, 255, 255) and column_stats[
        5:
    ] == [
        (2, 1, "age", "STRING", 2, 1, 1, None, None),
        (3, 1, "a", "STRING", 2, 2, 2, None, None),
        (3, 2, "A", "STRING", 2, 2, 1, None, None),
        (3, 3, "", "STRING", 2, 1, 1, None, None),
        (3, 4, "line_id", "STRING", 2, 2, 1, None, None),
        (3, 5, "n", "BIGINT", 2, 2, 1, 7, 7),
    ]
    invalid_cells_df = (output / "quarantine").table("unfitting_cells").read()
    assert {row.text for row in invalid_cells_df.collect()} == {
        "256",
        "1e999",
        "2147483648",
        "-1",
        "1.5x",
        "+1",
    }


@pytest.mark.parametrize("count", [0, 5])
def test_exports_are_restored_in_batches_with_stats_written_to_files(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(exports, "DELIVERIES_PER_WAVE", 2)
    dtypes_file = {"export_dtypes.csv": [b"h", b"n,int64"]}
    deliveries = [
        {"export.csv": [b"n", *[b"%d" % n] * n], **dtypes_file}
        for n in (*range(1, count + 1), 0)
    ]
    column_stats_df = restore_export_tables(
        spark, tables.write_tables(tmp_path, file_lines=tables.file_lines(deliveries))
    )
    assert to_sorted_tuples(column_stats_df) == [
        (n, 1, "n", "BIGINT", n, n, 1, n, n) for n in range(1, count + 1)
    ]
    assert len(column_stats_df.inputFiles()) >= count


def test_malformed_export_lines_are_quarantined(spark, odd_dir, output):
    restore_typed_export(spark, odd_dir, output.path)
    rejected_df = (
        (output / "quarantine").table("export.csv").read().select("file_name", "reason")
    )
    assert Counter(to_sorted_tuples(rejected_df)) == {
        ("export.csv", "broken_quoting"): 1,
        ("export.csv", "wrong_field_count"): 1,
        ("export_dtypes.csv", "wrong_field_count"): 1,
    }


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT '1' AS movie_id, 'x' AS name").write.parquet(
        str(tmp_path / "movies.parquet")
    )
    with pytest.raises(
        SchemaError, match="movie_id is string but declared bigint.*category is missing"
    ):
        validate_table_schemas(spark, str(tmp_path), "movies")


def test_interrupted_write_leaves_last_committed_version_readable(spark, output):
    def raise_interrupted(_):
        raise InterruptedError

    table = output.table("numbers")
    assert not table.exists()
    table.write(spark.range(3), {"made": "first"})
    with pytest.raises(InterruptedError):
        table.write(spark.range(5), raise_interrupted)
    assert (table.read().count(), table.notes()) == (3, {"made": "first"})
    assert table.write_once(lambda: spark.range(9)).count() == 3

    table.write(spark.range(7))
    assert table.versions() == [1, 3]
    assert (table.read().count(), table.read(1).count()) == (7, 3)
    assert (Path(table.folder.path) / "version=2").exists()


def test_run_cannot_resume_with_different_settings(output):
    output.pin_settings({"rank": 8})
    output.pin_settings({"rank": 8})
    with pytest.raises(ValueError, match="other settings"):
        output.pin_settings({"rank": 16})


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
