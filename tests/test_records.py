from __future__ import annotations

import csv
import io
import random

import pytest

from tasteloom.plans import deliveries
from tasteloom.sources import formats, records
from tasteloom.sources.lines import read_folder_lines
from tests.frames import to_sorted_tuples
from tests.sessions import settings

# Synthetic title fragments that exercise CSV parsing edge cases.
CSV_FRAGMENTS = [
    "a",
    "é数",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\\",
    '",\n"',
    "song_id,name,isrc\n",
    "\ns1,looks like,a record\n",
]


def small_split_config(split_bytes: int) -> dict[str, str]:
    """Return Spark settings that produce many small input splits, with several per task."""
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def parse_with_stdlib_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


@pytest.mark.parametrize("split_bytes", [17, 211, 1 << 20])
def test_records_match_stdlib_csv_at_any_split_size(spark, tmp_path, split_bytes):
    rng, expected = random.Random(split_bytes), []
    for file_name, line_end in (("one.csv", "\n"), ("two.csv", "\r\n")):
        rows = [
            ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 4))) for _ in range(3)]
            for _ in range(20)
        ]
        rows += [rows[0], ["s", "line\n" * 40, "x"]]
        csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(
            [["song_id", "two\nlines", "isrc"], *rows]
        )
        (tmp_path / file_name).write_bytes(
            buffer.getvalue().removesuffix("\r\n").encode()
        )
        expected += [
            (*row, 1 + "".join(row).count("\n"))
            for row in parse_with_stdlib_csv(buffer.getvalue())[1:]
        ]
    with settings(spark, small_split_config(split_bytes)):
        assert to_sorted_tuples(
            deliveries.read_csv_records(spark, str(tmp_path), formats.SONG_EXTRA)
        ) == sorted(expected)


def test_stray_quote_rejects_one_record_and_rejected_records_are_quarantined_intact(
    spark, tmp_path, output
):
    # These malformed records are synthetic.
    malformed = [
        b'm2,12" mix,,,,1',
        b'm3,"too\nfew",1',
        b'm4,"bad\n\xff byte",,,,0',
        b'm6,"never closed,,,,1\nm7,s,,,,1',
    ]
    lines = [
        b"header",
        b'm1,s,"a\r\nb",,,1\r',
        *malformed[:3],
        b"m5,s,,,,0",
        malformed[3],
    ]
    (folder := tmp_path / "in" / "7").mkdir(parents=True)
    (folder / "train.csv").write_bytes(b"\n".join(lines) + b"\n")
    plays_df = deliveries.read_plays_files(
        spark, str(folder), output.path, multiline=True
    )
    numbered_df = plays_df.selectExpr("line_id & 255", "msno", "source_system_tab")
    assert to_sorted_tuples(numbered_df) == [(2, "m1", "a\r\nb"), (9, "m5", None)]
    rejected_df = (
        (output / "quarantine").table("train.csv").read().select("content", "reason")
    )
    assert to_sorted_tuples(rejected_df) == list(
        zip(
            malformed,
            ["broken_quoting", "wrong_field_count", "invalid_utf8", "broken_quoting"],
        )
    )


def test_unterminated_quote_yields_bounded_record_without_dropping_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "LINES_PER_RECORD", 3)
    (tmp_path / "songs.csv").write_text('h\n"open\n1\n2\n3\n4\n')
    actual_df = read_folder_lines(spark, str(tmp_path), multiline=True).select(
        "line_no", "content"
    )
    assert to_sorted_tuples(actual_df) == [
        (1, b"h"),
        (2, b'"open\n1\n2'),
        (5, b"3"),
        (6, b"4"),
    ]
