from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tasteloom.llm.warc_reader import WarcReader
from tasteloom.llm.warc_writer import WarcFileWriter, write_warc
from tests.llm.corpus import random_text, with_conflicting_columns


def make_warc_record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\ncontent-length: %d"
        % len(block)
    )
    return b"\r\n\r\n".join([header, block, b""])


# Synthetic payloads with false record boundaries: consecutive embedded records, an embedded record that ends
# at the same offset as its enclosing record, and stray WARC magic bytes.
DECOY_PAYLOADS = [
    b"".join(make_warc_record(b"decoy %d" % i) for i in range(30)),
    b"lead " + make_warc_record(b"ends where its host ends")[:-4],
    b"WARC/1.1\r\n" * 50 + b"WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
    b"",
]


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, split_bytes):
    blocks = [
        *DECOY_PAYLOADS,
        gzip.compress(make_warc_record(b"zipped decoy")),
        *(random_text(i, i).encode() for i in range(10)),
    ]
    uncompressed = [make_warc_record(block) for block in blocks]
    files = {
        "a b.warc": uncompressed,
        "c.warc.gz": [
            gzip.compress(record, compresslevel=0) for record in uncompressed
        ],
        "empty.warc": [],
    }
    expected = Counter()
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected.update(
            zip(
                [name[-3:]] * len(records),
                accumulate(map(len, records), initial=0),
                blocks,
            )
        )
    actual = WarcReader(split_bytes).read(spark, str(tmp_path)).collect()
    assert (
        Counter((row.file[-3:], row.offset, bytes(row.payload)) for row in actual)
        == expected
    )
    assert {(row.fields["x-note"], row.http_header) for row in actual} == {
        ("two lines", None)
    }


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(DECOY_PAYLOADS[0])[:-9]
    )
    with pytest.raises(
        PythonException,
        match=f"no whole WARC record at byte {len(make_warc_record(b'whole'))}",
    ):
        WarcReader().read(spark, str(tmp_path)).collect()
    assert [
        row.payload
        for row in WarcReader(2000, strict=False).read(spark, str(tmp_path)).collect()
    ] == [b"whole"]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    long_html = random_text(0, 300_000)
    decoy = DECOY_PAYLOADS[0].decode()
    pages = [
        (1, "http://a/é b\r\nX: y", "né 🙂\r\n\r\n"),
        (2, None, None),
        (3, "", ""),
        (4, "u", long_html),
        (5, "u", long_html),
    ]
    pages += [(6, "u", decoy), (7, "u", decoy), (7, "u", decoy), (None, "u", decoy)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    write_warc(pages_df, str(tmp_path / "archives"), least_revisit_bytes=1)
    actual = WarcReader(1 << 20).read(spark, str(tmp_path / "archives")).collect()

    records_by_id = {row.fields.get("page-id"): row for row in actual}
    html_by_id = {str(page[0]): page[2] or "" for page in pages}
    assert len(actual) == len(pages)
    for row in actual:
        page_id = row.fields.get("page-id")
        payload = html_by_id[str(page_id)].encode()
        original_id = {"5": "4", "7": "6"}.get(page_id)
        assert (
            row.fields["warc-payload-digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        assert row.http_header.endswith(f"Content-Length: {len(payload)}")
        assert (row.fields["warc-type"], row.payload) == (
            ("revisit", b"") if original_id else ("response", payload)
        )
        assert row.fields.get("warc-refers-to") == (
            original_id and records_by_id[original_id].fields["warc-record-id"]
        )
    assert [records_by_id[key].fields["warc-target-uri"] for key in "12"] == [
        "http://a/é%20b%0D%0AX:%20y",
        "about:blank",
    ]


@pytest.mark.parametrize(
    ("gzip_level", "suffix", "unpack"),
    [(None, "warc", bytes), (1, "warc.gz", gzip.decompress)],
)
def test_archives_use_part_file_names_and_have_bounded_size(
    spark, tmp_path, gzip_level, suffix, unpack
):
    html_by_id = {str(i): random_text(i, 300) for i in range(40)}
    pages_df = spark.createDataFrame(
        [(int(page_id), "u", text) for page_id, text in html_by_id.items()],
        ["page_id", "url", "html"],
    )
    output_dir = tmp_path / "new archives"
    write_warc(
        pages_df.coalesce(1),
        str(output_dir),
        files=WarcFileWriter(gzip_level, file_bytes=5000),
    )

    archives = list(output_dir.glob(f"part-*.{suffix}"))
    assert len(archives) > 4 and max(path.stat().st_size for path in archives) < 10_000
    assert sum(
        unpack(path.read_bytes()).count(b"WARC/1.1\r\n") for path in archives
    ) == len(html_by_id)
    assert [path.name for path in output_dir.glob("_*")] == ["_SUCCESS"]

    # Use a truncated archive to simulate the partial file left by a lost task.
    (output_dir / f"_part-lost.{suffix}.open").write_bytes(
        archives[0].read_bytes()[:-99]
    )
    actual = WarcReader().read(spark, str(output_dir)).collect()
    assert sorted(
        (row.fields["page-id"], row.payload.decode()) for row in actual
    ) == sorted(html_by_id.items())


def test_empty_input_writes_no_archive_and_existing_output_is_rejected(spark, tmp_path):
    empty_df = spark.createDataFrame([], "page_id long, url string, html string")
    write_warc(empty_df, str(tmp_path))
    assert WarcReader().read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(empty_df, str(tmp_path))


def test_reads_header_spanning_multiple_splits(spark, tmp_path):
    long_record = make_warc_record(b"long").replace(
        b"X-Note: two", b"X-Note: " + b"n" * 5_000_000
    )
    (tmp_path / "long.warc").write_bytes(
        make_warc_record(b"before") + long_record + make_warc_record(b"after")
    )
    result_df = (
        WarcReader(1 << 20)
        .read(spark, str(tmp_path))
        .orderBy("offset")
        .select("payload")
    )
    assert [bytes(payload) for (payload,) in result_df.collect()] == [
        b"before",
        b"long",
        b"after",
    ]
