"""Write web pages as WARC 1.1 archives (ISO 28500), deduplicating identical payloads."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from tasteloom.llm.exact_dedup import (
    KeepStrategy,
    content_bytes,
    content_hash,
    find_exact_duplicates,
)
from tasteloom.llm.screening import bloom_left_join
from tasteloom.llm.workers import SMALL_ARROW_BATCH_CONF, resolve_file_system, tidy
from tasteloom.session import get_hadoop_fs_and_path, preferring, scratch
from tasteloom.sources.store import Folder

CRLF = "\r\n"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def hex_to_base32(sha1_hex: str) -> Column:
    """Convert a column of 40-digit hex strings to Base32, five bytes at a time."""
    groups = [
        lpad(conv(substring(sha1_hex, pos + 1, 10), 16, 32), 8, "0")
        for pos in range(0, 40, 10)
    ]
    return translate(concat(*groups), PLAIN_DIGITS, BASE32_DIGITS)


@dataclass(frozen=True)
class WarcFileWriter:
    """Writes records to ``part-*.warc`` files, rolling over to a new file once one reaches ``file_bytes``.

    If ``gzip_level`` is set, writes ``.warc.gz`` files with one gzip member per record, so they remain seekable.
    """

    gzip_level: int | None = None
    file_bytes: int = 10**9

    def write(self, records: DataFrame, folder: Folder) -> None:
        """Write the ``record`` column to ``folder``. A ``_SUCCESS`` marker indicates that the output is complete.

        Tasks first write temporary files, prefixed with ``_`` so that readers ignore them. Only files listed in
        Spark's committed task output are then renamed, so task retries do not produce duplicate records.
        """
        if folder.names():
            raise FileExistsError(f"{folder.path} is not empty")
        hadoop_fs, output_path = get_hadoop_fs_and_path(folder.spark, folder.path)
        hadoop_fs.mkdirs(output_path)
        uri = hadoop_fs.makeQualified(output_path).toUri().toASCIIString()

        @tidy
        def write_temp_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (
                self._stored(record)
                for batch in batches
                for record in batch["record"].to_pylist()
            )
            for first_record in pending:
                yield pa.record_batch(
                    {"file": [self._draft(chain([first_record], pending), uri)]}
                )

        def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = resolve_file_system(uri)
            for batch in batches:
                for name in batch["file"].to_pylist():
                    if not fs.get_file_info(f"{path}/{name}").is_file:
                        fs.move(f"{path}/_{name}.open", f"{path}/{name}")
                yield batch

        with scratch(folder.spark) as store, preferring(
            folder.spark, SMALL_ARROW_BATCH_CONF
        ):
            staged_files = store(records.mapInArrow(write_temp_files, "file STRING"))
            num_committed = staged_files.mapInArrow(
                commit_files, staged_files.schema
            ).count()
        folder.write_json("_SUCCESS", {"files": num_committed})

    def _stored(self, record: bytes) -> bytes:
        return (
            record
            if self.gzip_level is None
            else gzip.compress(record, self.gzip_level, mtime=0)
        )

    def _draft(self, records: Iterator[bytes], uri: str) -> str:
        """Write ``records`` to a temporary file until it reaches ``file_bytes``, and return its final name."""
        name = f"part-{uuid.uuid4().hex}.warc{'' if self.gzip_level is None else '.gz'}"
        fs, path = resolve_file_system(uri)
        with fs.open_output_stream(
            f"{path}/_{name}.open", compression=None, buffer_size=1 << 20
        ) as file:
            for record in records:
                file.write(record)
                if file.tell() >= self.file_bytes:
                    break
        return name


def write_warc(
    pages: DataFrame,
    folder: str,
    keep: KeepStrategy = "smallest",
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    files: WarcFileWriter = WarcFileWriter(),
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page selected by ``keep`` becomes
    a ``response`` and the rest become ``revisit`` records that refer to it. Only pages with duplicates are shuffled.

    Null html is written as an empty payload and a null url as ``about:blank``. A page with a null id is written as
    a response without a ``Page-ID``. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces a folder with no archives.
    """
    content = content_bytes("html")
    docs = pages.select(
        col("page_id").alias("doc_id"), col("url").cast("string"), content.alias("text")
    )
    hash_col = content_hash(col("text")).alias("hash")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch(pages.sparkSession) as store:
        duplicates = find_exact_duplicates(
            docs.filter(length("text") >= least_revisit_bytes), keep, [hash_col]
        )
        revisits = store(
            duplicates.filter("doc_id != keep_id")
            .select("doc_id", "hash", "keep_id")
            .distinct()
        )
        joined = bloom_left_join(docs.select("*", hash_col), revisits, "doc_id", "hash")
        records = joined.withColumn("sha1", sha1("text")).select(
            _format_record(warc_date).cast("binary").alias("record")
        )
        files.write(records, Folder(pages.sparkSession, folder))


def _format_record(warc_date: str) -> Column:
    """Format a WARC record, including its two trailing CRLFs."""
    is_revisit = col("keep_id").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("text"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    payload = when(is_revisit, "").otherwise(col("text").cast("string"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("doc_id", warc_date),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _escape_url(
            coalesce(nullif("url", lit("")), lit(DEFAULT_URL))
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("keep_id", warc_date)),
        PAGE_ID_FIELD: col("doc_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(
        _format_header("WARC/1.1", fields), http_header, payload, lit(CRLF * 2)
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header: the start line, one line per non-null field and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF))


def _record_id(id_col: str, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can derive its response's ID without a join."""
    digest = md5(concat_ws(" ", lit(warc_date), col(id_col), F.hex("hash")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    for char in "\t\n\r ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url
