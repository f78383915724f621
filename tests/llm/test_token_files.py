from __future__ import annotations

import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tasteloom.llm.bpe import BpeTokenizer
from tasteloom.llm.flat import lengths_to_offsets
from tasteloom.llm.inputs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tasteloom.llm.patched_blocks import decode_blocks, encode_blocks
from tasteloom.llm.token_files import TokenWriter
from tasteloom.llm.token_shards import ShardReader, ShardWriter
from tests import sessions
from tests.llm.corpus import documents, edge_case_rows

MANY_TASKS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def reference_decode(encoded: bytes) -> list[int]:
    """Decode PFOR blocks from the format specification, independently of the production decoder."""
    values = []
    while encoded:
        minimum, bit_width, num_exceptions, patch_bytes = struct.unpack_from(
            "<IBBB", encoded
        )
        packed_bits, encoded = (
            int.from_bytes(encoded[7 : 7 + 16 * bit_width], "little"),
            encoded[7 + 16 * bit_width :],
        )
        block = [
            minimum + (packed_bits >> i * bit_width) % 2**bit_width for i in range(128)
        ]
        for _ in range(num_exceptions):
            block[encoded[0]] += (
                int.from_bytes(encoded[1 : 1 + patch_bytes], "little") << bit_width
            )
            encoded = encoded[1 + patch_bytes :]
        values += block
    return values


@settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_block_encoding_round_trips_arbitrary_values(
    count, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        2 ** np.where(rng.random(count) < 0.08, outlier_bits, typical_bits)
    )
    encoded, block_sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[:count].tolist()
        == values.tolist()
    )
    assert reference_decode(encoded.tobytes())[:count] == values.tolist()


def test_rare_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(128) % 8
    values[[5, 99]] += 60_000
    encoded, block_sizes = encode_blocks(values, 90)
    assert struct.unpack_from("<IBBB", encoded) == (
        70_000,
        3,
        2,
        2,
    ) and block_sizes.tolist() == [7 + 16 * 3 + 2 * 3]


def test_range_read_uses_only_overlapping_blocks_and_corrupt_file_is_rejected():
    ids = np.random.default_rng(0).integers(50_000, size=5000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 90)
    writer.add(pa.array([1, 2]), ids, np.array([4000, 1000]))
    writer.finish()
    content = bytearray(sink.getvalue())
    offsets = ShardReader(pa.BufferReader(content)).block_starts
    content[: offsets[7]], content[offsets[9] : offsets[-1]] = bytes(
        int(offsets[7])
    ), bytes(int(offsets[-1] - offsets[9]))
    assert (
        ShardReader(pa.BufferReader(content)).ids(900, 1100).tolist()
        == ids[900:1100].tolist()
    )

    content[-40] ^= 1
    for corrupt_content in (content, content[:-1], b""):
        with pytest.raises(ValueError):
            ShardReader(pa.BufferReader(corrupt_content))


def test_edge_case_texts_read_back_in_doc_id_order_with_reference_token_ids(
    spark, output
):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    rows = [*edge_case_rows(), (900, "the same id"), (-5, "before zero")]
    with sessions.settings(spark, MANY_TASKS_CONFIG):
        token_files = TokenWriter(tokens_per_shard=50).write_texts(
            documents(spark, rows), BpeTokenizer(path), output / "é 1"
        )
    # Simulate a partial file left by a task whose executor was lost.
    (Path(token_files.folder.path) / "shards" / "abandoned.tokens").write_bytes(
        b"TOKPFOR1"
    )
    actual = token_files.documents().orderBy("start").collect()
    reference = Tokenizer.from_file(path)

    expected = [
        (doc_id, (*reference.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == lengths_to_offsets(
        [len(row.ids) // 4 for row in actual]
    )[:-1].tolist()
    assert token_files.manifest().count() > 4 and all(
        4 * row.n_tokens == len(row.ids) for row in actual
    )
    range_bytes = b"".join(
        row.ids for row in token_files.stretch(7, 5000).orderBy("start").collect()
    )
    assert range_bytes == b"".join(row.ids for row in actual)[4 * 7 : 4 * 5000]


def test_write_ids_handles_nulls_empty_arrays_and_max_uint32(spark, output):
    df = spark.createDataFrame(
        [(3, [2**32 - 1, None, 0]), (1, None), (2, [])], "doc_id long, ids array<long>"
    )
    result_df = TokenWriter(end_id=None).write_ids(df, output).documents()
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 0, 0, b""),
        (2, 0, 0, b""),
        (3, 0, 2, b"\xff" * 4 + bytes(4)),
    ]
    assert TokenWriter().write_ids(df.limit(0), output / "empty").documents().isEmpty()
