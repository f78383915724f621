"""Vectorised byte-pair encoding (BPE) and decoding of DataFrames.

Each task splits its texts into short chunks and encodes each distinct chunk once. The symbols of all
words are stored in one flat array. Each round merges the lowest-rank pair in every word, looking ranks up
by binary search over the sorted pair keys. In long words it also merges every pair whose rank is a local
minimum within the maximum token span, so a word of any size takes a few hundred rounds. Ids and decoded
texts match those of the ``tokenizers`` library, which is used here to normalise and split chunks that are
not plain words, and to convert each row's looked-up tokens back into text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tasteloom.llm.flat import (
    to_byte_buffer,
    lengths_to_offsets,
    split_batches,
    slice_by_size,
)
from tasteloom.llm.pre_tokens import PreTokenizer
from tasteloom.llm.workers import tidy

BYTES_PER_BATCH = 2 << 20
IDS_PER_BATCH = 1 << 20
REMEMBERED_BYTES = 8 << 20
NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, stored as sorted pair keys with their ranks and the merged symbol for each rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = np.append(self._keys(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], merged
        self.ranks = np.append(order[:-1], NO_MERGE).astype(np.int32)
        self.reach = _max_token_span(left.tolist(), right.tolist(), merged.tolist())

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pc.dictionary_encode(self._keys(left, right))
        unique_keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.keys, unique_keys)
        return np.where(
            self.keys[indices] == unique_keys, self.ranks[indices], NO_MERGE
        ).take(pairs.indices.to_numpy())

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within words of the given positive lengths. Return the token ids and the count per word."""
        word_count = len(lengths)
        words = np.arange(word_count, dtype=np.int32)
        symbols = symbols.copy()
        ranks = self.rank_of(symbols, np.roll(symbols, -1))
        done_ids, done_words = [symbols[:0]], [words[:0]]
        while len(words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            done_ids.append(symbols[~keep_mask])
            done_words.append(np.repeat(words[~is_active], lengths[~is_active]))

            merge_mask = keep_mask & (ranks == target_ranks)
            if self.reach and lengths.max() > 3 * self.reach:
                merge_mask[_find_local_rank_minima(self.reach, ranks)] = True
            positions = _drop_overlapping_pairs(np.flatnonzero(merge_mask))
            symbols[positions], keep_mask[positions + 1] = (
                self.merged[ranks[positions]],
                False,
            )
            ranks[positions] = -1
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[
                is_active
            ]
            words = words[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            # Only the pairs on either side of a newly merged symbol need their rank recomputed.
            is_merged = ranks < 0
            stale = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale] = self.rank_of(symbols[stale], symbols[stale + 1])
        word_ids = np.concatenate(done_words)
        return np.concatenate(done_ids)[
            np.argsort(word_ids, kind="stable")
        ], np.bincount(word_ids, minlength=word_count)


def _max_token_span(left: list[int], right: list[int], merged: list[int]) -> int | None:
    """Return the longest token's length in symbols, or None if a merge produces a token that an earlier merge uses."""
    spans, used = {}, set()
    for first, second, token in zip(left, right, merged):
        used.update((first, second))
        if token in used:
            return None
        spans[token] = max(
            spans.get(token, 1), spans.get(first, 1) + spans.get(second, 1)
        )
    return max(spans.values(), default=1)


def _find_local_rank_minima(max_span: int, ranks: np.ndarray) -> np.ndarray:
    """Return the positions of pairs with no lower rank within ``max_span`` symbols, which are safe to merge early.

    Only a token built from a lower-rank pair could consume one of their symbols first, and no token is that long.
    """
    block_minima = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), max_span)), 1, "edge"
    )
    window_minima = np.minimum.reduce(
        [block_minima[:-2], block_minima[1:-1], block_minima[2:]]
    ).repeat(max_span)[: len(ranks)]
    positions = np.flatnonzero((ranks == window_minima) & (ranks != NO_MERGE))
    # A run of one repeated symbol merges left to right, so defer it until its left end is eligible.
    starts = _run_starts(positions)
    return positions[ranks[starts - 1] != ranks[starts]]


def _run_starts(positions: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (such as a repeated symbol), starting from the left."""
    return positions[(positions - _run_starts(positions)) & 1 == 0]


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file, with or without an end-of-word suffix."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        hf_tokenizer = Tokenizer.from_file(path)
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        vocabulary = hf_tokenizer.get_vocab()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.merges = MergeTable(*np.array(merge_rules, np.int32).reshape(-1, 3).T)
        self.splitter = PreTokenizer(config, hf_tokenizer)
        self.decoder = hf_tokenizer.decoder
        self.tokens = pa.array(
            [
                hf_tokenizer.id_to_token(token_id)
                for token_id in range(max(vocabulary.values()) + 1)
            ]
        )

        suffix = model.get("end_of_word_suffix") or ""
        self.inner_ids = np.array(
            [vocabulary[symbol] for symbol in _byte_symbols()], np.int32
        )
        self.final_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in _byte_symbols()], np.int32
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to lists of token ids, using a size-bounded chunk cache."""
        empty_cache = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        cached_chunks, cached_ids = empty_cache

        def encode(texts: pa.Array) -> pa.ListArray:
            nonlocal cached_chunks, cached_ids
            if cached_chunks.nbytes > REMEMBERED_BYTES:
                cached_chunks, cached_ids = empty_cache
            chunks, offsets = self.splitter.chunks(texts)
            dict_array = pc.dictionary_encode(pa.concat_arrays([cached_chunks, chunks]))
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    self._encode_chunks(dict_array.dictionary[len(cached_chunks) :]),
                ]
            )
            ids, cached_chunks = (
                cached_ids.take(dict_array.indices[len(cached_chunks) :]),
                dict_array.dictionary,
            )
            return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

        return encode

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self.splitter.words(chunks)
        added_ids = words.values.field("id").to_numpy()
        # Treat each added token as a single-symbol word.
        content, offsets = to_byte_buffer(
            pc.if_else(added_ids < 0, words.values.field("text"), " ")
        )
        symbols = self.inner_ids[content]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = np.where(
            added_ids < 0, self.final_ids[content[last_positions]], added_ids
        )
        ids, counts = self.merges.apply(symbols, np.diff(offsets))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[words.offsets.to_numpy()].astype(np.int32), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets, tokens = (
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
                tokens.drop_null(),
            )
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if self.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self.decoder.decode(tokens) for tokens in token_lists.to_pylist()],
            pa.string(),
        )


def _byte_symbols() -> list[str]:
    """Return the vocabulary symbol for each byte: visible bytes map to themselves, the rest to U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def encode_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and ``ids``, plus ``decoded`` if ``round_trip`` is set.

    Requires no shuffle. Null or empty text yields no ids. Special tokens are not added, but are recognised
    in the text. Null and duplicate ``doc_id``s pass through, and other columns are ignored.
    """

    @tidy
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_batches(batches, BYTES_PER_BATCH):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", tokenizer.decode(encoded["ids"]))
                if round_trip
                else encoded
            )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if round_trip else ""
    )
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(encode_partition, schema)


def decode_ids(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``. A null or empty list yields an empty string."""

    @tidy
    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(),
                IDS_PER_BATCH,
            ):
                sub_batch = batch[row_slice]
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "decoded": tokenizer.decode(sub_batch["ids"]),
                    }
                )

    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_partition, "doc_id BIGINT, decoded STRING")
