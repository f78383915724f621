"""Token counting for a unigram model, with the Viterbi forward pass shared across a trie of pre-tokens.

A unigram tokenizer segments each pre-token into the pieces with the lowest total cost. The best cost of a
prefix does not depend on what follows it, so pre-tokens with a common prefix share that computation.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tasteloom.llm.flat import lengths_to_offsets, split_batches

WORD_START = "▁"
BYTES_PER_TRIE = 8 << 20
COST_UNITS_PER_NAT = 1 << 20
UNKNOWN_PENALTY = 10.0
# A score packs the cost into its high bits and the token count into its low bits, so one integer
# addition updates both and ties on cost are broken in favour of fewer tokens.
COUNT_BITS = 32
PIECE_END = ""


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their log-probabilities. An out-of-vocabulary character takes one token, or one per byte."""

    log_probabilities: Mapping[str, float]
    byte_fallback: bool = True
    normalizer: sentencepiece.SentencePieceProcessor | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the pieces and normaliser from a SentencePiece model file.

        A unigram model stores log-probabilities. A BPE model stores integer ranks instead, so its
        pieces are assigned probabilities by rank using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            dict(zip(processor.id_to_piece(ids), scores.tolist())),
            any(map(processor.is_byte, range(len(processor)))),
            processor,
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split before every ``WORD_START``. Without a normaliser, only spaces change."""
        if self.normalizer is None:
            normalized = [
                text and f" {text}".replace(" ", WORD_START)
                for text in texts.to_pylist()
            ]
        else:
            normalized = [
                text and self.normalizer.normalize(text) for text in texts.to_pylist()
            ]
        delimited = [
            text.replace(WORD_START, f" {WORD_START}").lstrip(" ") if text else None
            for text in normalized
        ]
        return pc.split_pattern(pa.array(delimited, pa.string()), " ")

    def piece_trie(self) -> dict:
        """Build a trie of nested dicts keyed by character. ``PIECE_END`` maps to the score of a complete piece."""
        root: dict = {}
        for piece, log_probability in self.log_probabilities.items():
            node = root
            for symbol in piece:
                node = node.setdefault(symbol, {})
            node[PIECE_END] = _encode_cost(log_probability) + 1
        return root

    def unknown_cost(self) -> int:
        return _encode_cost(
            min(self.log_probabilities.values(), default=0.0) - UNKNOWN_PENALTY
        )


def _encode_cost(log_probability: float) -> int:
    return round(-log_probability * COST_UNITS_PER_NAT) << COUNT_BITS


class PreTokenTrie:
    """A trie stored in depth-first order as one symbol and depth per node. Built from sorted pre-tokens."""

    def __init__(self, pre_tokens: Iterable[str]):
        self.depths = array("i")
        self.terminals = array("q")
        suffixes, previous = [], ""
        for pre_token in pre_tokens:
            prefix_length = 0
            for symbol, previous_symbol in zip(pre_token, previous):
                if symbol != previous_symbol:
                    break
                prefix_length += 1
            suffixes.append(pre_token[prefix_length:])
            self.depths.extend(range(prefix_length + 1, len(pre_token) + 1))
            self.terminals.append(len(self.depths) - 1)
            previous = pre_token
        self.symbols = "".join(suffixes)

    def terminal_counts(self, model: UnigramModel, piece_trie: dict) -> np.ndarray:
        """Return the token count of each pre-token, using one Viterbi step per node."""
        unknown_cost = model.unknown_cost()
        count_mask = (1 << COUNT_BITS) - 1
        counts = array("q")
        # For each node on the path from the root: the partial piece matches, each with the score of the text before it.
        path = [[(piece_trie, 0)]]
        for symbol, depth in zip(self.symbols, self.depths):
            best_score, active_matches = math.inf, []
            for node, prefix_score in path[depth - 1]:
                if child := node.get(symbol):
                    active_matches.append((child, prefix_score))
                    if (
                        PIECE_END in child
                        and (score := prefix_score + child[PIECE_END]) < best_score
                    ):
                        best_score = score
            if PIECE_END not in piece_trie.get(symbol, ()):
                n_tokens = len(symbol.encode()) if model.byte_fallback else 1
                best_score = min(
                    best_score, path[depth - 1][-1][1] + unknown_cost + n_tokens
                )
            active_matches.append((piece_trie, best_score))
            path[depth:] = [active_matches]
            counts.append(best_score & count_mask)
        return np.asarray(counts)[np.asarray(self.terminals)]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``n_pre_tokens`` for each row's full ``text``, without a shuffle.

    A pre-token begins at the start of the normalised text and at each space. Null and empty texts have none. Ties
    between equally likely segmentations go to the one with fewer tokens. Null and duplicate ids pass through,
    other columns are ignored, and empty input returns no rows.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_trie = model.piece_trie()
        for batch in split_batches(batches, BYTES_PER_TRIE):
            pre_tokens = model.pre_tokens(batch["text"])
            encoded = pc.dictionary_encode(pre_tokens.flatten())
            order = pc.sort_indices(encoded.dictionary)
            trie = PreTokenTrie(encoded.dictionary.take(order).to_pylist())
            counts = np.empty(len(order), np.int64)
            counts[order.to_numpy()] = trie.terminal_counts(model, piece_trie)
            n_pre_tokens = (
                pc.list_value_length(pre_tokens)
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            n_tokens = np.diff(
                lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                    lengths_to_offsets(n_pre_tokens)
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_pre_tokens": n_pre_tokens,
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    return texts.mapInArrow(
        count_partition, "doc_id BIGINT, n_tokens BIGINT, n_pre_tokens BIGINT"
    )
