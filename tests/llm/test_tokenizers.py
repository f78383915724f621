from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from tasteloom.llm import bpe
from tasteloom.llm.bpe import BpeTokenizer, MergeTable, decode_ids, encode_texts
from tasteloom.llm.inputs import (
    PIECE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from tasteloom.llm.token_counts import (
    WORD_START,
    PreTokenTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows, random_text

FRAGMENTS = [
    *"aAbzÉéß'sdt .,<|>!\n\t\r1",
    " ",
    "́",
    " ",
    "Σ",
    "İ",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request) -> tuple[BpeTokenizer, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text()
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(both, texts):
    tokenizer, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encoder()(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_and_decoding_match_reference_for_edge_case_rows(spark, both):
    tokenizer, reference = both
    rows = [
        *edge_case_rows(),
        (901, "a" * 50_001),
        (902, random_text(1, 3000).replace(" ", "")),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False)
        ] += 1
    actual = encode_texts(documents(spark, rows), tokenizer, round_trip=True).collect()
    assert (
        Counter((doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual)
        == expected
    )


def test_very_long_words_need_few_merge_rounds_and_match_reference(both, monkeypatch):
    tokenizer, reference = both
    rng = random.Random(0)
    rank_calls = []
    original_rank_of = tokenizer.merges.rank_of
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)),
        "".join(
            rng.choice("aeho") * rng.choice([1, 2, 3, 7, 150, 601]) for _ in range(1000)
        ),
        "".join(rng.choice("-=.!*") * rng.randrange(1, 400) for _ in range(500)),
    ]
    monkeypatch.setattr(
        tokenizer.merges,
        "rank_of",
        lambda *pair: rank_calls.append(1) or original_rank_of(*pair),
    )
    actual = tokenizer.encoder()(pa.array(words)).to_pylist()
    assert actual == [
        reference.encode(word, add_special_tokens=False).ids for word in words
    ]
    assert len(rank_calls) < 1000


def test_early_merging_is_disabled_when_merge_rules_have_forward_references():
    # The base symbols are 0 to 3. The first merge depends on token 4, which only the last merge produces.
    merges = MergeTable(*np.array([(4, 2, 5), (3, 3, 6), (0, 1, 4)], np.int32).T)
    ids, _ = merges.apply(np.array([0, 1, 2, 3, 3] * 20, np.int32), np.array([100]))
    assert merges.reach is None and ids.tolist() == [5, 6] * 20


def test_chunk_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    tokenizer, reference = both
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 3000)
    encode = tokenizer.encoder()
    for text in (random_text(seed, 200) for seed in range(6)):
        assert encode(pa.array([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]


def test_decoding_skips_null_and_unknown_ids(spark, both):
    tokenizer, reference = both
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [70, None, -1, 10**6, 71])],
        "doc_id long, ids array<int>",
    )
    assert to_multiset(decode_ids(encoded_df, tokenizer)) == Counter(
        [(1, ""), (2, ""), (3, reference.decode([70, 71]))]
    )


def test_unsupported_tokenizer_pipeline_is_rejected(tmp_path):
    Tokenizer(models.BPE({"a": 0, "aa": 1}, [("a", "a")])).save(
        str(tmp_path / "plain.json")
    )
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer(str(tmp_path / "plain.json"))


def enumerate_segmentations(word: str, model: UnigramModel):
    """Yield the negative log probability and token count of every segmentation of ``word``."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in model.log_probabilities:
            for cost, count in enumerate_segmentations(word[end:], model):
                yield cost - model.log_probabilities[word[:end]], count + 1


def test_trie_shares_prefixes_and_selects_most_likely_then_shortest_segmentation():
    model = UnigramModel(
        {
            "a": -1.0,
            "b": -2.0,
            "ab": -3.0,
            "ba": -3.5,
            "abb": -4.0,
            "bb": -1.5,
            "aaa": -3.25,
        }
    )
    words = sorted(
        f"{number:b}"[1:].translate(str.maketrans("01", "ab"))
        for number in range(2, 256)
    )
    trie = PreTokenTrie(words)
    assert len(trie.symbols) == len(words)
    expected = [min(enumerate_segmentations(word, model))[1] for word in words]
    assert trie.terminal_counts(model, model.piece_trie()).tolist() == expected


def test_unknown_character_counts_as_one_token_or_one_per_byte_with_fallback():
    for byte_fallback, expected in ((True, 5), (False, 3)):
        model = UnigramModel({"a": math.log(0.5)}, byte_fallback)
        assert PreTokenTrie(["a€a"]).terminal_counts(
            model, model.piece_trie()
        ).tolist() == [expected]


def test_token_counts_match_reference_unigram_tokenizer(spark):
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_TOKENIZER_FILE)
    )
    min_log_prob = min(model.log_probabilities.values())
    reserved_tokens = [
        ("<unk>", min_log_prob),
        *((f"<0x{byte:02X}>", min_log_prob) for byte in range(256)),
    ]
    reference = models.Unigram(
        [*reserved_tokens, *model.log_probabilities.items()], 0, True
    )
    rows = [*edge_case_rows(), (901, random_text(2, 3000).replace(" ", ""))]
    expected = Counter()
    for doc_id, text in rows:
        words = text.split(" ") if text else []
        expected[
            doc_id,
            sum(len(reference.tokenize(WORD_START + word)) for word in words),
            len(words),
        ] += 1
    assert to_multiset(count_tokens(documents(spark, rows), model)) == expected


def test_normalizer_from_model_file_is_applied(spark, tmp_path):
    # The appended protobuf bytes enable SentencePiece's remove_extra_whitespaces option.
    (tmp_path / "tidy.model").write_bytes(
        Path(resolve_tokenizer_path(PIECE_TOKENIZER_FILE)).read_bytes()
        + b"\x1a\x02\x20\x01"
    )
    model = UnigramModel.from_sentencepiece(str(tmp_path / "tidy.model"))
    docs_df = documents(spark, enumerate(["the end", "   the    end ", "  "]))
    assert to_multiset(count_tokens(docs_df, model)) == Counter(
        [(0, 2, 2), (1, 2, 2), (2, 0, 0)]
    )
