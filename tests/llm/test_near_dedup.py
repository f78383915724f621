from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm import confirmation, near_dedup
from tasteloom.llm.chosen_path import ChosenPathJoin
from tasteloom.llm.components import connected_components
from tasteloom.llm.flat import to_byte_matrix, rebatch_by_key
from tasteloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tasteloom.llm.shingles import SIGNATURE_BYTES, shingle_sets, compute_sketches
from tasteloom.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows) -> Counter:
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    for left, right in combinations(
        [
            doc_id
            for doc_id in shingles_by_id
            if doc_id is not None and shingles_by_id[doc_id]
        ],
        2,
    ):
        overlap = len(shingles_by_id[left] & shingles_by_id[right])
        if 100 * overlap >= 75 * (
            len(shingles_by_id[left]) + len(shingles_by_id[right]) - overlap
        ):
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: low if component == high else component
                for doc_id, component in component_ids.items()
            }
    return Counter(
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, _ in rows
    )


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def near_duplicate_rows() -> list:
    """Build test rows for near-duplicate detection.

    Covers pairs at and just below the Jaccard threshold, a transitive chain, near duplicates of varying
    similarity, and documents that share a passage.
    """
    texts = [
        numbered_words(f"p{i}w", 0, 4 + shingle_count)
        for i in range(20)
        for shingle_count in (100, 75 - i % 2)
    ]
    texts += [numbered_words("chain", 12 * i, 12 * i + 104) for i in range(25)]
    texts += [apply_random_edits(random_text(1, 150), i, 1 + i % 6) for i in range(90)]
    texts += [
        f"{random_text(2, 100)} {random_text(100 + i, 10 + i % 25)}" for i in range(70)
    ]
    texts += [
        "ONE two",
        "one  TWO\n",
        "É a",
        "é a",
        apply_random_edits(random_text(0, 20_000), 0, 300),
    ]
    ids = random.Random(0).sample(range(1000, 5000), len(texts))
    return [*edge_case_rows(20_000), *zip(ids, texts)]


def test_hashed_shingle_counts_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "A b c d e a B c d e",
        "xxxxxxxx xxxxxxxxx a\0 a " * 3,
    ]
    assert [len(hashes) for hashes in shingle_sets(pa.array(texts), 5)] == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "paths",
    [
        ChosenPathJoin(),
        ChosenPathJoin(least_meetings=0),
        ChosenPathJoin(leaf_size=4, block_size=12, max_depth=2),
    ],
)
def test_duplicate_clusters_match_brute_force(spark, monkeypatch, paths):
    monkeypatch.setattr(confirmation, "SHINGLES_PER_BLOCK", 10_000)
    assert to_multiset(
        find_near_duplicates(documents(spark, near_duplicate_rows()), paths)
    ) == brute_force_dedup(near_duplicate_rows())


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``confirmed`` call."""
    pair_counts = []

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return confirmation.confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "confirmed", confirmed_spy)
    return pair_counts


def test_long_templated_texts_are_pruned_without_shuffling_text(spark, compared):
    rows = [
        (
            i,
            f"{numbered_words('shared', 0, 6000)} {numbered_words(f'own{i}w', 0, 1600)}",
        )
        for i in range(100)
    ]
    result_df = find_near_duplicates(
        documents(spark, [*rows, (100, apply_random_edits(rows[7][1], 0, 100))])
    )
    assert (
        to_multiset(result_df.filter("NOT kept"), "doc_id", "component_id")
        == Counter([(100, 7)])
        and sum(compared) == 1
    )


def test_text_is_shuffled_once_per_tile_regardless_of_pair_count(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "SHINGLES_PER_BLOCK", 25_000)
    pairs_df = spark.createDataFrame(
        [(*pair, 488) for pair in combinations(range(60), 2)], near_dedup.PAIR_SCHEMA
    )
    tiled_pairs_df, tiled_texts_df = confirmation.tiles(
        pairs_df,
        spark.range(60).selectExpr("id AS doc_id", "'' AS text"),
        0,
        materialize,
    )
    assert tiled_pairs_df.count() == 1770 and to_multiset(
        tiled_texts_df, "doc_id"
    ) == Counter({(i,): 3 for i in range(60)})


def test_large_duplicate_cluster_needs_few_comparisons(spark, compared):
    rows = [(i, apply_random_edits(random_text(1, 200), i, 1)) for i in range(3000)]
    docs_df = documents(
        spark, [*rows, (5000, random_text(2, 200)), (5001, None), (None, "a")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        [(0,), (5000,), (5001,), (None,)]
    )
    assert sum(compared) < 3 * len(rows)


def test_chosen_path_trees_reach_target_recall_at_threshold():
    paths = ChosenPathJoin(recall=0.9)
    texts = [
        numbered_words(f"p{i}w", 0, 4 + shingle_count)
        for i in range(1500)
        for shingle_count in (100, 75)
    ]
    sketches = compute_sketches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}),
        5,
        paths.trees(),
        paths.seed,
    )
    rows = np.repeat(np.arange(len(texts)), paths.trees())
    nodes = sketches["roots"].values.to_numpy()
    for _ in range(paths.max_depth):
        parents, nodes = paths.children(
            nodes, to_byte_matrix(sketches["signature"], SIGNATURE_BYTES)[rows]
        )
        rows = rows[parents]
    colliding_rows = np.unique(
        rows[(rows % 2 == 0) & np.isin(nodes, nodes[rows % 2 == 1])]
    )
    assert 0.88 <= len(colliding_rows) / 1500 < 0.99


def test_connected_components_collapses_long_random_chain_to_star(spark):
    ids = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*map(sorted, pairwise(ids)), (50, 51), (50, 51)], "low long, high long"
    )
    assert to_multiset(connected_components(edges_df, materialize)) == Counter(
        [*((0, i) for i in range(1, 40)), (50, 51)]
    )


def test_no_key_spans_two_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 3], [4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == [1, 1, 1, 1, 2, 3, 3, 3, 4] and all(
        prev[-1] != curr[0] for prev, curr in pairwise(rebatched)
    )
