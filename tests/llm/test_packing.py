from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tasteloom.llm.bin_packing import UNPLACED, Island
from tasteloom.llm.bpe import BpeTokenizer
from tasteloom.llm.inputs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tasteloom.llm.packing import GeneticPacker, assemble_sequences, tokenize_and_chunk
from tests.llm.corpus import to_multiset, documents, edge_case_rows


def make_triplet_lengths(num_bins: int, seed: int = 0) -> np.ndarray:
    """Generate lengths whose triplets exactly fill bins of capacity 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2 + 1)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def assert_gapless(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        sorted_pdf["offset"] == end_offsets - sorted_pdf["length"]
    ).all() and end_offsets.max() <= capacity


def test_best_fit_selects_tightest_bin():
    island = Island(np.array([7, 6, 4, 3, 2]), 10, np.random.default_rng(0))
    assert island.best_fit(np.array([5, 2, UNPLACED, UNPLACED, UNPLACED])).tolist() == [
        1,
        0,
        0,
        1,
        2,
    ]


def test_crossover_injects_whole_bin_and_places_every_item_once():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    child = island.crossover(
        np.array([0, 0, 1, 1, 1, 2]),
        donor=np.array([0, 1, 0, 1, 1, 0]),
        injected_bins=1,
    )
    assert island.fills(child).tolist() == [10, 10] and island.is_optimal(child)


def test_evolution_with_migration_improves_on_initial_population_regardless_of_partitioning(
    spark,
):
    chunks_df = spark.createDataFrame(
        pd.DataFrame(
            {"doc_id": range(600), "piece": 0, "length": make_triplet_lengths(200)}
        )
    )
    initial_pdf = (
        GeneticPacker(1000, epochs=1, generations=0).pack(chunks_df).toPandas()
    )
    evolved_df = GeneticPacker(1000, generations=300).pack(chunks_df)
    assert_gapless(evolved_df.toPandas(), 1000)
    assert (
        200
        <= evolved_df.toPandas()["sequence_id"].nunique()
        < initial_pdf["sequence_id"].nunique()
    )
    assert to_multiset(evolved_df) == to_multiset(
        GeneticPacker(1000, generations=300).pack(chunks_df.repartition(7))
    )


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    rows = [*edge_case_rows(5000), (901, "a " * 63), (902, "a " * 64)]
    reference = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        expected.update(
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    packed_df = GeneticPacker(64, pieces_per_shard=50).pack(
        tokenize_and_chunk(documents(spark, rows), BpeTokenizer(path), 7, 64)
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids in assemble_sequences(packed_df).collect()
    }
    actual_chunks = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    ]
    assert (
        Counter((*keys, tuple(ids.tolist())) for *keys, ids in actual_chunks)
        == expected
    )
    assert_gapless(packed_df.toPandas(), 64)


def test_unplaceable_chunks_get_nulls_and_extra_columns_are_preserved(spark):
    rows = [
        (i, 0, length, "s", "i", "o")
        for i, length in enumerate([None, 0, 11, 10, 5, 5])
    ]
    chunks_df = spark.createDataFrame(
        rows, ["doc_id", "piece", "length", "shard", "item", "offset"]
    )
    packed_rows = sorted(
        GeneticPacker(10).pack(chunks_df).collect(), key=lambda row: row.doc_id
    )
    assert [row.offset for row in packed_rows] == [None, None, None, 0, 0, 5]
    assert {(row.shard, row.item) for row in packed_rows} == {("s", "i")}
