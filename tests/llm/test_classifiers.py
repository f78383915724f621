from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, get, lit, when

from tasteloom.llm.language import fit_language_model, identify_languages
from tasteloom.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tasteloom.llm.subwords import SubwordHasher, SubwordLearner, SubwordModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
)

FAST_LEARNER = SubwordLearner(least_steps=1500)
SYLLABLES = {
    "aa": "ta re mi no su",
    "bb": "sch ung keit ö ver",
    "cc": "eau é ou ment ç",
}


def test_scoring_and_training_features_match_regardless_of_batching():
    hasher = SubwordHasher(bits=10)
    texts = pa.array([*EDGE_CASE_TEXTS, random_text(0, 40_000), "last one"])
    embeddings = np.random.default_rng(0).normal(size=(1024, 3))
    model = SubwordModel(hasher, [0, 1, 2], embeddings, np.eye(3), np.zeros(3))
    bags = pa.Table.from_batches(
        hasher.bags([pa.record_batch({"text": texts})])
    ).to_pylist()
    batch_logits = model.evidence(texts)
    np.testing.assert_allclose(
        batch_logits,
        [row["shares"] @ embeddings[row["buckets"]] for row in bags],
        atol=1e-6,
    )
    np.testing.assert_array_equal(
        batch_logits, [model.evidence(texts[i : i + 1])[0] for i in range(len(texts))]
    )


def reference_features(text: str, bits: int) -> list[tuple[float, list[int]]]:
    """Return the weight and hash buckets of each feature type, computed with plain Python integers."""
    golden_gamma, modulus = 0x9E3779B97F4A7C15, 2**64

    def splitmix64(value: int) -> int:
        value = (value + golden_gamma) % modulus
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % modulus
        value = (value ^ value >> 27) * 0x94D049BB133111EB % modulus
        return value ^ value >> 31

    def hash_word(word: bytes) -> int:
        lanes = {
            len(word) - i: word[i : i + 8].rjust(8, b"\0")
            for i in range(0, len(word), 8)
        }
        return sum(
            splitmix64(splitmix64(int.from_bytes(lane, "little")) + remaining)
            for remaining, lane in lanes.items()
        )

    def hash_ngram(ngram: str) -> int:
        return reduce(lambda acc, char: (acc + ord(char)) * golden_gamma, ngram, 1)

    word_hashes = list(map(hash_word, text.encode().split()))
    feature_groups = [
        (1 / 12, [hash_ngram(f" {text}    "[i : i + n]) for i in range(len(text) + 1)])
        for n in range(1, 5)
    ]
    feature_groups += [
        (1 / 3, word_hashes),
        (1 / 3, [splitmix64(curr - prev) for prev, curr in pairwise(word_hashes)]),
    ]
    return [
        (weight, [value % modulus >> 64 - bits for value in hashes])
        for weight, hashes in feature_groups
        if hashes
    ]


def test_logits_match_reference_mean_of_embeddings():
    embeddings, weights = np.split(
        np.random.default_rng(0).normal(size=(1027, 3)), [1024]
    )
    model = SubwordModel(
        SubwordHasher(bits=10), [0, 1, 2], embeddings, weights, np.zeros(3)
    ).folded()
    for text, logits in zip(EDGE_CASE_TEXTS, model.evidence(pa.array(EDGE_CASE_TEXTS))):
        mean = sum(
            weight * embeddings[buckets].mean(axis=0)
            for weight, buckets in reference_features(text or "", 10)
        )
        np.testing.assert_allclose(logits, mean @ weights, atol=1e-12)


def test_sampling_continues_past_texts_that_exceed_byte_budget(spark):
    rows = [(i, "long " * 1200 if i % 4 == 0 else "short") for i in range(400)]
    labels_df = spark.range(400).selectExpr("id AS doc_id", "1 AS label")
    sample = replace(FAST_LEARNER, max_bytes=10_000).sample(
        documents(spark, rows), labels_df
    )
    assert sorted(example.size for example in sample.examples) == [5] * 300 + [6000]


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rows = [(i, random_text(i, 30)) for i in range(600)]
    labels_df = spark.range(700).selectExpr(
        "id AS doc_id", "if(id < 5, 'rare', 'common') AS label"
    )
    sample, repartitioned_sample = (
        replace(FAST_LEARNER, max_examples=50).sample(
            documents(spark, rows, n), labels_df
        )
        for n in (1, 5)
    )
    assert (sample.labels, sample.totals.tolist(), len(sample.examples)) == (
        ["common", "rare"],
        [595, 5],
        50,
    )
    assert sum(example.label for example in sample.examples) == 5
    assert [example.size for example in sample.examples] == [
        example.size for example in repartitioned_sample.examples
    ]
    small_sample = replace(FAST_LEARNER, max_bytes=2000).sample(
        documents(spark, rows), labels_df
    )
    assert 1700 < sum(example.size for example in small_sample.examples) <= 2000


def test_quality_model_learns_labels_and_scores_all_edge_cases(spark):
    # The low-quality documents are synthetic text, deliberately corrupted for this test.
    rows = [
        (1000 + i, random_text(i, 60).replace(" ", " " if i % 4 else "$$$ "))
        for i in range(160)
    ]
    labels = [(1000 + i, int(i % 4 > 0)) for i in range(80)] + [
        (None, 1),
        (1100, None),
        (0, 1),
        (5000, 0),
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int"), FAST_LEARNER
    )
    scores = docs_df.select("doc_id", quality_score(model)).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.filter("doc_id >= 1000").collect()} == {
        1000 + i for i in range(160) if i % 4
    }


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1.0), ([(4, 1)], 1.0), ([(4, 0)], 0.0)]
)
def test_quality_score_is_constant_without_both_classes(spark, marks, score):
    docs_df = documents(spark, edge_case_rows(10))
    model = fit_quality_model(
        docs_df, spark.createDataFrame(marks, "doc_id long, quality int"), FAST_LEARNER
    )
    assert set(to_multiset(docs_df.select(quality_score(model)))) == {(score,)}


def test_identifies_languages_and_rejects_uncertain_predictions(spark):
    languages = list(SYLLABLES)
    rows = [
        (1000 + i, random_text(i, 5 + i % 60, SYLLABLES[languages[i % 3]]))
        for i in range(300)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            *edge_case_rows(),
            (950, "Совсем другой алфавит"),
            (951, "12 + 34 = 46"),
        ],
    )
    lang_label = when(
        col("doc_id").between(1000, 1199),
        get(lit(languages), expr("int(doc_id - 1000) % 3")),
    )
    model = fit_language_model(docs_df.withColumn("lang", lang_label), FAST_LEARNER)
    predictions = (
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score", "rejected")
        .collect()
    )
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [predictions_by_id[1000 + i].lang_pred for i in range(200, 300)] == [
        languages[i % 3] for i in range(200, 300)
    ]
    assert sum(predictions_by_id[1000 + i].rejected for i in range(200, 300)) <= 3
    assert (
        predictions_by_id[950].rejected
        and predictions_by_id[950].lang_pred in languages
    )
    assert {predictions_by_id[doc_id][1:] for doc_id in (0, 1, 2, 951)} == {
        ("und", 0.0, True)
    }


def test_all_texts_are_undetermined_without_language_labels(spark):
    docs_df = documents(spark, edge_case_rows(10)).withColumn("lang", lit(None))
    assert set(
        to_multiset(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0.0)}
