from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import count, length, lit

from tasteloom.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tasteloom.llm.screening import with_bloom_flag, bloom_left_join
from tests.llm.corpus import to_multiset, documents, edge_case_rows

DUPLICATE_ROWS = [(100 + i, text) for i, (_, text) in enumerate(edge_case_rows())]
ROWS = [
    *edge_case_rows(),
    *DUPLICATE_ROWS,
    (200, "A"),
    (201, "é"),
    (202, "é"),
    (None, "alone"),
    (-(2**63), "a"),
]


def colliding_hash(content):
    return (length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize(
    ("keep", "hasher"), [("smallest", content_hash), ("largest", colliding_hash)]
)
def test_groups_duplicates_by_exact_bytes_despite_hash_collisions(spark, keep, hasher):
    expected_groups, expected_rows = Counter(), set()
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = {"smallest": min, "largest": max}[keep](
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected_groups[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
        expected_rows |= {(doc_id, text)} if doc_id == keep_id else set()
    docs_df = documents(spark, ROWS)
    assert (
        to_multiset(find_exact_duplicates(docs_df, keep, hasher=hasher))
        == expected_groups
    )
    deduplicated_df = drop_exact_duplicates(docs_df, keep, hasher)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(expected_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 50).withColumn("found", lit(1))
    flagged_ids = {
        row.id
        for row in with_bloom_flag(df, lookup_df, "id").filter("suspect").collect()
    }
    assert set(range(0, 50_000, 50)) <= flagged_ids and len(flagged_ids) < 1020
    assert tuple(
        bloom_left_join(df, lookup_df, "id").agg(count("*"), count("found")).first()
    ) == (50_000, 1000)
