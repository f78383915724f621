"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """_hash _content _word _bits row suspect keep_id group_size kept count label turn size score lang_pred
              rejected found phrase value ids length piece start shard item bin offset sequence_id path group first
              low high sketch fingerprint n_shingles component_id hash sha1 id cell rank query_id""".split()

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces\n\nand\tmore ",
    "It's they'RE we've!'s 'll",
    "é ́a ΟΔΟΣ İstanbul ẞ ǅ Ÿ µ ÀÉÞ",
    "no break em　wide   x \x85y \x1cz\x00",
    "数据 处理。🙂🙂 👩‍👩‍👧 ½ ٣ 12,345.6",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "aaaaaaa aaaaaaaa .......... !!!",
    "one.two,three;four\nFive\n\nSix",
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and a dummy column for each name in ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    seed: int, num_words: int, syllables: str = "ta re mi no su ka lo the and ing er on"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row and a row with a null ID."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, long_text_words)]),
        (900, "said twice"),
        (900, "said twice"),
        (None, "no id"),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))
