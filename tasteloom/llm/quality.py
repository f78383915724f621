"""A supervised quality classifier on averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tasteloom.llm.subwords import SubwordLearner, SubwordModel, softmax
from tasteloom.llm.workers import release_memory

GOOD, BAD = 1, 0
MIN_QUALITY_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, learner: SubwordLearner = SubwordLearner()
) -> SubwordModel:
    """Train the classifier on ``text``, using only the ``docs`` whose ``quality`` in ``labels`` is 0 or 1."""
    valid_labels = labels.filter(col("quality").isin(GOOD, BAD)).select(
        "doc_id", col("quality").alias("label")
    )
    model = learner.descend(learner.sample(docs, valid_labels))
    release_memory()
    return model


def quality_score(model: SubwordModel, text_col: str = "text") -> Column:
    """Return the probability that the full text is of good quality.

    Null is scored as the empty string, and identical texts get identical scores. A model trained without
    bad documents scores every text 1, and one trained only on bad documents scores every text 0.
    """
    if len(model.labels) < 2:
        return lit(float(BAD not in model.labels))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for logits in map(model.evidence, batches):
            yield pa.array(
                np.ascontiguousarray(
                    softmax(logits + model.bias)[:, model.labels.index(GOOD)]
                )
            )
        release_memory()

    return score(col(text_col).cast("string"))


def drop_low_quality(
    docs: DataFrame, model: SubwordModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``min_score``, keeping all columns. Rows are scored independently."""
    return docs.filter(quality_score(model) >= min_score)
