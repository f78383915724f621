"""Language identification using averaged subword embeddings, with rejection of low-confidence predictions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from tasteloom.llm.subwords import TrainingSample, SubwordLearner, SubwordModel, softmax

UNDETERMINED = "und"
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 4, 17)
SHRINKAGE_BYTES_GRID = (8, 16, 32, 64, 128)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier calibrated by temperature scaling and shrinkage for short texts.

    Logits (before the bias) are divided by ``temperature``, and halved for a text of ``doubt_bytes`` bytes.
    """

    classifier: SubwordModel
    temperature: float = 1.0
    doubt_bytes: float = SHRINKAGE_BYTES_GRID[0]

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        scale = sizes / (sizes + self.doubt_bytes) / self.temperature
        return softmax(logits * scale[:, None] + self.classifier.bias)


def fit_language_model(
    docs: DataFrame, learner: SubwordLearner = SubwordLearner()
) -> LanguageModel:
    """Train on the ``text`` of the ``docs`` that have a ``lang``, holding out a fifth of the sample for calibration."""
    sample = learner.sample(
        docs, docs.select("doc_id", col("lang").cast("string").alias("label"))
    )
    train_examples = list(sample.examples)
    holdout_slice = slice(CALIBRATION_STRIDE - 1, None, CALIBRATION_STRIDE)
    del train_examples[holdout_slice]
    classifier = learner.descend(replace(sample, examples=train_examples))
    return _calibrate(
        classifier, replace(sample, examples=sample.examples[holdout_slice])
    )


def _calibrate(classifier: SubwordModel, holdout: TrainingSample) -> LanguageModel:
    """Grid-search the temperature and shrinkage that minimize cross-entropy on ``holdout``.

    Label smoothing is equivalent to adding one example of unknown language.
    """
    if not holdout.examples:
        return LanguageModel(classifier)
    logits = np.array([classifier.evidence_of(example) for example in holdout.examples])
    labels, sizes = np.array(
        [(example.label, example.size) for example in holdout.examples]
    ).T
    num_classes = len(holdout.labels)
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )
    weights = holdout.totals[labels] / np.bincount(labels)[labels]

    def cross_entropy(model: LanguageModel) -> float:
        return -weights @ (
            targets * np.log(model.probabilities(logits, sizes) + 1e-300)
        ).sum(axis=1)

    return min(
        (
            LanguageModel(classifier, *params)
            for params in product(TEMPERATURES, SHRINKAGE_BYTES_GRID)
        ),
        key=cross_entropy,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

    ``rejected`` flags scores below ``min_score``. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if the model has no labels. Ties go to the language that sorts first. Existing columns with any of
    the three output names are overwritten, and duplicate rows get the same result.
    """
    languages = pa.array(model.classifier.labels, pa.string())

    @arrow_udf("lang STRING, score DOUBLE")
    def predict_language(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        probabilities = model.probabilities(model.classifier.evidence(texts), sizes)
        arrays = [
            languages.take(probabilities.argmax(axis=1)),
            probabilities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(arrays, ["lang", "score"])

    text = col("text").cast("string")
    prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if len(languages):
        prediction = when(text.rlike(r"\p{L}"), predict_language(text)).otherwise(
            prediction
        )
    score = col("lang_pred.score")
    output_cols = {
        "lang_pred": col("lang_pred.lang"),
        "score": score,
        "rejected": score < min_score,
    }
    return docs.withColumn("lang_pred", prediction).withColumns(output_cols)
