"""Text classifier that mean-pools hashed subword embeddings and applies a linear softmax layer.

Spark draws a bounded sample of the labelled documents and converts their full texts into bags of
features. The model is trained on these with stochastic gradient descent in NumPy. Model size depends
only on the hyperparameters, and scoring a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
)

from tasteloom.functions.draws import DEFAULT_SEED, random_uniform
from tasteloom.llm.flat import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    split_batches,
    slice_texts_by_size,
    hash_words,
)
from tasteloom.session import scratch

BYTES_PER_BATCH = 128 << 10
MAX_LABELS = 1000


class Example(NamedTuple):
    """A labelled document: its distinct hash buckets, their pooling weights, and its size in bytes."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray
    size: int


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled examples whose labels index into ``labels``, with per-label row counts for the full dataset."""

    labels: list
    totals: np.ndarray
    examples: Sequence[Example]


class FeatureGroup(NamedTuple):
    """Features of one type: the buckets of all texts, each text's start and end offsets, and the group weight."""

    buckets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weight: float

    def shares(self) -> np.ndarray:
        """Return, for each text, the pooling weight of a single feature in this group."""
        return np.where(
            self.ends > self.starts,
            self.weight / np.maximum(self.ends - self.starts, 1),
            0,
        )


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words, word bigrams and character n-grams of length 1 to ``longest_ngram`` into ``2 ** bits`` buckets.

    Each feature type gets a third of the pooling weight, so the far more numerous n-grams do not dominate.
    """

    bits: int = 18
    longest_ngram: int = 4

    def features(self, texts: pa.Array) -> Iterator[FeatureGroup]:
        shift = 64 - self.bits
        padding = " " * self.longest_ngram
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [f" {text.decode(errors='replace')}{padding}" for text in raw_texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        offsets = lengths_to_offsets([len(text) for text in padded])
        ngrams = np.ones(len(code_points) + 1, np.uint64)
        for i in range(self.longest_ngram):
            ngrams = (ngrams[:-1] + code_points[i:]) * GOLDEN_GAMMA
            yield FeatureGroup(
                (ngrams >> shift).view(np.int64),
                offsets[:-1],
                offsets[1:] - len(padding),
                1 / 3 / len(padding),
            )

        words, offsets = hash_words(texts)
        words = np.append(words, np.zeros(2, np.uint64))
        starts = offsets[:-1]
        ends = offsets[1:]
        yield FeatureGroup((words >> shift).view(np.int64), starts, ends, 1 / 3)
        # Hashing the difference puts all repeated-word bigrams in one bucket, so the model can learn repetition.
        yield FeatureGroup(
            (mix64(np.diff(words)) >> shift).view(np.int64),
            starts,
            np.maximum(starts, ends - 1),
            1 / 3,
        )

    def bags(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its distinct ``buckets`` and their pooling weights (``shares``)."""
        for batch in split_batches(batches, BYTES_PER_BATCH):
            groups, buckets, shares = list(self.features(batch["text"])), [], []
            for i, group_shares in enumerate(
                np.column_stack([group.shares() for group in groups])
            ):
                doc_buckets = [
                    group.buckets[group.starts[i] : group.ends[i]] for group in groups
                ]
                encoded = pc.dictionary_encode(
                    np.concatenate(doc_buckets).astype(np.int32)
                )
                bucket_shares = np.bincount(
                    encoded.indices,
                    np.repeat(group_shares, [len(part) for part in doc_buckets]),
                )
                buckets.append(encoded.dictionary.to_numpy())
                shares.append(bucket_shares.astype(np.float32))
            with_buckets = batch.drop_columns("text").append_column(
                "buckets", pa.array(buckets)
            )
            yield with_buckets.append_column("shares", pa.array(shares))


@dataclass(frozen=True)
class SubwordModel:
    hasher: SubwordHasher
    labels: list
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's logits without the bias term. Null texts are treated as empty."""
        pooled = np.zeros((len(texts), self.embeddings.shape[1]))
        for rows in slice_texts_by_size(texts, BYTES_PER_BATCH):
            for group in self.hasher.features(texts[rows]):
                bounds = np.column_stack([group.starts, group.ends]).ravel()
                shares = group.shares()
                for dim, column in enumerate(self.embeddings.T):
                    pooled[rows, dim] += (
                        np.add.reduceat(column.take(group.buckets), bounds)[::2]
                        * shares
                    )
        return pooled @ self.weights

    def evidence_of(self, example: Example) -> np.ndarray:
        return example.shares @ self.embeddings[example.buckets] @ self.weights

    def folded(self) -> SubwordModel:
        """Return an equivalent model with at most one dimension per label, which is cheaper to distribute and apply."""
        basis, weights = np.linalg.qr(self.weights)
        return SubwordModel(
            self.hasher,
            self.labels,
            np.asfortranarray(self.embeddings @ basis),
            weights,
            self.bias,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordLearner:
    """Training hyperparameters. The sample is capped at ``max_examples`` full texts and ``max_bytes`` in total.

    ``damping`` is the initial AdaGrad accumulator value. It limits early updates to rare features to reduce overfitting.
    """

    hasher: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    learning_rate: float = 10.0
    output_rate: float = 0.02
    damping: float = 0.01
    epochs: int = 3
    least_steps: int = 6000
    max_examples: int = 4000
    max_bytes: int = 16 << 20
    seed: int = DEFAULT_SEED

    def sample(self, docs: DataFrame, labels: DataFrame) -> TrainingSample:
        """Draw a roughly class-balanced sample of the ``docs`` that have a row in ``labels`` (``doc_id``, ``label``).

        Selection reads only ids. Rows with a null id or label are ignored. A text that exceeds the remaining
        ``max_bytes`` budget is skipped, and later texts are still considered.
        """
        labelled = labels.filter("label IS NOT NULL").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        label_counts = sorted(
            labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"there are more than {MAX_LABELS} labels")
        names = [row["label"] for row in label_counts]
        counts = [row["count"] for row in label_counts]
        if not names:
            return TrainingSample([], np.zeros(0), [])

        label_index = (array_position(lit(names), col("label")) - 1).cast("int")
        sort_key = random_uniform(self.seed, "doc_id") * get(lit(counts), label_index)
        candidates = labelled.select(
            "doc_id", label_index.alias("label"), sort_key.alias("turn")
        )
        selected = broadcast(
            candidates.orderBy("turn", "label").limit(self.max_examples)
        )
        texts = docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        with scratch(docs.sparkSession) as store:
            sampled = store(
                texts.join(selected, "doc_id")
                .groupBy("turn", "label")
                .agg(F.min("text").alias("text"))
            )
            schema = "turn DOUBLE, label INT, size INT, buckets ARRAY<INT>, shares ARRAY<FLOAT>"
            bags = (
                self._within_budget(sampled)
                .mapInArrow(self.hasher.bags, schema)
                .toArrow()
            )
        order = np.lexsort([bags["label"].to_numpy(), bags["turn"].to_numpy()])
        return TrainingSample(
            names,
            np.array(counts, float),
            [_build_example(bags, i) for i in order.tolist()],
        )

    def _within_budget(self, sampled: DataFrame) -> DataFrame:
        with_size = sampled.withColumn("size", octet_length("text"))
        remaining_bytes = self.max_bytes
        skipped_keys = []
        for sort_key, size in sorted(with_size.select("turn", "size").collect()):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                skipped_keys.append(sort_key)
        return with_size.filter(
            ~array_contains(
                from_json(lit(str(skipped_keys)), "array<double>"), col("turn")
            )
        )

    def descend(self, sample: TrainingSample) -> SubwordModel:
        """Minimise cross-entropy with per-example SGD and an adaptive learning rate per bucket (AdaGrad)."""
        rng = np.random.default_rng(self.seed)
        n_classes = len(sample.labels)
        embeddings = np.zeros((1 << self.hasher.bits, self.dimensions), np.float32)
        grad_sq_sums = np.full(len(embeddings), self.damping, np.float32)
        weights = rng.normal(
            0, self.dimensions**-0.5, (self.dimensions, n_classes)
        ).astype(np.float32)
        bias = np.zeros(n_classes, np.float32)

        n_examples = len(sample.examples)
        epochs = max(self.epochs, math.ceil(self.least_steps / max(n_examples, 1)))
        order = np.concatenate(
            [rng.permutation(n_examples) for _ in range(epochs)]
        ).tolist()
        for step, index in enumerate(order):
            label, buckets, shares, _ = sample.examples[index]
            vectors = embeddings.take(buckets, axis=0)
            pooled = shares @ vectors
            error = softmax(pooled @ weights + bias)
            error[label] -= 1
            grad = weights @ error
            lr_decay = 1 - step / len(order)
            grad_sq_sums[buckets] = updated_sums = grad_sq_sums.take(
                buckets
            ) + shares**2 * (grad @ grad)
            embeddings[buckets] = vectors - np.outer(
                self.learning_rate * lr_decay * shares / np.sqrt(updated_sums), grad
            )
            weights -= self.output_rate * lr_decay * np.outer(pooled, error)
            bias -= self.output_rate * lr_decay * error

        # Rare labels are oversampled, so adjust the bias to restore the true class priors.
        sample_counts = np.bincount(
            [example.label for example in sample.examples], minlength=n_classes
        )
        bias = bias + np.log(sample.totals / np.maximum(sample_counts, 1))
        return SubwordModel(
            self.hasher, sample.labels, embeddings, weights, bias
        ).folded()


def _build_example(bags: pa.Table, index: int) -> Example:
    buckets, shares = (
        bags[column][index].values.to_numpy() for column in ("buckets", "shares")
    )
    return Example(
        bags["label"][index].as_py(), buckets, shares, bags["size"][index].as_py()
    )
