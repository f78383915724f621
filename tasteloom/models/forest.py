"""Additive ensembles of symmetric (oblivious) decision trees, with scores and exact Shapley values as columns.

A symmetric tree applies the same splits to every row, and the outcomes form the bits of the leaf index. Scores
and Shapley values depend only on that index, so both are read from a small lookup table per tree.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, arrow_udf, col, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.sources.tables import SCHEMAS

# The trees are serialized with every task, so limit the size of the models that can be loaded.
MAX_TREES = 20_000


class Split(NamedTuple):
    """A condition that is true if a numeric feature exceeds ``border`` or a categorical one equals ``category``."""

    feature: str
    border: float | None = None
    category: str | None = None


class Tree(NamedTuple):
    """A symmetric tree in which split k adds ``2 ** k`` to the leaf index when true.

    ``leaf_rows`` holds the training row count of each leaf, which must be positive.
    """

    splits: Sequence[Split]
    leaf_values: Sequence[float]
    leaf_rows: Sequence[int]

    def shapley_values(self) -> dict[str, np.ndarray]:
        """Return the per-leaf Shapley values of each feature the tree uses.

        The value of a coalition of features is the mean, weighted by training rows, of the leaves that
        match the row's leaf on every split of those features.
        """
        bitmasks: dict[str, int] = {}
        for bit, split in enumerate(self.splits):
            bitmasks[split.feature] = bitmasks.get(split.feature, 0) | 1 << bit
        num_features = len(bitmasks)
        coalitions = (
            np.arange(1 << num_features)[:, None] >> np.arange(num_features) & 1
        )
        leaves = np.arange(len(self.leaf_values))
        matches = (leaves[:, None] ^ leaves) & (
            coalitions @ np.array(list(bitmasks.values()), int)
        )[:, None, None] == 0
        row_counts = np.array(self.leaf_rows, float)
        expected = matches @ (row_counts * self.leaf_values) / (matches @ row_counts)

        values = {}
        for index, feature in enumerate(bitmasks):
            without = np.flatnonzero(coalitions[:, index] == 0)
            divisors = [
                num_features * math.comb(num_features - 1, size)
                for size in coalitions[without].sum(axis=1)
            ]
            values[feature] = (
                1
                / np.array(divisors)
                @ (expected[without | 1 << index] - expected[without])
            )
        return values


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose score is the sum of its leaf values.

    On a newly fitted model, ``losses`` holds the training loss after each tree.
    """

    trees: Sequence[Tree]
    losses: Sequence[float] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> Forest:
        rows = table.orderBy("tree_id").limit(MAX_TREES + 1).collect()
        if len(rows) > MAX_TREES:
            raise ValueError(f"a ranker may have at most {MAX_TREES} trees")
        return cls(
            [
                Tree(
                    [Split(*split) for split in row.splits],
                    row.leaf_values,
                    row.leaf_rows,
                )
                for row in rows
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the trees in the ``ranker_trees`` schema, with 1-based ids and the ``loss`` where available."""
        schema = StructType.fromDDL(f"{SCHEMAS['ranker_trees']}, loss DOUBLE")
        numbered = enumerate(zip_longest(self.trees, self.losses), start=1)
        rows = [
            {"tree_id": tree_id, **tree._asdict(), "loss": loss}
            for tree_id, (tree, loss) in numbered
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        ).coalesce(1)

    @property
    def base_value(self) -> float:
        """The mean score over the training rows, i.e. the expected score when no feature is known."""
        return float(
            sum(
                np.average(tree.leaf_values, weights=tree.leaf_rows)
                for tree in self.trees
            )
        )

    def score(self) -> Column:
        leaf_values = [np.array(tree.leaf_values, float) for tree in self.trees]

        def sum_leaf_values(leaves: np.ndarray) -> pa.Array:
            return pa.array(
                sum(map(np.take, leaf_values, leaves), np.zeros(leaves.shape[1]))
            )

        return self._from_leaves(sum_leaf_values, "double")

    def explanation(self, features: Sequence[str]) -> Column:
        """Return an array column with the Shapley value of each of ``features``, followed by the score."""
        lookup_tables = [
            [
                (features.index(name), values)
                for name, values in tree.shapley_values().items()
            ]
            + [(len(features), np.array(tree.leaf_values, float))]
            for tree in self.trees
        ]

        def sum_contributions(leaves: np.ndarray) -> pa.Array:
            sums = np.zeros((len(features) + 1, leaves.shape[1]))
            for table, leaf in zip(lookup_tables, leaves):
                leaf = leaf.astype(np.intp)
                for index, values in table:
                    sums[index] += values.take(leaf)
            return to_list_array(sums.T)

        return self._from_leaves(sum_contributions, "array<double>")

    def _from_leaves(
        self, aggregate: Callable[[np.ndarray], pa.Array], sql_type: str
    ) -> Column:
        """Build a column by applying ``aggregate`` to each batch's matrix of leaf indices, one row per tree.

        Categorical features are encoded in the JVM, so only a few doubles per row are sent to Python.
        """
        categories = self._categories()
        feature_indices = {feature: index for index, feature in enumerate(categories)}

        def to_condition(split: Split) -> tuple:
            if split.category is None:
                return feature_indices[split.feature], np.greater, split.border
            return (
                feature_indices[split.feature],
                np.equal,
                categories[split.feature].index(split.category) + 1,
            )

        conditions = [list(map(to_condition, tree.splits)) for tree in self.trees]

        def evaluate(batch: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(to_matrix(batch).T)
            masks = {
                cond: cond[1](values[cond[0]], cond[2])
                for cond in set().union(*conditions)
            }
            leaves = np.zeros((len(conditions), len(batch)), np.uint8)
            for leaf, tree_conditions in zip(leaves, conditions):
                for bit, cond in enumerate(tree_conditions):
                    leaf |= masks[cond].view(np.uint8) * np.uint8(1 << bit)
            return aggregate(leaves)

        inputs = [
            encode_category(names, feature) if names else feature
            for feature, names in categories.items()
        ]
        return arrow_udf(evaluate, sql_type)(array(*inputs).cast("array<double>"))

    def _categories(self) -> dict[str, list[str]]:
        """Map each split feature to the categories it is tested against, or to an empty list if it is numeric."""
        categories: dict[str, list[str]] = {}
        for split in dict.fromkeys(
            split for tree in self.trees for split in tree.splits
        ):
            categories.setdefault(split.feature, []).extend(
                [] if split.category is None else [split.category]
            )
        return categories


def encode_category(categories: Sequence[str], column: str) -> Column:
    """Encode a string column as its 1-based index in ``categories``, or 0 for an unknown value."""
    return array_position(
        from_json(lit(json.dumps(categories)), "array<string>"), col(column)
    )
