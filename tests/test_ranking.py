from __future__ import annotations

from dataclasses import dataclass, field
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from tasteloom.models.forest import Forest, Split, Tree
from tasteloom.operators.features import FEATURES, SOURCE_FEATURES
from tasteloom.plans import ranking
from tasteloom.plans.features_sql import PLAY_FEATURE_TABLE
from tasteloom.plans.inputs import load_ranker
from tasteloom.plans.ranking_sql import BASELINE_CROSS_VALIDATION
from tasteloom.plans.training_data_sql import RANKING_TRAINING_SET
from tests.frames import to_pandas, roc_auc, query_pandas, to_sorted_tuples


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic plays whose target is 1 when ``song_id`` is even and ``length`` exceeds 400.

    The data is skewed: one member has a third of the rows.
    """
    plays_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS row_id",
        "string(IF(id % 3 = 0, 0, id % 100)) AS msno",
        "string(pmod(hash(id), 20)) AS song_id",
        "IF(id % 50 = 1, NULL, pmod(hash(id, 1), 1000)) AS length",
        "7 AS constant",
    )
    return plays_df.selectExpr(
        "*", "int(int(song_id) % 2 = 0 AND (length > 400) IS TRUE) AS target"
    )


def shapley_by_permutations(tree: Tree, row: dict) -> dict[str, float]:
    split_outcomes = [
        row[name] == category if border is None else row[name] > border
        for name, border, category in tree.splits
    ]

    def coalition_value(coalition) -> float:
        split_indices = [
            i for i, split in enumerate(tree.splits) if split.feature in coalition
        ]
        leaf_mask = [
            all(leaf >> i & 1 == split_outcomes[i] for i in split_indices)
            for leaf in range(len(tree.leaf_rows))
        ]
        return np.average(
            tree.leaf_values, weights=np.multiply(tree.leaf_rows, leaf_mask)
        )

    orders = list(permutations({split.feature for split in tree.splits}))
    return {
        name: np.mean(
            [
                coalition_value(order[: order.index(name) + 1])
                - coalition_value(order[: order.index(name)])
                for order in orders
            ]
        )
        for name in orders[0]
    }


def test_stored_ranker_shapley_values_and_importance_match_reference(spark, odd_dir):
    actual = to_pandas(ranking.stored_ranker_shapley_values(spark, odd_dir)).set_index(
        "row_id"
    )
    shap_values = actual.filter(like="shap_").set_axis(FEATURES, axis=1)
    np.testing.assert_allclose(
        shap_values.sum(axis=1) + actual["base_value"], actual["score"], atol=1e-12
    )
    trees = load_ranker(spark, odd_dir).trees
    for row in (
        query_pandas(odd_dir, PLAY_FEATURE_TABLE)
        .sample(40, random_state=0)
        .to_dict("records")
    ):
        expected = pd.DataFrame(
            [shapley_by_permutations(tree, row) for tree in trees], columns=FEATURES
        ).sum()
        np.testing.assert_allclose(shap_values.loc[row["row_id"]], expected, atol=1e-12)

    importance = to_pandas(
        ranking.stored_ranker_feature_importance(spark, odd_dir)
    ).sort_values("rank")
    expected_order = sorted(
        FEATURES, key=lambda name: (-round(shap_values[name].abs().mean(), 9), name)
    )
    assert importance["feature"].tolist() == expected_order and importance[
        "rank"
    ].tolist() == list(range(1, 24))
    expected = pd.concat(
        [shap_values.abs().mean(), shap_values.min(), shap_values.max()], axis=1
    ).loc[expected_order]
    np.testing.assert_allclose(
        importance[["mean_abs_shap", "min_shap", "max_shap"]], expected, atol=1e-12
    )


def test_feature_effects_aggregate_shapley_values_by_feature_value(spark, odd_dir):
    actual = to_pandas(ranking.stored_ranker_feature_effects(spark, odd_dir))
    rows = query_pandas(odd_dir, PLAY_FEATURE_TABLE).merge(
        to_pandas(ranking.stored_ranker_shapley_values(spark, odd_dir))
    )
    for name in FEATURES:
        expected = rows.groupby(rows[name].astype(str))[f"shap_{name}"].agg(
            ["size", "mean", "min", "max"]
        )
        effects = (
            actual[actual["feature"] == name]
            .drop(columns="feature")
            .set_index("feature_value")
            .sort_index()
        )
        assert effects.index.tolist() == expected.index.tolist()
        np.testing.assert_allclose(effects, expected, atol=1e-12)


def test_empty_forest_scores_zero_and_nulls_take_false_branch(spark):
    forest = Forest(
        [
            Tree(
                [Split("x", border=-1.0), Split("name", category="a")],
                [1, 2, 3, 4],
                [1, 1, 1, 1],
            )
        ]
    )
    df = spark.createDataFrame(
        [(None, None), (0, None), (0, "a")], "x int, name string"
    )
    assert to_sorted_tuples(df.select(forest.score(), Forest([]).score())) == [
        (1, 0),
        (2, 0),
        (4, 0),
    ]


def test_cross_validated_ranker_outperforms_baseline(spark, medium_dir, output):
    report = to_pandas(
        ranking.ranker_cross_validation(spark, medium_dir, output.path)
    ).set_index("split")
    baseline = query_pandas(medium_dir, BASELINE_CROSS_VALIDATION).set_index("split")
    assert (
        report.loc["avg", "auc_per_query"] > baseline.loc["avg", "auc_per_query"] + 0.01
    )

    scores = pd.concat(
        to_pandas((output / f"fold-{fold}").table("scores").read())
        for fold in range(1, 6)
    )
    assert sorted(scores["row_id"]) == sorted(
        query_pandas(medium_dir, RANKING_TRAINING_SET)["row_id"]
    )
    assert scores.groupby("msno")["fold"].nunique().max() == 1
    for fold, fold_rows in scores.groupby("fold"):
        auc = np.nanmean(
            [
                roc_auc(member_rows["score"], member_rows["target"])
                for _, member_rows in fold_rows.groupby("msno")
            ]
        )
        assert report.loc[f"split: {fold}"].tolist() == pytest.approx(
            [len(fold_rows), auc]
        )


@dataclass
class StubLengthLearner:
    """Stub learner that records the held-out fold of each fit and raises for folds in ``broken``."""

    broken: set = field(repr=False)
    fitted: list = field(default_factory=list, repr=False)

    def fit(self, df):
        (held_out_fold,) = {1, 2, 3} - {
            row[0] for row in df.selectExpr("row_id % 3 + 1").distinct().collect()
        }
        if held_out_fold in self.broken:
            raise InterruptedError
        self.fitted.append(held_out_fold)
        return self

    def transform(self, df):
        return df.selectExpr("*", "double(coalesce(length, 0)) AS score")


def test_holdout_shapley_values_sum_to_score_and_rank_a_source_feature_first(
    spark, medium_dir, output
):
    shap_values = to_pandas(
        ranking.ranker_shapley_values(spark, medium_dir, output.path)
    )
    row_totals = shap_values.groupby("row_id").agg(
        {"shap_value": "sum", "base_value": "first", "score": "first"}
    )
    assert len(shap_values) == 23_000 and set(shap_values["feature"]) == set(FEATURES)
    np.testing.assert_allclose(
        row_totals["shap_value"] + row_totals["base_value"],
        row_totals["score"],
        atol=1e-9,
    )
    assert (
        roc_auc(
            row_totals["score"],
            query_pandas(medium_dir, "FROM plays").set_index("row_id")["target"][
                row_totals.index
            ],
        )
        > 0.68
    )
    assert (
        sorted(to_pandas(output.table("holdout").read())["row_id"])
        == row_totals.index.tolist()
    )
    importance = to_pandas(output.table("importance").read()).set_index("feature")
    assert (
        importance.loc[SOURCE_FEATURES, "rank"].min() == 1
        and importance.loc["msno", "mean_abs_shap"] == 0
    )
