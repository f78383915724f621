from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tasteloom.models import epoch_selection, factor_training
from tasteloom.models.factor_model import FactorModel
from tasteloom.models.factor_training import BlockGrid
from tasteloom.models.gradient_factors import BPR, WARP, BiasedSGD
from tasteloom.models.strata import run_stratified_sgd
from tasteloom.plans import factorization
from tasteloom.session import run_in_parallel
from tasteloom.sources.tables import read_table
from tests.frames import to_pandas, to_matrix, query_pandas, to_sorted_tuples


def test_each_example_is_processed_once_and_sees_all_prior_updates(spark):
    examples_df = (
        spark.range(400)
        .selectExpr("id DIV 10 AS user_id", "id * id % 37 AS movie_id", "1 AS weight")
        .distinct()
    )
    grid = BlockGrid(9, 1)
    vectors_df = BiasedSGD.ids(examples_df).selectExpr("*", "array(0D) AS vec")

    def increment_vectors(block):
        """Add 1 to each example's user and movie vectors, and return the sums of their pre-update values per side."""
        prior_sums = [0.0, 0.0]
        for i, (side, rows) in enumerate(
            [(block.users, block.user_rows), (block.movies, block.movie_rows)]
        ):
            for row in rows:
                prior_sums[i] += side.values[row, 0]
                side.values[row] += 1
        return prior_sums

    actual = to_pandas(
        run_stratified_sgd(
            vectors_df, grid.place(examples_df), grid, increment_vectors, seed=1
        )
    )
    for side, side_rows in actual.groupby("side"):
        counts = to_pandas(examples_df)[f"{side}_id"].value_counts().sort_index()
        assert to_matrix(side_rows, "id")[0].tolist() == counts.tolist()
        assert side_rows["loss"].sum() == pytest.approx(
            (counts * (counts - 1) / 2).sum()
        )


def test_stratified_multi_block_loss_matches_single_block_loss(
    spark, medium_dir, monkeypatch
):
    ratings_df = read_table(spark, medium_dir, "ratings")
    learners = [BiasedSGD(), BPR(), WARP()]

    def compute_final_losses(stratified: bool) -> list[float]:
        configured_learners = [
            replace(learner, rank=16, max_epochs=4, stratified=stratified)
            for learner in learners
        ]
        return run_in_parallel(
            spark,
            lambda learner: learner.fit(ratings_df).training["losses"][-1],
            configured_learners,
        )

    monkeypatch.setattr(factor_training, "FEWEST_EXAMPLES_PER_BLOCK", 10**9)
    single_block_losses = compute_final_losses(stratified=False)
    monkeypatch.setattr(factor_training, "FEWEST_EXAMPLES_PER_BLOCK", 2000)
    np.testing.assert_allclose(
        compute_final_losses(stratified=True), single_block_losses, rtol=0.02
    )


def reference_ndcg(scores: pd.DataFrame, pairs: pd.DataFrame) -> float:
    discounts = 1 / np.log2(np.arange(2, 12))
    user_ndcgs = []
    for user_id, user_pairs in pairs.groupby("user_id"):
        if relevant := set(user_pairs["movie_id"][user_pairs["held_out"]]):
            unseen_scores = scores.loc[user_id].drop(
                user_pairs["movie_id"][~user_pairs["held_out"]]
            )
            ranked = unseen_scores.sort_values(ascending=False, kind="stable")
            user_ndcgs.append(
                discounts
                @ ranked.index[:10].isin(relevant)
                / discounts[: len(relevant)].sum()
            )
    return np.mean(user_ndcgs)


def test_epoch_selection_evaluates_each_epoch_once_and_saves_best_after_resume(
    spark, small_dir, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    args = spark, small_dir, output.path, BPR(rank=4, max_epochs=3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(epoch_selection, "mean_ndcg", raise_interrupted)
        factorization.bpr_epoch_selection(*args)
    report = to_pandas(factorization.bpr_epoch_selection(*args)).set_index("epoch")

    likes_sql = "SELECT user_id, movie_id, max(rated_at) AS latest FROM ratings WHERE rating > 3 GROUP BY ALL"
    pairs = query_pandas(
        small_dir, f"{likes_sql} ORDER BY latest DESC NULLS LAST, movie_id DESC"
    )
    pairs["held_out"] = (
        pairs.groupby("user_id").cumcount()
        < pairs.groupby("user_id").transform("size") // 5
    )
    held_out = pairs.loc[pairs["held_out"], ["user_id", "movie_id"]]
    assert to_sorted_tuples(output.table("held_out").read().drop("ideal")) == sorted(
        map(tuple, held_out.to_numpy())
    )

    for epoch, row in report.iterrows():
        model = FactorModel.load(output / "model", epoch + 1)
        scores = (
            to_matrix(to_pandas(model.users), "id")
            @ to_matrix(to_pandas(model.movies), "id").T
        )
        assert row["ndcg"] == pytest.approx(reference_ndcg(scores, pairs))
        assert row["users"] == held_out["user_id"].nunique()
    popularity = pairs["movie_id"][~pairs["held_out"]].value_counts()
    assert row["popular_ndcg"] == pytest.approx(
        reference_ndcg(0 * scores + popularity, pairs)
    )
    assert report.loc[1, ["loss", "reported_loss"]].tolist() == pytest.approx(
        [np.log(2), -np.log(2)], abs=0.05
    )
    (best_epoch,) = report.index[report["chosen"]]
    assert (
        best_epoch
        == report["ndcg"][::-1].idxmax()
        == len(FactorModel.load(output / "chosen").training["losses"])
    )
