from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tasteloom.models import pair_gradients
from tasteloom.plans.training_data_sql import RANKING_TRAINING_SET
from tests.frames import to_pandas

ROLES = "group", "label", "key"


def brute_force_pairwise_loss(
    loss: str, scores, labels, groups
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the per-row negative gradients, the per-row Hessians and the mean loss."""
    same_group = groups[:, None] == groups
    is_pair = same_group & (labels[:, None] > labels)
    score_diffs = scores - scores[:, None]
    if loss == "pairwise":
        weights = is_pair * 2 / same_group.sum(axis=1)
        gradients = hessians = weights * np.exp(score_diffs)
        mean_loss = gradients.sum() / weights.sum()
    elif loss == "pairwise_logistic":
        gradients = is_pair / (1 + np.exp(-score_diffs))
        hessians = gradients * (1 - gradients)
        mean_loss = np.logaddexp(0, score_diffs[is_pair]).mean()
    else:
        is_pointwise = loss == "pointwise"
        normalizers, trials = (
            (1 + np.exp(scores), 1)
            if is_pointwise
            else (same_group @ np.exp(scores), same_group @ labels)
        )
        probs = np.exp(scores) / normalizers
        likelihoods = (
            np.where(labels, probs, 1 - probs) if is_pointwise else probs[labels == 1]
        )
        return (
            labels - trials * probs,
            trials * probs * (1 - probs),
            -np.log(likelihoods).mean(),
        )
    return (
        gradients.sum(axis=1) - gradients.sum(axis=0),
        hessians.sum(axis=1) + hessians.sum(axis=0),
        mean_loss,
    )


def make_interaction_data(num_rows: int, seed: int) -> pd.DataFrame:
    """Generate 23 features with 16 values each, labelled mainly by an XOR interaction of the first two."""
    rng = np.random.default_rng(seed)
    values = rng.integers(16, size=(num_rows, 23))
    logits = np.where((values[:, 0] > 7) ^ (values[:, 1] > 7), 2, -2) + 0.05 * (
        values[:, 2:10] - 7.5
    ).sum(axis=1)
    labels = (rng.logistic(size=num_rows) < logits).astype(int)
    return (
        pd.DataFrame(values)
        .add_prefix("f")
        .assign(group=np.arange(num_rows) // 50, label=labels, key=range(num_rows))
    )


def test_tiled_pair_gradients_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pair_gradients, "ROWS_PER_PART", 40)
    monkeypatch.setattr(pair_gradients, "ROWS_PER_BLOCK", 200)
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {
            "row_id": range(300),
            "msno": ["hot"] * 170 + list("abcde") * 25 + ["no replay"] * 5,
        }
    )
    rows["target"] = rng.integers(2, size=300) * (rows["msno"] != "no replay")
    rows["score"] = rng.choice([-900.0, 0.5, 900.0, *rng.normal(size=40)], 300)
    actual = to_pandas(
        pair_gradients.pair_gradients(spark.createDataFrame(rows))
    ).sort_values("row_id")

    expected = np.zeros((300, 6))
    for _, member_rows in rows.sort_values(
        ["score", "row_id"], ascending=[False, True]
    ).groupby("msno"):
        expected[member_rows.index, 0] = range(1, len(member_rows) + 1)
        ideal_dcg = sum(
            1 / np.log2(2 + position) for position in range(member_rows["target"].sum())
        )
        for positive in member_rows[member_rows["target"] == 1].itertuples():
            for negative in member_rows[member_rows["target"] == 0].itertuples():
                margin = positive.score - negative.score
                ranks = expected[[positive.row_id, negative.row_id], 0]
                grad = np.exp(-np.logaddexp(0, margin))
                delta_ndcg = np.ptp(1 / np.log2(1 + ranks)) / ideal_dcg
                for row_id, sign in ((positive.row_id, -1), (negative.row_id, 1)):
                    expected[row_id, 1:] += (
                        1,
                        np.logaddexp(0, -margin),
                        sign * grad,
                        grad * (1 - grad),
                        sign * grad * delta_ndcg,
                    )
    np.testing.assert_allclose(
        actual.drop(columns=["row_id", "msno"]), expected, rtol=1e-13, atol=1e-11
    )
