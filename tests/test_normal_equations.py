from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.models.normal_equations import HalfStep, build_vector_messages


@pytest.mark.parametrize("repeated", [0, 2])
def test_linear_system_includes_only_pairs_above_baseline_confidence(
    monkeypatch, repeated
):
    item_factors = np.random.default_rng(2).normal(size=(30, 16))
    weights = np.where(np.arange(12) < 12 - repeated, 1.0, 3.0)
    pairs = {"partners": list(range(12)), "confidences": weights.tolist()}
    user = pa.Table.from_pylist(
        [{"code": 0, "parts": 1, "ridge": 0.01, "to": [0], **pairs}]
    )
    in_messages = build_vector_messages(np.arange(30), item_factors).append_column(
        "copy", [[0] * 31]
    )
    normal_matrix = (
        item_factors.T @ item_factors
        + (item_factors[:12].T * (weights - 1)) @ item_factors[:12]
        + 0.01 * np.eye(16)
    )
    original_solve, system_sizes = np.linalg.solve, []

    def spy_solve(lhs, rhs):
        system_sizes.append(lhs.shape[-1])
        return original_solve(lhs, rhs)

    monkeypatch.setattr(np.linalg, "solve", spy_solve)
    out_messages = HalfStep(16, 1, closes=True, bundles=False).of_block(
        user, in_messages
    )
    np.testing.assert_allclose(
        out_messages["vec"][0].as_py(),
        original_solve(normal_matrix, weights @ item_factors[:12]),
        atol=1e-12,
    )
    assert system_sizes == [repeated]
