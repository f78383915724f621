from __future__ import annotations

import threading

import numpy as np

from tasteloom.models import word2vec
from tasteloom.models.word2vec import Word2Vec
from tasteloom.session import run_in_parallel
from tests.frames import to_pandas, to_matrix


def test_large_epochs_run_serially_in_waves_of_at_most_one_block_per_core(
    spark, monkeypatch
):
    monkeypatch.setattr(word2vec, "PLACES_PER_BLOCK", 100)
    plays = spark.range(900).selectExpr(
        "id AS row_id", "string(id DIV 10) AS msno", "pmod(hash(id), 30) AS song_id"
    )
    original_run = word2vec.run_on_copies
    thread_ids = []

    def fit_vectors(_: int):
        return to_matrix(
            to_pandas(Word2Vec(size=4, epochs=1, thinning=1).fit(plays, "song_id")),
            "token",
        )

    def spy_run(*args):
        thread_ids.append(threading.get_ident())
        return original_run(*args)

    expected = fit_vectors(0)
    monkeypatch.setattr(word2vec, "ELEMENTS_PER_WAVE", 1)
    monkeypatch.setattr(word2vec, "run_on_copies", spy_run)
    np.testing.assert_allclose(
        run_in_parallel(spark, fit_vectors, range(2)), [expected] * 2, atol=1e-6
    )
    assert thread_ids == [thread_ids[0]] * 3 + [thread_ids[-1]] * 3
