from __future__ import annotations

from tasteloom.models import word2vec
from tasteloom.models.word2vec import Word2Vec
from tests.frames import to_sorted_tuples


def test_only_latest_embedding_checkpoints_are_retained(spark, output, monkeypatch):
    monkeypatch.setattr(word2vec, "EPOCHS_PER_SAVE", 1)
    plays = spark.range(200).selectExpr(
        "id AS row_id", "string(id DIV 20) AS msno", "id % 9 AS song_id"
    )
    learner = Word2Vec(size=2, epochs=4)
    vectors = to_sorted_tuples(learner.fit(plays, "song_id", output))
    assert output.table("epochs").versions() == [2, 3, 4]
    assert to_sorted_tuples(learner.fit(plays, "song_id", output)) == vectors
