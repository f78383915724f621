from __future__ import annotations

from tasteloom.models.word2vec import Word2Vec
from tasteloom.plans.embeddings import embedding_epoch_draws
from tasteloom.sources.tables import read_table
from tests.frames import assert_same_rows


def test_epoch_sampling_uses_integer_keys_and_matches_string_key_counts(
    spark, odd_dir, monkeypatch
):
    original_epoch_draws = Word2Vec.epoch_draws
    key_types = set()
    expected = Word2Vec().epoch_draws(read_table(spark, odd_dir, "plays"), "song_id")

    def spy_epoch_draws(learner, plays, token):
        key_types.update(dict(plays.select("msno", "song_id").dtypes).values())
        return original_epoch_draws(learner, plays, token)

    monkeypatch.setattr(Word2Vec, "epoch_draws", spy_epoch_draws)
    actual = embedding_epoch_draws(spark, odd_dir).filter("kind = 'song'").drop("kind")
    assert_same_rows(actual.toArrow(), expected.toArrow())
    assert key_types == {"bigint"} and not expected.isEmpty()
