from __future__ import annotations

import numpy as np
import pytest

from tasteloom.models import noise, word2vec
from tasteloom.models.taste import SongEmbeddingLearner
from tasteloom.models.word2vec import Word2Vec
from tasteloom.plans import embeddings, training_data_sql
from tasteloom.session import materialize
from tests.frames import to_pandas, to_matrix, query_pandas, normalize_rows
from tests.sessions import list_checkpoints


@pytest.mark.parametrize(
    ("job", "sentences_sql", "token", "size"),
    [
        (
            embeddings.train_song_vectors,
            training_data_sql.SONG_SENTENCES,
            "song_id",
            100,
        ),
        (
            embeddings.train_artist_vectors,
            training_data_sql.LIKED_ARTIST_SENTENCES,
            "artist_name",
            30,
        ),
    ],
    ids=["songs", "artists"],
)
def test_token_is_more_similar_to_next_token_than_to_random_token(
    spark, medium_dir, job, sentences_sql, token, size
):
    vectors = to_pandas(job(spark, medium_dir))
    corpus = query_pandas(
        medium_dir,
        f"FROM ({sentences_sql}) WHERE in_vocabulary ORDER BY msno, position",
    )
    assert (
        vectors.set_index(token)["occurrences"].to_dict()
        == corpus[token].value_counts().to_dict()
    )

    unit_vectors = normalize_rows(to_matrix(vectors, token))
    assert unit_vectors.shape == (len(vectors), size)
    pairs = (
        corpus.assign(follower=corpus.groupby("msno")[token].shift(-1))
        .dropna()
        .query(f"{token} != follower")
    )
    current_vectors, next_vectors = (
        unit_vectors.loc[pairs[name]].to_numpy() for name in (token, "follower")
    )
    shuffled_vectors = np.random.default_rng(0).permutation(next_vectors)
    assert (
        (current_vectors * (next_vectors - shuffled_vectors)).sum(axis=1) > 0
    ).mean() > 0.6


def test_long_sentence_is_split_across_blocks_without_losing_context_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(word2vec, "PLACES_PER_PASSAGE", 10)
    corpus = spark.range(1, 201).selectExpr("'hot' AS msno", "7 * id AS row_id", "id")
    passages = to_pandas(Word2Vec(window=3)._passages(corpus, blocks=4))
    pairs = passages[passages["central"]].merge(passages, on=["block", "passage"])
    pairs = pairs.query("0 < abs(position_x - position_y) <= 3")
    expected = [
        (a, b) for a in range(1, 201) for b in range(1, 201) if 0 < abs(a - b) <= 3
    ]
    assert sorted(zip(pairs["token_id_x"], pairs["token_id_y"])) == expected
    assert passages["block"].nunique() == 4


@pytest.mark.parametrize("skip_gram", [False, True])
def test_multi_block_fit_recovers_topics_despite_hot_token(
    spark, monkeypatch, skip_gram
):
    monkeypatch.setattr(word2vec, "PLACES_PER_BLOCK", 2000)
    plays = spark.range(60_000).selectExpr(
        "id AS row_id",
        "string(IF(id < 20000, 0, id DIV 100)) AS msno",
        "IF(pmod(hash(id), 3) = 0, -1, id DIV 100 % 4 + 4 * pmod(hash(id, 1), 20)) AS song_id",
    )
    vectors = to_pandas(
        Word2Vec(size=16, skip_gram=skip_gram, epochs=4).fit(plays, "song_id")
    )
    unit_vectors = normalize_rows(to_matrix(vectors, "token")).drop(-1)
    nearest = (unit_vectors @ unit_vectors.T - 2 * np.eye(80)).idxmax()
    assert (nearest % 4 == nearest.index % 4).all()


def test_out_of_fold_scores_use_only_training_folds(spark, odd_dir, output):
    learner = SongEmbeddingLearner(Word2Vec(size=4, epochs=1))
    scores = to_pandas(
        embeddings.song_embedding_out_of_fold_scores(
            spark, odd_dir, output.path, learner
        )
    )
    plays = query_pandas(odd_dir, "FROM plays ORDER BY row_id").merge(
        scores, how="left", validate="1:1"
    )
    assert (plays["fold"] == plays.groupby("msno").cumcount() % 5 + 1).all()
    for fold, test in plays.groupby("fold"):
        train = plays[plays["fold"] != fold]
        song_vectors = to_matrix(
            to_pandas((output / f"fold-{fold}").table("token_vectors").read()), "token"
        )
        assert set(song_vectors.index) == {
            song
            for song, count in train["song_id"].value_counts().items()
            if count >= 5
        }
        replays = train[
            (train["target"] == 1) & train["song_id"].isin(song_vectors.index)
        ]
        member_vectors = (
            song_vectors.loc[replays["song_id"]]
            .groupby(replays["msno"].to_numpy())
            .mean()
        )
        expected = (
            member_vectors.reindex(test["msno"]).to_numpy()
            * song_vectors.reindex(test["song_id"]).to_numpy()
        ).sum(axis=1)
        assert (test["known"] == ~np.isnan(expected)).all()
        np.testing.assert_allclose(
            test["emb_score"], np.nan_to_num(expected), atol=1e-12
        )


@pytest.mark.parametrize(
    "weights", [[1], [0.1] * 7, [1, 1, 2, 4], [1e9, 1, 1], np.arange(1, 5000) ** -0.75]
)
def test_alias_table_probabilities_match_normalized_weights(weights):
    accept_probs, aliases = noise.build_alias_table(np.array(weights, float))
    sample_probs = (
        accept_probs + np.bincount(aliases, 1 - accept_probs, len(weights))
    ) / len(weights)
    np.testing.assert_allclose(
        sample_probs, np.divide(weights, np.sum(weights)), rtol=1e-6
    )
    assert -1e-9 < accept_probs.min() and accept_probs.max() < 1 + 1e-9


def counts_within_tolerance(counts, expected) -> bool:
    return (np.abs(counts - expected) <= 5 * np.sqrt(expected) + 1).all()


@pytest.mark.parametrize("blocks", [1, 6])
def test_every_block_samples_negatives_from_full_vocabulary(spark, monkeypatch, blocks):
    monkeypatch.setattr(noise, "IDS_PER_SHARD", 10)
    monkeypatch.setattr(noise, "DRAWS_PER_TASK", 20_000)
    # Each member plays a single distinct song, so a block contains only a subset of the vocabulary.
    plays = spark.range(4, 1600).selectExpr(
        "id AS row_id", "int(sqrt(id)) AS song_id", "string(song_id) AS msno"
    )
    learner = Word2Vec(negatives=500, epochs=2)
    tokens = learner._tokens(plays, "song_id")
    passages = learner._passages(
        materialize(word2vec._build_corpus(plays, tokens, "song_id")), blocks
    )
    routes = learner._routes(passages, tokens, blocks, materialize).selectExpr(
        "block", "id", "explode(drawn)"
    )
    counts = (
        to_pandas(routes)
        .pivot(index="id", columns=["block", "key"], values="value")
        .fillna(0)
    )
    noise_weights = (
        to_pandas(tokens).set_index("id")["occurrences"].sort_index() ** 0.75
    )
    assert counts.shape == (38, 2 * blocks)
    assert counts_within_tolerance(
        counts.values, np.outer(noise_weights / noise_weights.sum(), counts.sum())
    )


def test_epoch_samples_match_subsampling_and_noise_distributions(spark, small_dir):
    epoch_stats = to_pandas(embeddings.embedding_epoch_draws(spark, small_dir))
    cases = [
        ("song", training_data_sql.SONG_SENTENCES, "song_id", 5),
        ("artist", training_data_sql.LIKED_ARTIST_SENTENCES, "artist_name", 18),
    ]
    for kind, sentences_sql, token, negatives in cases:
        stats = epoch_stats[epoch_stats["kind"] == kind].set_index("token")
        counts = query_pandas(small_dir, f"FROM ({sentences_sql}) WHERE in_vocabulary")[
            token
        ].value_counts()
        assert stats["occurrences"].to_dict() == counts.to_dict()
        ratios = 0.001 * counts.sum() / stats["occurrences"]
        noise_weights = stats["occurrences"] ** 0.75
        np.testing.assert_allclose(
            stats["keep_probability"], np.minimum(1, ratios**0.5 + ratios), rtol=1e-12
        )
        np.testing.assert_allclose(
            stats["noise_share"], noise_weights / noise_weights.sum(), rtol=1e-12
        )
        assert counts_within_tolerance(
            stats["kept"], stats["occurrences"] * stats["keep_probability"]
        )
        assert stats["noise_draws"].sum() == negatives * stats["examples"].sum()
        assert counts_within_tolerance(
            stats["noise_draws"], stats["noise_draws"].sum() * stats["noise_share"]
        )


def test_context_windows_are_built_after_subsampling(spark):
    plays = spark.range(400).selectExpr(
        "id AS row_id", "string(id DIV 200) AS msno", "id % 3 AS song_id"
    )
    stats = to_pandas(
        Word2Vec(window=1, skip_gram=True, thinning=0.02).epoch_draws(plays, "song_id")
    )
    # In each of the two sentences, every retained token except the first and last has two neighbours.
    assert (
        60 < stats["kept"].sum() < 200
        and stats["examples"].sum() == 2 * stats["kept"].sum() - 4
    )


def test_interrupted_fit_resumes_to_identical_vectors(spark, output, monkeypatch):
    plays = spark.range(2000).selectExpr(
        "id AS row_id", "string(id DIV 50) AS msno", "pmod(hash(id), 60) AS song_id"
    )
    learner = Word2Vec(size=4, epochs=3)
    original_epoch = Word2Vec._epoch
    started_epochs = []
    expected = to_matrix(to_pandas(learner.fit(plays, "song_id")), "token")

    def interrupt_second_call(*args):
        started_epochs.append(args[-1])
        if len(started_epochs) == 2:
            raise InterruptedError
        return original_epoch(*args)

    monkeypatch.setattr(Word2Vec, "_epoch", interrupt_second_call)
    with pytest.raises(InterruptedError):
        learner.fit(plays, "song_id", output)
    np.testing.assert_array_equal(
        to_matrix(to_pandas(learner.fit(plays, "song_id", output)), "token"), expected
    )
    assert started_epochs == [0, 1, 1, 2]


def test_running_blocks_in_waves_gives_same_vectors_and_retains_only_last_checkpoint(
    spark, monkeypatch
):
    monkeypatch.setattr(word2vec, "PLACES_PER_BLOCK", 250)
    plays = spark.range(2000).selectExpr(
        "id AS row_id", "string(id DIV 50) AS msno", "pmod(hash(id), 60) AS song_id"
    )
    learner = Word2Vec(size=4, epochs=2)
    original_run = word2vec.run_on_copies
    block_counts = []
    expected = to_matrix(to_pandas(learner.fit(plays, "song_id")), "token")

    def spy_run(passages, replicas, *args):
        block_counts.append(replicas.select("block").distinct().count())
        return original_run(passages, replicas, *args)

    monkeypatch.setattr(word2vec, "ELEMENTS_PER_WAVE", 1)
    monkeypatch.setattr(word2vec, "run_on_copies", spy_run)
    checkpoints_before = list_checkpoints(spark)
    np.testing.assert_allclose(
        to_matrix(to_pandas(learner.fit(plays, "song_id")), "token"),
        expected,
        atol=1e-6,
    )
    assert (
        block_counts == [4] * 4
        and len(list_checkpoints(spark) - checkpoints_before) <= 1
    )


def test_block_receives_vectors_in_one_row_per_shard(spark, monkeypatch):
    plays = spark.range(2000).selectExpr(
        "id AS row_id", "string(id DIV 50) AS msno", "pmod(hash(id), 60) AS song_id"
    )
    original_run = word2vec.run_on_copies
    row_counts = []

    def spy_run(passages, replicas, *args):
        row_counts.append(replicas.count())
        return original_run(passages, replicas, *args)

    monkeypatch.setattr(word2vec, "PLACES_PER_BLOCK", 1000)
    monkeypatch.setattr(word2vec, "run_on_copies", spy_run)
    assert Word2Vec(size=4, epochs=1).fit(
        plays, "song_id"
    ).count() == 60 and row_counts == [2 * 2]
