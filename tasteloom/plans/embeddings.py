"""Song and artist embedding jobs: training, per-member pooling, scoring and similarity search."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tasteloom.functions.draws import DEFAULT_SEED
from tasteloom.models.factor_model import DEFAULT_TOP_K
from tasteloom.models.taste import (
    ArtistEmbeddingLearner,
    SongEmbeddingLearner,
    MemberEmbeddingLearner,
    MemberEmbeddingModel,
)
from tasteloom.models.validation import out_of_fold_scores
from tasteloom.operators.approximate_search import (
    approximate_neighbours,
    approximate_top_matches,
)
from tasteloom.operators.joins import lookup
from tasteloom.operators.matrices import with_principal_coordinates
from tasteloom.operators.metrics import SCORE_DECIMALS
from tasteloom.operators.norm_search import top_k_inner_products
from tasteloom.operators.pooling import (
    sums_to_means,
    find_nearest_to_lists,
    explode_vector,
    count_replays,
    sum_vectors,
)
from tasteloom.operators.profiling import union_with_label
from tasteloom.operators.pruned_search import pruned_nearest_neighbours
from tasteloom.operators.search import drop_zero_vectors, normalize_vectors
from tasteloom.operators.splits import with_row_folds
from tasteloom.plans.inputs import (
    TopKRequest,
    capped_features,
    load_float_vectors,
    load_plays,
    load_plays_with_artists,
    load_hashed_plays_with_artists,
    load_song_titles,
    load_factor_model,
    load_double_vectors,
)
from tasteloom.session import checkpoint, run_in_parallel, materialize
from tasteloom.sources.store import Folder, resolve_output_folder
from tasteloom.sources.tables import FACTOR_SIZE, TOKEN_SIZES, read_table


def train_song_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: SongEmbeddingLearner = SongEmbeddingLearner(),
) -> DataFrame:
    """Train and save embeddings for songs with at least five plays, using members' play sequences."""
    return _load_or_train_vectors(
        learner,
        load_plays(spark, data_dir),
        "song_id",
        resolve_output_folder(spark, output),
    )


def train_artist_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ArtistEmbeddingLearner = ArtistEmbeddingLearner(),
) -> DataFrame:
    """Train and save embeddings for artists with at least two replays, using replay sequences."""
    return _load_or_train_vectors(
        learner,
        load_plays_with_artists(spark, data_dir),
        "artist_name",
        resolve_output_folder(spark, output),
    )


def _load_or_train_vectors(
    learner: MemberEmbeddingLearner, plays: DataFrame, token_col: str, output: Folder
) -> DataFrame:
    output.pin_settings({"learner": repr(learner)})

    def train_vectors() -> DataFrame:
        return learner.fit_vectors(plays, output / "progress").withColumnRenamed(
            "token", token_col
        )

    return output.table("vectors").write_once(train_vectors)


def embedding_epoch_draws(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one epoch of song and artist examples and count how often each token is kept, used and drawn as a negative."""
    plays_with_artists, _, song_keys = load_hashed_plays_with_artists(spark, data_dir)
    inputs_by_kind = {
        "song": (SongEmbeddingLearner(), plays_with_artists, "song_id"),
        "artist": (
            ArtistEmbeddingLearner(),
            plays_with_artists.filter("target = 1"),
            "artist_name",
        ),
    }

    def count_samples(kind: str) -> DataFrame:
        learner, plays, token_col = inputs_by_kind[kind]
        counts = replace(learner.embedding, seed=seed).epoch_draws(plays, token_col)
        return song_keys.restore(counts, "token") if kind == "song" else counts

    return union_with_label(
        dict(
            zip(inputs_by_kind, run_in_parallel(spark, count_samples, inputs_by_kind))
        ),
        "kind",
    )


def trained_similar_artists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: ArtistEmbeddingLearner = ArtistEmbeddingLearner(),
    lists: TopKRequest = TopKRequest(),
) -> DataFrame:
    """Train artist embeddings on the ranking training set and write each artist's top-k nearest neighbours."""
    train_df = materialize(
        capped_features(spark, data_dir).select(
            "row_id", "msno", "artist_name", "target"
        )
    )
    return write_artist_neighbours(
        train_df, learner, resolve_output_folder(spark, output), lists
    )


def write_artist_neighbours(
    train_df: DataFrame,
    learner: ArtistEmbeddingLearner,
    output: Folder,
    lists: TopKRequest = TopKRequest(),
) -> DataFrame:
    """Write artist embeddings trained on ``train_df`` and their nearest neighbours, skipping completed steps."""
    vectors = _load_or_train_vectors(
        learner, train_df, "artist_name", output
    ).selectExpr("artist_name AS id", "vec")
    return output.table("neighbours").write_once(
        lambda: _find_artist_neighbours(vectors, lists), {"lists": repr(lists)}
    )


def _find_artist_neighbours(
    vectors: DataFrame, lists: TopKRequest, decimals: int | None = None
) -> DataFrame:
    neighbours = pruned_nearest_neighbours(
        vectors, lists.k, lists.chosen(vectors.sparkSession), decimals
    )
    return neighbours.toDF("artist_name", "rank", "similar_artist", "similarity")


def stored_song_taste(spark: SparkSession, data_dir: str) -> MemberEmbeddingModel:
    """Build a member embedding model by pooling the stored song vectors over all plays."""
    return SongEmbeddingLearner().pool(
        read_table(spark, data_dir, "plays"),
        load_float_vectors(spark, data_dir, "song"),
    )


def stored_artist_taste(spark: SparkSession, data_dir: str) -> MemberEmbeddingModel:
    """Build a member embedding model by pooling the stored artist vectors over all plays."""
    return ArtistEmbeddingLearner().pool(
        load_plays_with_artists(spark, data_dir),
        load_float_vectors(spark, data_dir, "artist"),
    )


def member_song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored vectors of replayed songs for each member with at least one replay."""
    return explode_vector(stored_song_taste(spark, data_dir).tastes)


def member_artist_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored vectors of replayed artists for each member in the play log."""
    replayed_artist = when(col("target") == 1, col("artist_name")).alias("token")
    counts = (
        load_plays_with_artists(spark, data_dir)
        .groupBy("msno", replayed_artist)
        .agg(count("*").alias("times"))
    )
    return explode_vector(
        sum_vectors(
            counts,
            load_double_vectors(spark, data_dir, "artist"),
            TOKEN_SIZES["artist"],
        )
    )


def song_embedding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each play's song against the member's mean song vector; the score is 0 if either is unknown."""
    scored = stored_song_taste(spark, data_dir).transform(
        load_plays(spark, data_dir), "emb_score", flags=True
    )
    return scored.selectExpr(
        "row_id", "known_member", "known_token AS known_song", "emb_score"
    )


def artist_embedding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each play's artist against the member's summed artist vector; unknown artists score 0."""
    scored = stored_artist_taste(spark, data_dir).transform(
        load_plays_with_artists(spark, data_dir), flags=True
    )
    return scored.selectExpr("row_id", "known_token AS known_artist", "score")


def song_embedding_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: SongEmbeddingLearner = SongEmbeddingLearner(),
) -> DataFrame:
    """Compute out-of-fold embedding scores for use as a stacking feature without target leakage.

    Folds are assigned by row, so training includes the member's plays from other folds but never the scored play.
    """
    folder = resolve_output_folder(spark, output)
    folder.pin_settings({"learner": repr(learner)})
    plays = read_table(spark, data_dir, "plays").select(
        "row_id", "msno", "song_id", "target"
    )

    def score_fold(
        train_df: DataFrame, test_df: DataFrame, fold_folder: Folder
    ) -> DataFrame:
        scored = (
            learner.fit(train_df)
            .save(fold_folder)
            .transform(test_df, "emb_score", flags=True)
        )
        return scored.selectExpr(
            "row_id", "known_token AND pooled > 0 AS known", "emb_score"
        )

    plays_with_folds = folder.table("folds").write_once(lambda: with_row_folds(plays))
    return out_of_fold_scores(plays_with_folds, score_fold, folder).select(
        "row_id", "fold", "known", "emb_score"
    )


def similar_artists(
    spark: SparkSession, data_dir: str, lists: TopKRequest = TopKRequest()
) -> DataFrame:
    """Return each artist's top-k nearest neighbours by cosine similarity of the stored vectors."""
    return _find_artist_neighbours(
        load_double_vectors(spark, data_dir, "artist").toDF("id", "vec"),
        lists,
        SCORE_DECIMALS,
    )


def artists_near_member_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new artists per member, nearest to the mean normalized vector of their replayed artists."""
    replay_counts = materialize(
        count_replays(load_plays_with_artists(spark, data_dir), "artist_name")
    )
    vectors = load_double_vectors(spark, data_dir, "artist")
    recommendations = find_nearest_to_lists(
        replay_counts, vectors, TOKEN_SIZES["artist"], DEFAULT_TOP_K, SCORE_DECIMALS
    )
    return recommendations.withColumnRenamed("token", "artist_name")


def embedding_space_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored movie, song and artist vectors, normalized, with labels and 3D PCA coordinates for visualization."""
    movies = load_factor_model(spark, data_dir, with_mean=False).movies.select(
        "id", "vec"
    )
    songs, artists = (
        load_double_vectors(spark, data_dir, kind).toDF("id", "vec")
        for kind in ("song", "artist")
    )
    spaces = {
        "movie": (
            movies,
            FACTOR_SIZE,
            read_table(spark, data_dir, "movies").select("movie_id", "name"),
        ),
        "song": (songs, TOKEN_SIZES["song"], load_song_titles(spark, data_dir)),
        "artist": (artists, TOKEN_SIZES["artist"], None),
    }

    def project_space(space: str) -> DataFrame:
        vectors, vector_size, titles = spaces[space]
        projected = with_principal_coordinates(
            checkpoint(normalize_vectors(vectors)), vector_size
        )
        if titles is None:
            labelled = projected.withColumn("label", col("id"))
        else:
            labelled = lookup(projected, titles.toDF("id", "label"), "id")
        return labelled.selectExpr("string(id) AS id", "label", "x", "y", "z", "vec")

    projections = union_with_label(
        dict(zip(spaces, run_in_parallel(spark, project_space, spaces))), "space"
    )
    return (
        resolve_output_folder(spark, output)
        .table("space_map")
        .write(projections)
        .drop("vec")
    )


def approx_similar_songs(
    spark: SparkSession, data_dir: str, recall: float = 0.97
) -> DataFrame:
    """Return ten approximate nearest neighbours per song, avoiding an all-pairs comparison."""
    neighbours = approximate_neighbours(
        load_double_vectors(spark, data_dir, "song").toDF("id", "vec"),
        DEFAULT_TOP_K,
        recall,
    )
    return neighbours.toDF("song_id", "rank", "similar_song", "similarity")


def approx_top_songs_per_member(
    spark: SparkSession, data_dir: str, output: str | None = None, recall: float = 0.95
) -> DataFrame:
    """Write each member's approximate top ten from all songs with an embedding, excluding songs they replayed."""
    member_vectors, song_vectors, replayed_pairs = _load_song_search_inputs(
        spark, data_dir
    )
    recommendations = approximate_top_matches(
        member_vectors, song_vectors, DEFAULT_TOP_K, replayed_pairs, recall
    )
    table = resolve_output_folder(spark, output).table("song_recommendations")
    return table.write(recommendations.toDF("msno", "rank", "song_id", "score"))


def top_songs_per_member(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each member's exact top ``k`` songs, excluding songs they replayed and pruning candidates by vector norm."""
    member_vectors, song_vectors, replayed_pairs = _load_song_search_inputs(
        spark, data_dir
    )
    return top_k_inner_products(
        member_vectors, song_vectors, k, replayed_pairs, SCORE_DECIMALS
    ).toDF("msno", "rank", "song_id", "score")


def _load_song_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the non-zero mean member vectors, the stored song vectors and the replayed (member, song) pairs."""
    song_vectors = load_double_vectors(spark, data_dir, "song")
    replay_counts = materialize(
        count_replays(read_table(spark, data_dir, "plays"), "song_id")
    )
    member_vectors = checkpoint(
        sums_to_means(
            sum_vectors(replay_counts, song_vectors, TOKEN_SIZES["song"])
        ).selectExpr("msno AS id", "vec")
    )
    return (
        drop_zero_vectors(member_vectors),
        song_vectors.toDF("id", "vec"),
        replay_counts.selectExpr("msno AS query", "token AS item"),
    )
