"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tasteloom.functions.vectors import to_double_array
from tasteloom.models.factor_model import DEFAULT_TOP_K, FactorModel
from tasteloom.models.forest import Forest
from tasteloom.operators.features import MusicSources, with_artists, parse_member_dates
from tasteloom.operators.interactions import mean_rating
from tasteloom.operators.short_keys import HashedKeys
from tasteloom.session import materialize, repartition_to_cores
from tasteloom.sources.tables import read_table

MUSIC_TABLES = ("plays", "members", "songs", "song_extra", "countries")


@dataclass(frozen=True)
class TopKRequest:
    """A request for the top ``k`` results for each of ``ids``, or for all ids if ``ids`` is empty."""

    k: int = DEFAULT_TOP_K
    ids: Sequence[int | str] = ()

    def chosen(self, spark: SparkSession) -> DataFrame | None:
        return (
            spark.range(1).select(explode(lit(list(self.ids))).alias("id"))
            if self.ids
            else None
        )


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plays, repartitioned to use all cores even if they are stored in a single file."""
    return repartition_to_cores(read_table(spark, data_dir, "plays"))


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_member_dates(read_table(spark, data_dir, "members"))


def load_music_sources(spark: SparkSession, data_dir: str) -> MusicSources:
    plays, members, songs, song_extra, countries = (
        read_table(spark, data_dir, name) for name in MUSIC_TABLES
    )
    return MusicSources(
        plays, parse_member_dates(members), songs, song_extra, countries
    )


def load_plays_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_artists(
        load_plays(spark, data_dir), read_table(spark, data_dir, "songs")
    )


def load_hashed_plays_with_artists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HashedKeys, HashedKeys]:
    """Return materialized plays with artists and hashed member and song ids, plus the member and song key mappings."""
    plays = read_table(spark, data_dir, "plays")
    songs = read_table(spark, data_dir, "songs")
    member_keys = HashedKeys.of("msno", plays)
    song_keys = HashedKeys.of("song_id", plays, songs)
    joined = with_artists(
        song_keys.shorten(member_keys.shorten(plays)), song_keys.shorten(songs)
    )
    return (
        materialize(
            joined.select("row_id", "msno", "song_id", "artist_name", "target")
        ),
        member_keys,
        song_keys,
    )


def load_song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "song_extra").select("song_id", "name").distinct()
    )


def capped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking training set: each member's first 1023 feature rows."""
    return load_music_sources(spark, data_dir).capped_table()


def load_factor_model(
    spark: SparkSession, data_dir: str, with_mean: bool = True
) -> FactorModel:
    """Load the stored factor model. The global mean requires a scan of the ratings and is only needed to predict ratings."""
    global_mean = (
        mean_rating(read_table(spark, data_dir, "ratings")) if with_mean else 0.0
    )
    user_factors, movie_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "movie_factors")
    )
    return FactorModel.from_tables(user_factors, movie_factors, global_mean)


def load_float_vectors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the stored 'song' or 'artist' embeddings as ``(token, vec)`` in their native single precision."""
    return (
        read_table(spark, data_dir, "token_vectors")
        .filter(col("kind") == kind)
        .select("token", "vec")
    )


def load_double_vectors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the same embeddings as ``load_float_vectors``, cast to double precision."""
    return load_float_vectors(spark, data_dir, kind).withColumn(
        "vec", to_double_array("vec")
    )


def load_ranker(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_table(read_table(spark, data_dir, "ranker_trees"))
