"""Jobs that profile the source tables before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tasteloom.functions.features import age_group
from tasteloom.operators import profiling
from tasteloom.operators.features import MEMBER_DATE_COLUMNS, SOURCE_FEATURES
from tasteloom.operators.interactions import filter_likes, summarize_ratings
from tasteloom.operators.ordering import with_row_number
from tasteloom.operators.profiling import union_with_label
from tasteloom.plans.inputs import load_members
from tasteloom.session import repartition_to_cores
from tasteloom.sources.tables import read_table

PROFILED_TABLES = ("plays", "members", "songs", "song_extra")
CATEGORICAL_COLUMNS = {
    "members": ["city", "gender", "registered_via", "bd"],
    "songs": ["language"],
    "plays": [*SOURCE_FEATURES, "target"],
}


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and exact distinct count of each column in the four music source tables."""
    profiles = {
        name: profiling.profile_columns(
            repartition_to_cores(read_table(spark, data_dir, name))
        )
        for name in PROFILED_TABLES
    }
    return union_with_label(profiles, "table_name")


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each music source column, for use when exact distinct counts are too expensive."""
    estimates = {
        name: profiling.estimate_cardinality(read_table(spark, data_dir, name))
        for name in PROFILED_TABLES
    }
    return union_with_label(estimates, "table_name")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical member, song and play columns, ranked by descending frequency."""
    counts = {
        name: profiling.value_counts(
            read_table(spark, data_dir, name), CATEGORICAL_COLUMNS[name]
        )
        for name in CATEGORICAL_COLUMNS
    }
    order_by = [-col("frequency"), "value"]
    ranked = with_row_number(
        union_with_label(counts, "table_name"),
        ["table_name", "column_name"],
        order_by,
        "rank",
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def distinct_member_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct member ages with their age groups, to help identify outliers."""
    ages = profiling.distinct_values(
        read_table(spark, data_dir, "members").filter("bd IS NOT NULL"), "bd"
    )
    return ages.withColumn("age_group", age_group(col("bd")))


def song_length_frequency_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of how often each song length occurs in the catalogue, to detect default values."""
    histogram = profiling.frequency_histogram(
        read_table(spark, data_dir, "songs"), "song_length", bins
    )
    return histogram.withColumnRenamed("distinct_values", "lengths")


def member_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest registration and expiration dates, with counts of missing or invalid dates."""
    return profiling.date_ranges(load_members(spark, data_dir), MEMBER_DATE_COLUMNS)


def membership_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's days from registration to expiration; negative if expiration precedes registration."""
    days = datediff("expiration_date", "registration_init_time")
    return load_members(spark, data_dir).select("msno", days.alias("membership_days"))


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find skewed join keys: the members, songs and artists with at least ``share`` of all plays.

    Lossy counting may undercount members by ``share / 5`` of all plays, so the threshold is lowered by that much
    to avoid false negatives. Artist totals require every song's count, so song and artist counts are exact.
    """
    plays = read_table(spark, data_dir, "plays")
    max_error = share / 5
    song_counts = plays.groupBy("song_id").count()
    songs_with_artist = read_table(spark, data_dir, "songs").filter(
        "artist_name IS NOT NULL"
    )
    counts = {
        "msno": profiling.lossy_counts(plays, "msno", max_error),
        "song_id": song_counts,
        "artist_name": song_counts.join(songs_with_artist, "song_id")
        .groupBy("artist_name")
        .sum("count"),
    }
    key_counts = union_with_label(
        {name: df.toDF("value", "plays_estimate") for name, df in counts.items()},
        "key_name",
    )
    return key_counts.filter(
        col("plays_estimate") >= (share - max_error) * plays.count()
    )


def rating_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the explicit (all ratings) and implicit (likes only) training datasets."""
    ratings = read_table(spark, data_dir, "ratings")
    return union_with_label(
        {
            "explicit": summarize_ratings(ratings),
            "implicit": summarize_ratings(filter_likes(ratings)),
        },
        "feedback",
    )
