from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tasteloom.operators import quality
from tasteloom.operators.profiling import (
    profile_columns,
    estimate_cardinality,
    frequency_histogram,
)
from tasteloom.plans import profiles, profiles_sql, training_data
from tests.frames import to_pandas, read_in_file_order, query_pandas, to_sorted_tuples


def test_fill_missing_is_idempotent_and_only_fills_categorical_columns(spark):
    df = spark.createDataFrame(
        [(None, None, None)], "language string, composer string, length int"
    )
    assert to_sorted_tuples(quality.fill_missing(quality.fill_missing(df))) == [
        ("-1.0", "FILL_NAN", None)
    ]
    with pytest.raises(TypeError, match="length"):
        quality.fill_missing(df, ["length"])
    assert (
        quality.fill_missing(quality.cast_to_categorical(df, ["length"])).first().length
        == "FILL_NAN"
    )


def test_require_no_nulls_reports_column_name(spark):
    df = spark.createDataFrame([(1, None)], "id int, city string")
    assert to_sorted_tuples(quality.require_no_nulls(df, allowed=["city"])) == [
        (1, None)
    ]
    with pytest.raises(PySparkException, match="a null is left in column city"):
        quality.require_no_nulls(df).collect()


def test_table_comparison_detects_type_duplicate_and_null_position_differences(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "a int, b int")

    def checksum(df):
        return df.agg(*quality.checksum_aggregates(df.columns)).first()

    base_df = make_df((1, None), (2, 2), (2, 2))
    reordered_df = make_df((2, 2), (1, None), (2, 2))
    assert quality.tables_match(base_df, reordered_df) and checksum(
        base_df
    ) == checksum(reordered_df)
    assert not quality.tables_match(base_df, base_df.selectExpr("a", "bigint(b) AS b"))
    for other_df in (
        make_df((1, None), (1, None), (2, 2)),
        make_df((None, 1), (2, 2), (2, 2)),
    ):
        assert not quality.tables_match(base_df, other_df) and checksum(
            base_df
        ) != checksum(other_df)


def test_training_set_metadata_records_column_roles(spark, odd_dir, output):
    training_data.ranking_training_set(spark, odd_dir, output.path)
    metadata = output.table("training_set").notes()
    assert (metadata["label"], metadata["group"]) == ("target", "group_id")
    assert (len(metadata["features"]), len(metadata["categorical"])) == (23, 15)
    members = read_in_file_order(output.table("training_set"))["msno"]
    assert (
        members != members.shift()
    ).sum() == members.nunique() and members.value_counts().max() == 1023


def test_cardinality_estimates_are_within_tolerance(spark, medium_dir):
    exact = query_pandas(medium_dir, profiles_sql.SOURCE_PROFILE)
    merged = to_pandas(profiles.approx_source_cardinality(spark, medium_dir)).merge(
        exact
    )
    assert len(merged) == len(exact)
    assert (
        (merged["distinct_estimate"] - merged["distinct_values"]).abs()
        <= 0.03 * merged["distinct_values"]
    ).all()


def test_approx_frequent_keys_includes_all_frequent_and_no_rare_keys(spark, medium_dir):
    exact_shares = query_pandas(medium_dir, profiles_sql.EXACT_KEY_SHARES)
    actual = to_pandas(profiles.approx_frequent_keys(spark, medium_dir)).merge(
        exact_shares, how="left"
    )
    assert (actual["share"] >= 0.005).sum() == (
        exact_shares["share"] >= 0.005
    ).sum() and (actual["share"] >= 0.004).all()
    assert (
        (actual["share"] * (1 - actual["plays_estimate"] / actual["plays"]))
        .between(0, 0.001)
        .all()
    )


def test_profiling_empty_table_returns_zero_counts(spark):
    empty_df = spark.createDataFrame([], "name string")
    assert to_sorted_tuples(profile_columns(empty_df)) == [
        ("name", "string", 0, 0, False, 0)
    ]
    assert to_sorted_tuples(estimate_cardinality(empty_df)) == [("name", 0, 0)]
    assert frequency_histogram(empty_df, "name", 50).isEmpty()


def test_histogram_centres_equal_frequencies_in_widened_range(spark):
    bins = to_sorted_tuples(frequency_histogram(spark.range(7), "id", 4))
    assert bins == [
        (1, 0.5, 0.75, 0),
        (2, 0.75, 1.0, 0),
        (3, 1.0, 1.25, 7),
        (4, 1.25, 1.5, 0),
    ]


def test_diff_rows_reports_each_missing_or_extra_occurrence(spark):
    expected_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", 3)], "name string, n int"
    )
    actual_df = spark.createDataFrame(
        [("b", 4), (None, 2), ("a", 1)], "name string, n int"
    )
    differences = [
        ("extra", "b", 4),
        ("missing", "a", 1),
        ("missing", "a", 1),
        ("missing", "b", 3),
    ]
    assert (
        sorted(map(tuple, quality.diff_rows(expected_df, actual_df).collect()))
        == differences
    )
