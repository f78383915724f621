"""End-to-end job tests on small tables with hand-computed expected results."""

from __future__ import annotations

import pytest

from tasteloom.plans import (
    deliveries,
    embeddings,
    factor_checks,
    profiles,
    ranking,
    training_data,
)
from tests import tables
from tests.frames import to_sorted_tuples


def zero_padded_vector(size: int, *leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (size - len(leading_values))]


def assert_rows_approx_equal(actual_df, expected: list[tuple]) -> None:
    assert to_sorted_tuples(actual_df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory) -> str:
    plays = [
        "a s1 shelf 1",
        "a s2 radio 0",
        "a s1 radio 1",
        "b s1 shelf 0",
        "b s2 radio 1",
        "c s3 shelf 1",
    ]
    members = [("a", "1", 20), ("b", "1", None), ("c", "2", 20)]
    songs = {"s1": (1, 0), "s2": (0, 1), "s3": (1, 1)}
    artists = {"X": (1, 0), "Y": (-3, 4), "Z": (0, 2), "W": (4, 3)}
    return tables.write_tables(
        tmp_path_factory.mktemp("tiny"),
        plays=[
            (i, *play[:2], "tab", None, play[2], int(play[3]))
            for i, play in enumerate(map(str.split, plays))
        ],
        members=[(*member, None, "7", "20100101", "20200101") for member in members],
        songs=[
            (song, 1000, "1", artist, None, None, "5.0")
            for song, artist in zip(songs, "XXY")
        ],
        song_extra=[],
        countries=[],
        token_vectors=[
            *[
                (song, "song", zero_padded_vector(100, *values))
                for song, values in songs.items()
            ],
            *[
                (artist, "artist", zero_padded_vector(30, *values))
                for artist, values in artists.items()
            ],
        ],
        ranker_trees=[(0, [("source_type", None, "shelf")], [0.0, 1.0], [1, 1])],
        ratings=[
            (1, 10, 5, 0),
            (1, 20, 1, 0),
            (2, 10, 4, 0),
            (2, 10, 4, 0),
            (3, 20, 5, 0),
            (3, 30, 5, 0),
        ],
        movies=[(10, "Ten", "A|B"), (20, "Twenty", "B"), (30, "Thirty", "A")],
        user_factors=[(1, zero_padded_vector(64, 0.5, 1), 0.25)],
        movie_factors=[
            (10, zero_padded_vector(64, 1, 0), 0.5),
            (20, zero_padded_vector(64, 1, 1), None),
            (30, zero_padded_vector(64, 0, 2), -1.0),
        ],
    )


def test_target_rates_exclude_members_own_plays(spark, tiny):
    rates_df = training_data.category_target_rates(spark, tiny).select(
        "row_id", "msno_rate", "song_id_rate", "city_rate"
    )
    member_a_rows = [(0, 2 / 3, 0, 1 / 2), (1, 2 / 3, 1, 1 / 2), (2, 2 / 3, 0, 1 / 2)]
    assert_rows_approx_equal(
        rates_df,
        [
            *member_a_rows,
            (3, 3 / 4, 1, 2 / 3),
            (4, 3 / 4, 0, 2 / 3),
            (5, 3 / 5, 3 / 5, 3 / 5),
        ],
    )


def test_distinct_member_ages_excludes_nulls(spark, tiny):
    assert_rows_approx_equal(
        profiles.distinct_member_ages(spark, tiny), [(20, "young")]
    )


def test_stored_model_errors_include_only_pairs_with_factors(spark, tiny):
    # The mean rating is 4, so the predictions for user 1 are 5.25 and 5.75 against actual ratings of 5 and 1.
    expected = [("explicit", 2, 4, (0.25**2 + 4.75**2) / 2), ("implicit", 1, 3, 0.25)]
    assert_rows_approx_equal(factor_checks.stored_model_errors(spark, tiny), expected)


def test_artists_are_ranked_by_cosine_similarity_to_replayed_artists(spark, tiny):
    near_x = [(1, "W", 0.8), (2, "Z", 0), (3, "Y", -0.6)]
    near_y = [(1, "Z", 0.8), (2, "W", 0), (3, "X", -0.6)]
    expected = [
        (member, *row)
        for member, rows in zip("abc", (near_x, near_x, near_y))
        for row in rows
    ]
    assert_rows_approx_equal(embeddings.artists_near_member_list(spark, tiny), expected)


def test_baseline_scores_each_fold_with_out_of_fold_source_rates(spark, tiny):
    # For member a, shelf scores 1/2 and radio 1. For member b, shelf scores 1 and radio 1/2.
    folds = [("split: 1", 3, 1, 0.25), ("split: 2", 2, 1, 0), ("split: 3", 1, 0, None)]
    empty_folds = [("split: 4", 0, 0, None), ("split: 5", 0, 0, None)]
    assert_rows_approx_equal(
        ranking.baseline_cross_validation(spark, tiny),
        [("avg", 6, 2, 0.125), *folds, *empty_folds],
    )


def test_stored_scorer_comparison_uses_only_members_with_both_classes(spark, tiny):
    overall_df = (
        ranking.stored_scorer_comparison(spark, tiny)
        .filter("age_group = 'all'")
        .drop("age_group")
    )
    assert_rows_approx_equal(
        overall_df,
        [
            ("artist_embedding", 2, 1, 0.5),
            ("ranker", 2, 1, 0.375),
            ("song_embedding", 2, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("job", "file_name", "lines", "expected"),
    [
        (
            deliveries.read_ratings_files,
            "ratings.dat",
            [
                b"-1::20::5::any",
                b"1::20::6::0",
                b"1::20::5",
                b"1:: 20::5::0",
                b"",
                b"9223372036854775808::1::1::0",
            ],
            [(1, -1, 20, 5)],
        ),
        (
            deliveries.read_movies_files,
            "movies.dat",
            [
                b'7::"Am\xe9lie: II ::',
                b"x::Name::A",
                b"8:::Colon::A|B",
                b"9::too::many::fields",
            ],
            [(1, 7, '"Amélie: II ', None), (3, 8, ":Colon", "A|B")],
        ),
        (
            deliveries.read_song_extra_files,
            "song_extra_info.csv",
            [
                b"song_id,name,isrc",
                b's1,"a, ""b""\\","NA"',
                b"NULL,no key,x",
                b's2,"open,x',
                b"s3,\xff,x",
            ],
            [(2, "s1", 'a, "b"\\', None)],
        ),
        (
            deliveries.read_plays_files,
            "train.csv",
            [b"h,h,h,h,h,1", b"m,s,tab,nan,,0", b"m,s,,,,2", b"m,,,,,1", b"m,s,,,1"],
            [(2, "m", "s", "tab", None, None, 0)],
        ),
    ],
    ids=["ratings", "movies", "song details", "plays"],
)
def test_readers_keep_only_valid_lines(
    spark, tmp_path, job, file_name, lines, expected
):
    # The malformed lines are synthetic test data.
    line_rows = [
        (line_number, 1, file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    assert (
        to_sorted_tuples(
            job(spark, tables.write_tables(tmp_path, file_lines=line_rows)).drop(
                "delivery_id"
            )
        )
        == expected
    )


def test_category_frequencies_and_rating_dataset_stats(spark, tiny):
    frequencies_df = profiles.category_frequencies(spark, tiny).filter(
        "column_name IN ('bd', 'gender', 'source_type')"
    )
    expected_sources = [
        ("plays", "source_type", "radio", 3, 1),
        ("plays", "source_type", "shelf", 3, 2),
    ]
    assert to_sorted_tuples(frequencies_df) == [
        ("members", "bd", "20", 2, 1),
        *expected_sources,
    ]
    expected_stats = [
        ("explicit", 3, 3, 5, 6, 3, 30, 4),
        ("implicit", 3, 3, 4, 5, 3, 30, 4.6),
    ]
    assert_rows_approx_equal(profiles.rating_dataset_stats(spark, tiny), expected_stats)


def test_plays_in_member_order_and_song_and_artist_sentences(spark, tiny):
    ordered_df = training_data.plays_in_member_order(spark, tiny, slice_rows=4)
    assert to_sorted_tuples(ordered_df) == list(
        zip(range(6), "aaabbc", [0, 0, 0, 1, 1, 2], range(6), [0, 0, 0, 0, 1, 1])
    )
    expected_songs = zip(
        "aaabbc", [1, 2, 3, 1, 2, 1], "s1 s2 s1 s1 s2 s3".split(), [False] * 6
    )
    assert to_sorted_tuples(training_data.song_sentences(spark, tiny)) == list(
        expected_songs
    )
    expected_artists = [
        ("a", 1, "X", True),
        ("a", 2, "X", True),
        ("b", 1, "X", True),
        ("c", 1, "Y", False),
    ]
    assert (
        to_sorted_tuples(training_data.liked_artist_sentences(spark, tiny))
        == expected_artists
    )


def test_member_vectors_embedding_scores_and_auc(spark, tiny):
    expected_means = [("a", 0, 1, 2), ("b", 1, 1, 1), ("c", 0, 1, 1), ("c", 1, 1, 1)]
    assert_rows_approx_equal(
        embeddings.member_song_vectors(spark, tiny).filter("value <> 0"), expected_means
    )
    expected_sums = [("a", 0, 2, 2), ("b", 0, 1, 1), ("c", 0, -3, 1), ("c", 1, 4, 1)]
    assert_rows_approx_equal(
        embeddings.member_artist_vectors(spark, tiny).filter("value <> 0"),
        expected_sums,
    )
    expected_scores = [
        (row_id, True, dot_product / 30)
        for row_id, dot_product in enumerate([2, 2, 2, 1, 1, 25])
    ]
    assert_rows_approx_equal(
        embeddings.artist_embedding_scores(spark, tiny), expected_scores
    )
    assert to_sorted_tuples(ranking.member_auc(spark, tiny)) == [
        ("a", 2, 1, 0.5),
        ("b", 1, 1, 0.5),
        ("c", 1, 0, None),
    ]


def test_stored_ranker_ranks_shelf_source_type_first(spark, tiny):
    scores_df = ranking.stored_ranker_scores(spark, tiny).select(
        "row_id", "score", "rank"
    )
    assert to_sorted_tuples(scores_df) == [
        (0, 1, 1),
        (1, 0, 2),
        (2, 0, 3),
        (3, 1, 1),
        (4, 0, 2),
        (5, 1, 1),
    ]
