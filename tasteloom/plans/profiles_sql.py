"""DuckDB reference queries for the profiling jobs."""

from __future__ import annotations

from tasteloom.plans.features_sql import (
    TYPED_MEMBERS,
    MEMBER_FEATURES,
    PLAY_FEATURE_TABLE,
)


def _profile_sql(source_query: str) -> str:
    return f"""
SELECT column_name, CASE p.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END AS data_type,
       p.total AS row_count, p.filled AS non_null, p.filled < p.total AS has_null, p.different AS distinct_values
FROM (UNPIVOT (SELECT {{kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*)),
                        different: count(DISTINCT [COLUMNS(*)])}} FROM ({source_query}))
      ON COLUMNS(*) INTO NAME column_name VALUE p)"""


SOURCE_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_profile_sql(f'FROM {table}')})"
    for table in ("plays", "members", "songs", "song_extra")
)

FEATURE_TABLE_PROFILE = _profile_sql(
    f"SELECT * EXCLUDE (row_id) FROM ({PLAY_FEATURE_TABLE})"
)

_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value FROM {table}"
    for table, columns in (
        ("members", "city gender registered_via bd"),
        ("songs", "language"),
        ("plays", "source_system_tab source_screen_name source_type target"),
    )
    for column in columns.split()
)

CATEGORY_FREQUENCIES = f"""
SELECT table_name, column_name, value, count(*) AS frequency,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM ({_CATEGORY_VALUES}) WHERE value IS NOT NULL GROUP BY table_name, column_name, value"""

DISTINCT_MEMBER_AGES = f"""
SELECT DISTINCT bd, age_group FROM members JOIN ({MEMBER_FEATURES}) USING (msno) WHERE bd IS NOT NULL"""

SONG_LENGTH_FREQUENCY_HISTOGRAM = """
WITH doubled AS (SELECT 2 * count(*) AS n FROM songs WHERE song_length IS NOT NULL GROUP BY song_length),
edges AS (SELECT min(n) - (min(n) = max(n))::INT AS lo, max(n) + (min(n) = max(n))::INT AS hi FROM doubled),
filled AS (SELECT least(50, 50 * (n - lo) // (hi - lo) + 1) AS bin, count(*) AS found FROM doubled, edges GROUP BY 1)
SELECT bin::INT AS bin, (lo + (bin - 1) * (hi - lo) / 50) / 2 AS lower_edge,
       (lo + bin * (hi - lo) / 50) / 2 AS upper_edge, coalesce(found, 0) AS lengths
FROM (SELECT *, unnest(range(1, 51)) AS bin FROM edges WHERE lo IS NOT NULL) LEFT JOIN filled USING (bin)"""

MEMBER_DATE_RANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, min({column}) AS earliest, max({column}) AS latest, count({column}) AS valid_dates,
               count(*) FILTER ({column} IS NULL) AS unusable_dates FROM ({TYPED_MEMBERS})"""
    for column in ("registration_init_time", "expiration_date")
)

MEMBERSHIP_LENGTHS = f"""
SELECT msno, (expiration_date - registration_init_time)::INT AS membership_days FROM ({TYPED_MEMBERS})"""

EXACT_KEY_SHARES = """
SELECT key_name, value, count(*) AS plays, count(*) / (SELECT count(*) FROM plays) AS share
FROM (UNPIVOT (SELECT msno, song_id, artist_name FROM plays LEFT JOIN songs USING (song_id))
      ON msno, song_id, artist_name INTO NAME key_name VALUE value)
GROUP BY key_name, value"""

RATING_DATASET_STATS = " UNION ALL ".join(
    f"""SELECT '{feedback_type}' AS feedback, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
               count(DISTINCT (user_id, movie_id)) AS pairs, count(*) AS rating_rows, max(user_id) AS max_user_id,
               max(movie_id) AS max_movie_id, avg(rating) AS mean_rating FROM ratings WHERE rating >= {min_rating}"""
    for feedback_type, min_rating in (("explicit", 1), ("implicit", 4))
)
