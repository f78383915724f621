"""DuckDB reference queries for the upsert jobs."""

from __future__ import annotations

from tasteloom.plans import deliveries_sql
from tasteloom.plans.features_sql import (
    TYPED_MEMBERS,
    PLAY_FEATURE_TABLE,
    SONG_DIMENSION,
    feature_table_sql,
    song_dimension_sql,
)
from tasteloom.plans.training_data_sql import LIKED_MATRIX


def _upsert_sql(target_sql: str, updates_sql: str, key: str) -> str:
    latest_sql = deliveries_sql.latest(updates_sql, key)
    return f"FROM ({target_sql}) ANTI JOIN ({latest_sql}) USING ({key}) UNION ALL FROM ({latest_sql})"


def _with_change_type_sql(before_sql: str, after_sql: str, key: str) -> str:
    return f"""
SELECT later.*, CASE WHEN earlier.{key} IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM later THEN 'updated'
                     ELSE 'unchanged' END AS change
FROM ({after_sql}) later LEFT JOIN ({before_sql}) earlier ON earlier.{key} = later.{key}"""


def _cells(features_query: str) -> str:
    return f"""UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM ({features_query}))
               ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE cell"""


_MERGED_MEMBERS = _upsert_sql(TYPED_MEMBERS, deliveries_sql.READ_MEMBERS_FILES, "msno")
_MERGED_SONGS = _upsert_sql("FROM songs", deliveries_sql.READ_SONGS_FILES, "song_id")
_MERGED_SONG_EXTRA = _upsert_sql(
    "FROM song_extra", deliveries_sql.READ_SONG_EXTRA_FILES, "song_id"
)

UPSERT_MEMBERS = _with_change_type_sql(TYPED_MEMBERS, _MERGED_MEMBERS, "msno")

UPSERT_SONG_DIMENSION = _with_change_type_sql(
    SONG_DIMENSION, song_dimension_sql(_MERGED_SONGS, _MERGED_SONG_EXTRA), "song_id"
)

MERGE_DELIVERED_LIKES = f"""
SELECT user_id, movie_id, coalesce(stored.weight, 0) + coalesce(lines, 0) AS weight, coalesce(lines, 0) AS added,
       CASE WHEN stored.weight IS NULL THEN 'inserted' WHEN lines > 0 THEN 'updated' ELSE 'unchanged' END AS change
FROM ({LIKED_MATRIX}) stored
FULL JOIN (SELECT user_id, movie_id, count(*) AS lines FROM ({deliveries_sql.READ_RATINGS_FILES})
           WHERE rating >= 4 GROUP BY user_id, movie_id) USING (user_id, movie_id)"""

FEATURE_SNAPSHOT_REFRESH = f"""
SELECT row_id,
       CASE WHEN count(earlier.cell) = 0 THEN 'added' WHEN count(later.cell) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (earlier.cell <> later.cell) AS changed_columns
FROM ({_cells(PLAY_FEATURE_TABLE)}) earlier
FULL JOIN ({_cells(feature_table_sql("FROM plays", _MERGED_MEMBERS, _MERGED_SONGS, _MERGED_SONG_EXTRA))}) later USING (row_id, column_name)
WHERE earlier.cell IS DISTINCT FROM later.cell GROUP BY row_id"""
