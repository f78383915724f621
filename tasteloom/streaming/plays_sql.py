"""DuckDB reference queries for the expected final output of the play streams."""

from __future__ import annotations

from tasteloom.plans.deliveries_sql import READ_PLAYS_FILES
from tasteloom.plans.embeddings_sql import MEMBER_SONG_VECTORS
from tasteloom.plans.features_sql import PLAY_FEATURE_TABLE
from tasteloom.plans.ranking_sql import STORED_RANKER_SCORES

STREAM_PLAY_FILE_INGEST = f"""
SELECT * REPLACE (coalesce(source_system_tab, 'FILL_NAN') AS source_system_tab,
                  coalesce(source_screen_name, 'FILL_NAN') AS source_screen_name,
                  coalesce(source_type, 'FILL_NAN') AS source_type)
FROM ({READ_PLAYS_FILES})"""

STREAM_SCORED_PLAYS = f"""
SELECT features.*, score FROM ({PLAY_FEATURE_TABLE}) features JOIN ({STORED_RANKER_SCORES}) USING (row_id)"""

STREAM_CAPPED_PLAYS = """
SELECT *, row_number() OVER (PARTITION BY msno ORDER BY row_id)::INT AS position FROM plays QUALIFY position <= 1023"""

STREAM_MEMBER_SONG_VECTORS = MEMBER_SONG_VECTORS
