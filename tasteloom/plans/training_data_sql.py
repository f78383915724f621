"""DuckDB reference queries for the training data jobs."""

from __future__ import annotations

from tasteloom.plans.features_sql import PLAY_FEATURE_TABLE

LIKED_MATRIX = "SELECT user_id, movie_id, count(*) AS weight FROM ratings WHERE rating >= 4 GROUP BY user_id, movie_id"

RANKING_TRAINING_SET = f"""
SELECT *, dense_rank() OVER (ORDER BY msno) - 1 AS group_id FROM ({PLAY_FEATURE_TABLE})
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY row_id) <= 1023"""

PLAYS_IN_MEMBER_ORDER = """
SELECT row_id, msno, dense_rank() OVER (ORDER BY msno) - 1 AS member_code,
       row_number() OVER (ORDER BY msno, row_id) - 1 AS position, position // 5000 AS slice_no
FROM plays"""

MEMBER_FOLDS = """
SELECT msno, count(*) AS plays, least(count(*), 1023) AS training_rows,
       [1, 2, 3, 4, 5, 5, 4, 3, 2, 1][(row_number() OVER (ORDER BY count(*) DESC, msno) - 1) % 10 + 1] AS fold
FROM plays GROUP BY msno"""

SONG_SENTENCES = """
SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY row_id) AS position, song_id,
       count(*) OVER (PARTITION BY song_id) >= 5 AS in_vocabulary
FROM plays"""

PLAYS_WITH_ARTISTS = """
SELECT p.*, CASE WHEN s.song_id IS NOT NULL THEN coalesce(s.artist_name, 'FILL_NAN') END AS artist_name
FROM plays p LEFT JOIN songs s ON s.song_id = p.song_id"""

LIKED_ARTIST_SENTENCES = f"""
SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY row_id) AS position, artist_name,
       count(*) OVER (PARTITION BY artist_name) >= 2 AS in_vocabulary
FROM ({PLAYS_WITH_ARTISTS}) WHERE target = 1 AND artist_name IS NOT NULL"""

_TEXT_FEATURES = """msno song_id source_system_tab source_screen_name source_type city gender registered_via
                    age_group genre_ids artist_name composer lyricist language isrc_country""".split()


def _leave_one_out_mean_sql(partition_key: str) -> str:
    full_window = f"OVER (PARTITION BY {partition_key})"
    member_window = f"OVER (PARTITION BY {partition_key}, msno)"
    return f"(sum(target) {full_window} - sum(target) {member_window}) / nullif(count(*) {full_window} - count(*) {member_window}, 0)"


CATEGORY_TARGET_RATES = f"""
SELECT row_id, {", ".join(f"coalesce({_leave_one_out_mean_sql(name)}, overall) AS {name}_rate" for name in _TEXT_FEATURES)}
FROM (SELECT *, coalesce({_leave_one_out_mean_sql("true")}, 0.5) AS overall FROM ({PLAY_FEATURE_TABLE}))"""
