"""DuckDB reference queries for the feature jobs."""

from __future__ import annotations

from tasteloom.plans import deliveries_sql
from tasteloom.plans.deliveries_sql import parse_date_sql, latest


def _credit_count_sql(name: str) -> str:
    separator_count = " + ".join(
        f"len(string_split({name}, '{separator}')) - 1"
        for separator in ("|", "/", "\\", ";", "&", "and")
    )
    return f"(CASE WHEN {name} = 'FILL_NAN' THEN 0 ELSE 1 + {separator_count} END)::INT AS {name}_count"


TYPED_MEMBERS = f"""
SELECT * REPLACE ({parse_date_sql("registration_init_time")} AS registration_init_time,
                  {parse_date_sql("expiration_date")} AS expiration_date)
FROM members"""


def member_features_sql(members: str) -> str:
    return f"""
SELECT msno, city, coalesce(gender, 'FILL_NAN') AS gender, registered_via,
       CASE WHEN bd IS NULL OR bd < 5 OR bd > 100 THEN 'FILL_NAN' WHEN bd <= 12 THEN 'child'
            WHEN bd <= 18 THEN 'teen' WHEN bd <= 30 THEN 'young' WHEN bd <= 45 THEN 'normal'
            WHEN bd <= 60 THEN 'middle' WHEN bd <= 80 THEN 'elder' ELSE 'top' END AS age_group,
       year(registration_init_time)::INT AS registration_init_year,
       year(expiration_date)::INT AS expiration_date_year
FROM ({members})"""


def song_dimension_sql(songs: str, song_extra: str) -> str:
    return f"""
SELECT s.*, {", ".join(map(_credit_count_sql, ("genre_ids", "artist_name", "composer", "lyricist")))},
       CASE WHEN e.song_id IS NULL THEN 'FILL_NAN' ELSE coalesce(c.country, '-1') END AS isrc_country,
       CASE WHEN NOT coalesce(regexp_full_match(isrc[6:7], '[0-9][0-9]'), false) THEN -1
            WHEN isrc[6:7] > '17' THEN try_cast('19' || isrc[6:7] AS INT)
            ELSE try_cast('20' || isrc[6:7] AS INT) END AS isrc_year
FROM (SELECT song_id, song_length, coalesce(genre_ids, 'FILL_NAN') AS genre_ids,
             coalesce(artist_name, 'FILL_NAN') AS artist_name, coalesce(composer, 'FILL_NAN') AS composer,
             coalesce(lyricist, 'FILL_NAN') AS lyricist, coalesce(language, '-1.0') AS language
      FROM ({songs})) s
LEFT JOIN (SELECT DISTINCT song_id, isrc FROM ({song_extra})) e ON e.song_id = s.song_id
LEFT JOIN countries c ON c.alpha2 = e.isrc[1:2]"""


def joined_plays_sql(plays: str, members: str, songs: str, song_extra: str) -> str:
    return f"""
SELECT row_id, p.msno, p.song_id, coalesce(source_system_tab, 'FILL_NAN') AS source_system_tab,
       coalesce(source_screen_name, 'FILL_NAN') AS source_screen_name,
       coalesce(source_type, 'FILL_NAN') AS source_type, target, m.* EXCLUDE (msno), s.* EXCLUDE (song_id)
FROM ({plays}) p
LEFT JOIN ({member_features_sql(members)}) m ON m.msno = p.msno
JOIN ({song_dimension_sql(songs, song_extra)}) s ON s.song_id = p.song_id
WHERE song_length IS NOT NULL"""


def feature_table_sql(plays: str, members: str, songs: str, song_extra: str) -> str:
    return f"SELECT * FROM ({joined_plays_sql(plays, members, songs, song_extra)}) WHERE COLUMNS(*) IS NOT NULL"


_STORED_SOURCES = ("FROM plays", TYPED_MEMBERS, "FROM songs", "FROM song_extra")

MEMBER_FEATURES = member_features_sql(TYPED_MEMBERS)

SONG_DIMENSION = song_dimension_sql("FROM songs", "FROM song_extra")

PLAY_FEATURE_TABLE = feature_table_sql(*_STORED_SOURCES)

PLAY_FEATURE_TABLE_FROM_FILES = feature_table_sql(
    f"SELECT line_id AS row_id, * FROM ({deliveries_sql.READ_PLAYS_FILES})",
    latest(deliveries_sql.READ_MEMBERS_FILES, "msno"),
    latest(deliveries_sql.READ_SONGS_FILES, "song_id"),
    latest(deliveries_sql.READ_SONG_EXTRA_FILES, "song_id"),
)

ORPHAN_PLAYS = """
SELECT row_id, p.msno, p.song_id, s.song_id IS NULL AS unknown_song,
       s.song_id IS NOT NULL AND song_length IS NULL AS missing_length, m.msno IS NULL AS unknown_member
FROM plays p LEFT JOIN songs s ON s.song_id = p.song_id LEFT JOIN members m ON m.msno = p.msno
WHERE song_length IS NULL OR m.msno IS NULL"""

NULL_GATE_REPORT = f"""
SELECT column_name, count(*) AS checked_rows, count(*) FILTER (absent) AS null_cells,
       NOT bool_or(absent) AS passed, min(row_id) FILTER (absent) AS first_row_id
FROM (UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM ({joined_plays_sql(*_STORED_SOURCES)}))
      ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE absent)
GROUP BY column_name"""
