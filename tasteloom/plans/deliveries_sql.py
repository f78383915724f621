"""DuckDB SQL reference queries for the file readers."""

from __future__ import annotations

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NULL_MARKERS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
                    THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def latest(query: str, key: str) -> str:
    return f"""SELECT * EXCLUDE (line_id, delivery_id) FROM ({query})
               QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_id DESC) = 1"""


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _colon_lines_sql(file_name: str) -> str:
    return f"""
SELECT *, [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')] AS characters,
       string_split(array_to_string(characters, ''), '::') AS f
FROM file_lines WHERE file_name = '{file_name}'"""


def _csv_lines_sql(file_name: str) -> str:
    """Build a query for well-formed CSV lines, with their fields in ``raw`` and, with missing values as nulls, in ``f``."""
    return f"""
SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
           FOR x IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)] AS raw,
       [CASE WHEN y NOT IN {_NULL_MARKERS} THEN y END FOR y IN raw] AS f
FROM (SELECT *, try(decode(content)) AS line FROM file_lines WHERE file_name = '{file_name}')
WHERE regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*')"""


READ_RATINGS_FILES = f"""
SELECT line_id, delivery_id, {_parse_integer_sql("f[1]", "BIGINT")} AS user_id, {_parse_integer_sql("f[2]", "BIGINT")} AS movie_id,
       {_parse_integer_sql("f[3]", "INT")} AS rating
FROM ({_colon_lines_sql("ratings.dat")})
WHERE len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5"""

READ_MOVIES_FILES = f"""
SELECT line_id, delivery_id, {_parse_integer_sql("f[1]", "BIGINT")} AS movie_id, nullif(f[2], '') AS name,
       nullif(f[3], '') AS category
FROM ({_colon_lines_sql("movies.dat")}) WHERE len(f) = 3 AND movie_id IS NOT NULL"""

READ_MEMBERS_FILES = f"""
SELECT line_id, delivery_id, f[1] AS msno, f[2] AS city, {_parse_integer_sql("f[3]", "INT")} AS bd, f[4] AS gender,
       f[5] AS registered_via, {parse_date_sql("f[6]")} AS registration_init_time, {parse_date_sql("f[7]")} AS expiration_date
FROM ({_csv_lines_sql("members.csv")})
WHERE line_no > 1 AND len(f) = 7 AND msno IS NOT NULL AND (f[3] IS NULL OR bd IS NOT NULL)"""

READ_SONGS_FILES = f"""
SELECT line_id, delivery_id, f[1] AS song_id, {_parse_integer_sql("f[2]", "INT")} AS song_length, f[3] AS genre_ids,
       f[4] AS artist_name, f[5] AS composer, f[6] AS lyricist, f[7] AS language
FROM ({_csv_lines_sql("songs.csv")})
WHERE line_no > 1 AND len(f) = 7 AND song_id IS NOT NULL AND (f[2] IS NULL OR song_length IS NOT NULL)"""

READ_SONG_EXTRA_FILES = f"""
SELECT line_id, delivery_id, f[1] AS song_id, f[2] AS name, f[3] AS isrc
FROM ({_csv_lines_sql("song_extra_info.csv")}) WHERE line_no > 1 AND len(f) = 3 AND song_id IS NOT NULL"""

READ_PLAYS_FILES = f"""
SELECT line_id, delivery_id, f[1] AS msno, f[2] AS song_id, f[3] AS source_system_tab,
       f[4] AS source_screen_name, f[5] AS source_type, try_cast(f[6] AS INT) AS target
FROM ({_csv_lines_sql("train.csv")})
WHERE line_no > 1 AND len(f) = 6 AND msno IS NOT NULL AND song_id IS NOT NULL AND f[6] IN ('0', '1')"""

_COUNTRY_LINES = f"""
SELECT line_id, raw[1] AS country, raw[2] AS alpha2
FROM ({_csv_lines_sql("countries.csv")}) WHERE line_no > 1 AND len(raw) = 5 AND raw[1] <> '' AND raw[2] <> ''"""

READ_COUNTRY_FILES = f"""
SELECT alpha2, arg_max(country, line_id) AS country, max(line_id) AS line_id FROM ({_COUNTRY_LINES}) GROUP BY alpha2"""

RESTORE_TYPED_EXPORT = f"""
WITH exported AS MATERIALIZED ({_csv_lines_sql("export.csv")}),
listed AS (
    SELECT delivery_id, raw[1] AS column_name, arg_max(raw[2], line_id) AS listed_type
    FROM ({_csv_lines_sql("export_dtypes.csv")}) WHERE line_no > 1 AND len(raw) = 2 GROUP BY ALL),
cells AS (
    SELECT d.line_id, d.delivery_id, generate_subscripts(d.f, 1)::INT AS position,
           unnest(h.raw) AS column_name, unnest(d.f) AS cell
    FROM exported d JOIN exported h ON h.delivery_id = d.delivery_id AND h.line_no = 1
    WHERE d.line_no > 1 AND len(d.raw) = len(h.raw))
SELECT line_id, delivery_id, position, column_name, coalesce(listed_type, 'object') AS dtype,
       CASE WHEN dtype NOT IN ('uint8', 'int32', 'int64', 'float64') THEN cell END AS text_value,
       CASE dtype WHEN 'uint8' THEN {_parse_integer_sql("cell", "UTINYINT")} WHEN 'int32' THEN {_parse_integer_sql("cell", "INT")}
                  WHEN 'int64' THEN {_parse_integer_sql("cell", "BIGINT")} END AS int_value,
       CASE WHEN dtype = 'float64' AND regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS float_value,
       cell IS NULL OR text_value IS NOT NULL OR int_value IS NOT NULL OR float_value IS NOT NULL AS valid
FROM cells LEFT JOIN listed USING (delivery_id, column_name)"""

_ACCEPTED_LINES = " UNION ALL ".join(
    f"SELECT line_id FROM ({query})"
    for query in (
        READ_RATINGS_FILES,
        READ_MOVIES_FILES,
        READ_MEMBERS_FILES,
        READ_SONGS_FILES,
        READ_SONG_EXTRA_FILES,
        READ_PLAYS_FILES,
        _COUNTRY_LINES,
    )
)

DELIVERY_VALIDATION_REPORT = f"""
SELECT delivery_id, file_name, count(*) FILTER (is_data) AS data_lines, count(*) FILTER (good) AS accepted,
       count(*) FILTER (is_data AND NOT good) AS rejected,
       min(line_no) FILTER (is_data AND NOT good) AS first_rejected_line
FROM (SELECT *, line_no > 1 OR file_name LIKE '%.dat' AS is_data, line_id IN ({_ACCEPTED_LINES}) AS good
      FROM file_lines
      WHERE file_name IN ('ratings.dat', 'movies.dat', 'members.csv', 'songs.csv', 'song_extra_info.csv',
                          'train.csv', 'countries.csv'))
GROUP BY delivery_id, file_name"""
