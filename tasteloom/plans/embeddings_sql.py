"""DuckDB reference queries for the stored-embedding jobs. Searches are brute force, so use them only on test data."""

from __future__ import annotations

from tasteloom.plans.recommendations_sql import NON_ZERO, cosine_similarity_sql
from tasteloom.plans.training_data_sql import PLAYS_WITH_ARTISTS


def _token_vectors_sql(kind: str, key_col: str) -> str:
    return f"SELECT token AS {key_col}, vec::DOUBLE[] AS vec FROM token_vectors WHERE kind = '{kind}'"


def _collect_vectors_sql(elements_query: str) -> str:
    return f"SELECT msno, list(value ORDER BY dim) AS taste FROM ({elements_query}) GROUP BY msno"


_SONG_VECTORS = _token_vectors_sql("song", "song_id")
_ARTIST_VECTORS = _token_vectors_sql("artist", "artist_name")

MEMBER_SONG_VECTORS = f"""
SELECT msno, dim::INT AS dim, coalesce(avg(vec[dim + 1]), 0) AS value, count(vec) AS pooled
FROM plays LEFT JOIN ({_SONG_VECTORS}) USING (song_id), range(100) dims(dim)
WHERE target = 1 GROUP BY msno, dim"""

MEMBER_ARTIST_VECTORS = f"""
SELECT msno, dim::INT AS dim, coalesce(sum(vec[dim + 1]) FILTER (target = 1), 0) AS value,
       count(vec) FILTER (target = 1) AS pooled
FROM ({PLAYS_WITH_ARTISTS}) LEFT JOIN ({_ARTIST_VECTORS}) USING (artist_name), range(30) dims(dim)
GROUP BY msno, dim"""

SONG_EMBEDDING_SCORES = f"""
SELECT row_id, taste IS NOT NULL AS known_member, vec IS NOT NULL AS known_song,
       coalesce(list_dot_product(taste, vec), 0) AS emb_score
FROM plays LEFT JOIN ({_collect_vectors_sql(MEMBER_SONG_VECTORS)}) USING (msno) LEFT JOIN ({_SONG_VECTORS}) USING (song_id)"""

ARTIST_EMBEDDING_SCORES = f"""
SELECT row_id, vec IS NOT NULL AS known_artist, coalesce(list_dot_product(taste, vec) / 30, 0) AS score
FROM ({PLAYS_WITH_ARTISTS}) JOIN ({_collect_vectors_sql(MEMBER_ARTIST_VECTORS)}) USING (msno)
LEFT JOIN ({_ARTIST_VECTORS}) USING (artist_name)"""

SIMILAR_ARTISTS = f"""
WITH catalogue AS ({_ARTIST_VECTORS} AND {NON_ZERO})
SELECT artist_name, row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist)::INT AS rank,
       similar_artist, similarity
FROM (SELECT a.artist_name, b.artist_name AS similar_artist, round({cosine_similarity_sql("a.vec", "b.vec")}, 9) AS similarity
      FROM catalogue a JOIN catalogue b ON a.artist_name <> b.artist_name)
QUALIFY rank <= 10"""

ARTISTS_NEAR_MEMBER_LIST = f"""
WITH catalogue AS ({_ARTIST_VECTORS} AND {NON_ZERO}),
lists AS (SELECT DISTINCT msno, artist_name FROM ({PLAYS_WITH_ARTISTS}) WHERE target = 1),
means AS (
    SELECT msno, dim, avg(vec[dim + 1] / sqrt(list_dot_product(vec, vec))) AS value
    FROM lists JOIN catalogue USING (artist_name), range(30) dims(dim) GROUP BY msno, dim)
SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY similarity DESC, artist_name)::INT AS rank,
       artist_name, similarity
FROM (SELECT msno, artist_name, round({cosine_similarity_sql("taste", "vec")}, 9) AS similarity
      FROM ({_collect_vectors_sql("FROM means")}), catalogue WHERE sqrt(list_dot_product(taste, taste)) >= 1e-9)
ANTI JOIN lists USING (msno, artist_name)
QUALIFY rank <= 10"""

TOP_SONGS_PER_MEMBER = f"""
SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY round(score, 9) DESC, song_id)::INT AS rank, song_id, score
FROM (SELECT msno, song_id, list_dot_product(taste, vec) AS score
      FROM ({_collect_vectors_sql(MEMBER_SONG_VECTORS)}), ({_SONG_VECTORS}) WHERE list_dot_product(taste, taste) > 0)
ANTI JOIN (FROM plays WHERE target = 1) USING (msno, song_id)
QUALIFY rank <= 10"""
