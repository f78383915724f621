"""DuckDB reference queries for the stored factor model's recommendations. They score all pairs, so use test data only."""

from __future__ import annotations

from tasteloom.plans.factor_checks_sql import AFFINITY, PREDICTION
from tasteloom.plans.training_data_sql import LIKED_MATRIX


def cosine_similarity_sql(left: str, right: str) -> str:
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"


NON_ZERO = "len(list_filter(vec, lambda element: element <> 0)) > 0"


def _top_ten_movies_sql(users_sql: str, candidates_sql: str, score_expr: str) -> str:
    return f"""
SELECT user_id, rank, movie_id, name, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank
      FROM (SELECT user_id, movie_id, {score_expr} AS score FROM ({users_sql}) u, ({candidates_sql}) m)
      ANTI JOIN ({LIKED_MATRIX}) USING (user_id, movie_id)
      QUALIFY rank <= 10)
LEFT JOIN movies USING (movie_id)"""


_RATED_MOVIES = "FROM movie_factors SEMI JOIN ratings USING (movie_id)"

TOP_MOVIES_PER_USER = _top_ten_movies_sql(
    "FROM user_factors SEMI JOIN ratings USING (user_id)", _RATED_MOVIES, PREDICTION
)

RECOMMENDATION_REASONS = f"""
WITH served AS MATERIALIZED ({TOP_MOVIES_PER_USER}),
directed AS (SELECT movie_id AS id, vec FROM movie_factors WHERE {NON_ZERO}),
nearest AS (
    SELECT user_id, rank, liked.movie_id AS because_id, round({cosine_similarity_sql("ours.vec", "theirs.vec")}, 9) AS similarity
    FROM served JOIN ({LIKED_MATRIX}) liked USING (user_id)
    JOIN directed ours ON ours.id = served.movie_id JOIN directed theirs ON theirs.id = liked.movie_id
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY similarity DESC, because_id) = 1)
SELECT user_id, rank, served.movie_id, served.name, because_id, movies.name AS because_name, similarity
FROM served LEFT JOIN nearest USING (user_id, rank) LEFT JOIN movies ON movies.movie_id = because_id"""

NEW_USER_RECOMMENDATIONS = f"""
WITH catalogue AS (
    SELECT movie_id, vec::DOUBLE[] AS vec, list_dot_product(vec::DOUBLE[], vec::DOUBLE[]) AS square
    FROM movie_factors SEMI JOIN ({LIKED_MATRIX}) USING (movie_id)),
elements AS (
    SELECT user_id, weight AS x, square, generate_subscripts(vec, 1) AS dim, unnest(vec) AS q
    FROM ({LIKED_MATRIX}) JOIN catalogue USING (movie_id) WHERE user_id NOT IN (SELECT user_id FROM user_factors)),
folded AS (
    SELECT user_id, dim, sum((1 + 10000 * x) * x * q)
           / ((SELECT sum(square) + 0.01 * count(*) FROM catalogue) + 10000 * sum(x * square)) AS value
    FROM elements GROUP BY user_id, dim)
{_top_ten_movies_sql("SELECT user_id, list(value ORDER BY dim) AS vec FROM folded GROUP BY 1", "FROM catalogue", AFFINITY)}"""

SIMILAR_MOVIES = f"""
WITH catalogue AS ({_RATED_MOVIES} WHERE {NON_ZERO})
SELECT n.movie_id, rank, similar_id, name, distance
FROM (SELECT a.movie_id, b.movie_id AS similar_id, round(1 - {cosine_similarity_sql("a.vec", "b.vec")}, 9) AS distance,
             row_number() OVER (PARTITION BY a.movie_id ORDER BY distance, b.movie_id)::INT AS rank
      FROM catalogue a JOIN catalogue b ON a.movie_id <> b.movie_id QUALIFY rank <= 10) n
LEFT JOIN movies ON movies.movie_id = similar_id"""

USER_LIKED_TITLES = """
SELECT user_id, movie_id, rating, name, category FROM ratings LEFT JOIN movies USING (movie_id) WHERE rating >= 4"""

RECOMMENDATION_GENRE_MATCH = f"""
WITH genres AS (
    FROM (SELECT DISTINCT movie_id, unnest(string_split(category, '|')) AS genre FROM movies) WHERE genre <> ''),
favourites AS (
    SELECT user_id, genre AS top_genre, count(*) AS liked FROM ({LIKED_MATRIX}) JOIN genres USING (movie_id)
    GROUP BY user_id, genre QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
SELECT user_id, top_genre, coalesce(liked, 0) AS liked_in_genre, count(*) AS recommended,
       count(genre) AS recommended_in_genre
FROM ({TOP_MOVIES_PER_USER}) listed LEFT JOIN favourites USING (user_id)
LEFT JOIN genres ON genres.movie_id = listed.movie_id AND genre = top_genre
GROUP BY ALL"""
