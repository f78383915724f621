"""DuckDB reference queries for the stored factor model's predictions and errors."""

from __future__ import annotations

AFFINITY = "list_dot_product(u.vec::DOUBLE[], m.vec::DOUBLE[])"
PREDICTION = f"{AFFINITY} + coalesce(u.bias, 0) + coalesce(m.bias, 0) + (SELECT avg(rating) FROM ratings)"

PREDICTED_RATINGS = f"""
SELECT user_id, movie_id, {PREDICTION} AS prediction, {AFFINITY} AS affinity
FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)"""

STORED_MODEL_ERRORS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, count(affinity) AS scored, count(*) - count(affinity) AS skipped,
               avg(({error_expr}) ** 2) AS mse FROM {source} JOIN ({PREDICTED_RATINGS}) USING (user_id, movie_id)"""
    for metric, source, error_expr in (
        ("explicit", "ratings", "prediction - rating"),
        (
            "implicit",
            "(SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4)",
            "1 - affinity",
        ),
    )
)
