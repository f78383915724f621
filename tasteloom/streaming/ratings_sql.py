"""DuckDB reference queries for the expected final output of the rating streams."""

from __future__ import annotations

from tasteloom.plans.factor_checks_sql import PREDICTED_RATINGS

STREAM_LIKED_MATRIX = """
SELECT user_id, movie_id, count(*) AS weight, max(rated_at) AS last_liked_at
FROM ratings WHERE rating >= 4 GROUP BY user_id, movie_id"""

STREAM_DAILY_MODEL_ERROR = f"""
SELECT floor(rated_at / 86400)::BIGINT AS day, count(*) AS likes, count(affinity) AS scored,
       avg((1 - affinity) ** 2) AS mse
FROM ratings JOIN ({PREDICTED_RATINGS}) USING (user_id, movie_id)
WHERE rating >= 4 AND rated_at IS NOT NULL GROUP BY day"""
