from __future__ import annotations

from tasteloom.models.factor_model import FactorModel
from tests.frames import to_sorted_tuples
from tests.sessions import LARGE_SCALE_CONFIG, get_plan_step_columns, settings


def test_small_catalog_predictions_avoid_shuffle_by_movie(spark):
    factors = spark.range(3).selectExpr("id", "array(double(id)) AS vec", "1D AS bias")
    pairs = spark.range(4).selectExpr("id AS user_id", "3 - id AS movie_id")
    with settings(spark, {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        predictions = FactorModel(factors, factors, mean=3.0).predict_any(pairs)
        assert to_sorted_tuples(predictions) == [
            (0, 3, 4.0),
            (1, 2, 7.0),
            (2, 1, 7.0),
            (3, 0, 4.0),
        ]
        assert "user_vec" in get_plan_step_columns(
            predictions
        ) and "movie_vec" not in get_plan_step_columns(predictions)
