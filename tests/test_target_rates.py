from __future__ import annotations
from tasteloom.plans.training_data import category_target_rates
from tasteloom.plans.training_data_sql import CATEGORY_TARGET_RATES
from tests.sessions import LARGE_SCALE_CONFIG, get_plan_step_columns, settings


def test_rate_columns_are_not_shuffled_for_non_skewed_members(spark, odd_dir):
    rates_df = category_target_rates(spark, odd_dir)
    with settings(spark, {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        shuffled_columns = get_plan_step_columns(rates_df.select("*"))
    assert "row_id" in shuffled_columns and not any(
        name.endswith("_rate") for name in shuffled_columns
    )
