"""Jobs that read a snapshot of the feature table bucketed by member. They can all share one output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tasteloom.operators.features import FEATURES
from tasteloom.operators.quality import get_categorical_columns
from tasteloom.operators.splits import MAX_ROWS_PER_MEMBER
from tasteloom.plans.inputs import load_music_sources
from tasteloom.sources.member_snapshot import MemberSnapshot
from tasteloom.sources.store import resolve_output_folder


def load_or_build_feature_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> MemberSnapshot:
    """Return the bucketed feature table in ``output``, building it if it does not exist."""
    snapshot = MemberSnapshot(
        resolve_output_folder(spark, output).table("features_by_member")
    )
    if not snapshot.table.exists():
        snapshot.write_features(load_music_sources(spark, data_dir))
    return snapshot


def snapshot_training_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MAX_ROWS_PER_MEMBER,
) -> DataFrame:
    """Read each member's first ``limit`` feature rows and their positions from the bucketed snapshot without a shuffle."""
    return load_or_build_feature_snapshot(spark, data_dir, output).first_plays(limit)


def snapshot_feature_auc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the per-member AUC of each numeric feature on its own. Only members with very many rows are shuffled."""
    snapshot = load_or_build_feature_snapshot(spark, data_dir, output)
    categorical_cols = get_categorical_columns(snapshot.read())
    numeric_features = {
        name: col(name).cast("double")
        for name in FEATURES
        if name not in categorical_cols
    }
    return snapshot.auc(numeric_features).withColumnRenamed("scorer", "feature")
