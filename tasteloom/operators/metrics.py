"""Exact ROC AUC per group, computed without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnull,
    raise_error,
    when,
)

from tasteloom.operators.ordering import with_running_total

# Scores are compared at this precision wherever floating-point summation order must not break ties.
SCORE_DECIMALS = 9


def auc_per_group(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_column: str = "score",
    label_column: str = "target",
    largest_group: int | None = None,
) -> DataFrame:
    """Return ``(keys, positives, negatives, auc)``. Ties count as 0.5; single-class groups have a null AUC.

    Rows are counted per score, and a running total of negatives gives the number each positive outranks.
    A null or NaN score fails the job. ``largest_group`` is an optional guaranteed upper bound on rows per group.
    """
    validated_score = when(
        isnan(score_column) | isnull(score_column),
        raise_error(f"{score_column} is null or NaN"),
    ).otherwise(col(score_column))
    label_counts = scored_df.groupBy(*keys, validated_score.alias("_score")).agg(
        count_if(col(label_column) == 1).alias("positives"),
        count_if(col(label_column) == 0).alias("negatives"),
    )
    ranked = with_running_total(
        label_counts,
        keys,
        ["_score"],
        col("negatives"),
        "not_above",
        largest_group=largest_group,
    )
    concordant_pairs = col("positives") * (col("not_above") - col("negatives") / 2)
    totals = ranked.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(concordant_pairs).alias("wins"),
    )
    return totals.withColumn(
        "auc", expr("try_divide(wins, double(positives) * negatives)")
    ).drop("wins")


def summarize_fold_auc(
    scored_df: DataFrame,
    folds: int,
    group_column: str = "msno",
    largest_group: int | None = None,
) -> DataFrame:
    """Return the mean group AUC for each fold, followed by an 'avg' row with the mean across folds.

    ``scored_df`` must have ``fold``, ``score`` and ``target``. ``members`` counts the groups with both labels.
    """
    group_auc = auc_per_group(
        scored_df, ["fold", group_column], largest_group=largest_group
    )
    all_folds = scored_df.sparkSession.range(1, folds + 1, numPartitions=1).selectExpr(
        "int(id) AS fold", "0L AS size"
    )
    per_fold = (
        group_auc.selectExpr("fold", "positives + negatives AS size", "auc")
        .unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold")
        .agg(
            F.sum("size").alias("size"),
            count("auc").alias("members"),
            avg("auc").alias("auc"),
        )
    )
    report = per_fold.rollup("fold").agg(
        F.sum("size").alias("test_rows"),
        F.sum("members").alias("members"),
        avg("auc").alias("auc_per_query"),
    )
    sorted_report = report.orderBy(asc_nulls_last("fold"))
    return sorted_report.selectExpr(
        "coalesce('split: ' || fold, 'avg') AS split",
        "test_rows",
        "members",
        "auc_per_query",
    )
