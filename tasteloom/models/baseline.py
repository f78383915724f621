"""Baseline for learned rankers: score each play with the mean target of its category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tasteloom.operators.encoding import NEUTRAL_RATE
from tasteloom.operators.joins import lookup
from tasteloom.session import materialize


@dataclass(frozen=True)
class CategoryMeanModel:
    """Scores a row with the mean target of the rows that have the same value in ``column``."""

    column: str = "source_type"

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add an out-of-fold ``score`` column, computed from the rows outside each row's ``fold``.

        A category that appears only in the row's own fold falls back to the overall mean of the other folds.
        Each fold's counts are subtracted from the totals, so a single aggregation covers all folds.
        """
        stats = materialize(
            df.groupBy(self.column, "fold").agg(
                count("*").alias("n"), F.sum("target").alias("hits")
            )
        )
        fold_totals = stats.groupBy("fold").agg(F.sum("n"), F.sum("hits")).collect()
        total_rows = sum(n for _, n, _ in fold_totals)
        total_hits = sum(hits for _, _, hits in fold_totals)
        fallback_means = {
            fold: (total_hits - hits) / (total_rows - n)
            for fold, n, hits in fold_totals
            if n < total_rows
        }
        fallbacks = [
            when(col("fold") == fold, mean) for fold, mean in fallback_means.items()
        ]
        window = f"OVER (PARTITION BY `{self.column}`)"
        oof_mean = expr(f"try_divide(sum(hits) {window} - hits, sum(n) {window} - n)")
        scores = stats.select(
            self.column,
            "fold",
            coalesce(oof_mean, *fallbacks, lit(NEUTRAL_RATE)).alias("score"),
        )
        return lookup(df, scores, [self.column, "fold"])
