"""DuckDB reference queries for the bucketed snapshot jobs."""

from __future__ import annotations

from tasteloom.plans.features_sql import PLAY_FEATURE_TABLE
from tasteloom.plans.ranking_sql import group_auc_sql

SNAPSHOT_TRAINING_ROWS = f"""
SELECT *, row_number() OVER (PARTITION BY msno ORDER BY row_id) AS position FROM ({PLAY_FEATURE_TABLE})
QUALIFY position <= 1023"""

_NUMERIC_FEATURE_VALUES = f"""
UNPIVOT (SELECT msno, target, COLUMNS('^song_length$|_year$|_count$')::DOUBLE FROM ({PLAY_FEATURE_TABLE}))
ON COLUMNS(* EXCLUDE (msno, target)) INTO NAME feature VALUE score"""

SNAPSHOT_FEATURE_AUC = group_auc_sql(_NUMERIC_FEATURE_VALUES, "feature, msno")
