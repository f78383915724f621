"""DuckDB reference queries for the scores and AUCs of the stored scorers and the baseline."""

from __future__ import annotations

from tasteloom.plans.embeddings_sql import (
    ARTIST_EMBEDDING_SCORES,
    SONG_EMBEDDING_SCORES,
)
from tasteloom.plans.features_sql import PLAY_FEATURE_TABLE
from tasteloom.plans.training_data_sql import MEMBER_FOLDS, RANKING_TRAINING_SET


def group_auc_sql(scores_sql: str, group_keys: str) -> str:
    """Build a query that computes AUC per group from the sum of the positive rows' midranks."""
    return f"""
SELECT {group_keys}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (sum(midrank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS midrank FROM ({scores_sql}))
GROUP BY {group_keys}"""


_BASELINE_SCORES = """
SELECT *, coalesce(
    (SELECT avg(target) FROM folded other WHERE other.fold <> play.fold AND other.source = play.source),
    (SELECT avg(target) FROM folded other WHERE other.fold <> play.fold), 0.5) AS score
FROM folded play"""

BASELINE_CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT msno, fold, coalesce(source_type, 'FILL_NAN') AS source, target
    FROM plays JOIN ({MEMBER_FOLDS}) USING (msno)),
splits AS (
    SELECT 'split: ' || fold AS split, coalesce(sum(positives + negatives), 0)::BIGINT AS test_rows,
           count(auc) AS members, avg(auc) AS auc_per_query
    FROM range(1, 6) folds(fold) LEFT JOIN ({group_auc_sql(_BASELINE_SCORES, "fold, msno")}) USING (fold) GROUP BY fold)
FROM splits UNION ALL SELECT 'avg', sum(test_rows)::BIGINT, sum(members)::BIGINT, avg(auc_per_query) FROM splits"""

STORED_RANKER_SCORES = f"""
WITH features AS MATERIALIZED ({PLAY_FEATURE_TABLE}),
cells AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM features)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE cell),
questions AS (
    SELECT tree_id, generate_subscripts(splits, 1) - 1 AS k, unnest(splits, recursive := true) FROM ranker_trees),
leaves AS (
    SELECT row_id, tree_id, sum(coalesce(cell = category, try_cast(cell AS DOUBLE) > border)::INT << k)::INT AS leaf
    FROM cells JOIN questions USING (feature) GROUP BY row_id, tree_id),
totals AS (SELECT row_id, sum(leaf_values[leaf + 1]) AS total FROM leaves JOIN ranker_trees USING (tree_id) GROUP BY 1)
SELECT row_id, msno, song_id, coalesce(total, 0) AS score,
       row_number() OVER (PARTITION BY msno ORDER BY round(score, 9) DESC, row_id) AS rank
FROM features LEFT JOIN totals USING (row_id)"""

MEMBER_AUC = group_auc_sql(
    f"SELECT msno, target, round(score, 9) AS score FROM plays JOIN ({ARTIST_EMBEDDING_SCORES}) USING (row_id)",
    "msno",
)

_COMPARED_SCORES = f"""
SELECT scorer, msno, age_group, target, round(score, 9) AS score
FROM ({PLAY_FEATURE_TABLE}) JOIN (
    SELECT 'ranker' AS scorer, row_id, score FROM ({STORED_RANKER_SCORES})
    UNION ALL SELECT 'song_embedding', row_id, emb_score FROM ({SONG_EMBEDDING_SCORES})
    UNION ALL SELECT 'artist_embedding', row_id, score FROM ({ARTIST_EMBEDDING_SCORES})) USING (row_id)"""

STORED_SCORER_COMPARISON = f"""
SELECT scorer, coalesce(age_group, 'all') AS age_group, count(auc) AS members,
       count(*) - count(auc) AS skipped_members, avg(auc) AS auc_per_query
FROM ({group_auc_sql(_COMPARED_SCORES, "scorer, msno, age_group")}) member GROUP BY scorer, ROLLUP (member.age_group)"""

RANKER_PAIR_GRADIENTS = f"""
WITH ranked AS MATERIALIZED (
    SELECT row_id, msno, target, score, sum(target) OVER (PARTITION BY msno) AS positives,
           (row_number() OVER (PARTITION BY msno ORDER BY round(score, 9) DESC, row_id))::INT AS rank
    FROM ({RANKING_TRAINING_SET}) JOIN (SELECT row_id, score FROM ({STORED_RANKER_SCORES})) USING (row_id)),
ideals AS (SELECT msno, sum(1 / log2(1 + rank)) FILTER (rank <= positives) AS ideal FROM ranked GROUP BY msno),
paired AS (
    SELECT own.row_id, own.msno, own.rank, 1 - 2 * own.target AS sign, sign * (other.score - own.score) AS gap,
           0.5 - 0.5 * tanh(gap / 2) AS pull, abs(1 / log2(1 + own.rank) - 1 / log2(1 + other.rank)) / ideal AS swap
    FROM ranked own JOIN ideals ON ideals.msno = own.msno
    LEFT JOIN ranked other ON other.msno = own.msno AND other.target = 1 - own.target)
SELECT row_id, msno, rank, count(gap) AS pairs,
       coalesce(sum(greatest(-gap, 0) + ln(1 + exp(-abs(gap)))), 0) AS loss, coalesce(sum(sign * pull), 0) AS gradient,
       coalesce(sum(pull * (1 - pull)), 0) AS curvature, coalesce(sum(sign * pull * swap), 0) AS position_gradient
FROM paired GROUP BY row_id, msno, rank"""
