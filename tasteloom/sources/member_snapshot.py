"""A snapshot of plays bucketed by member, so that per-member operations avoid a shuffle.

Rows are bucketed and sorted by ``part`` and member. A typical member's rows are all in part 0. Skewed members are
split by ``row_id`` into parts numbered from 1, which hash to different buckets, so a hot key cannot inflate one bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, pmod, struct

from tasteloom.operators.features import PLAY_COLUMNS, MusicSources
from tasteloom.operators.joins import lookup
from tasteloom.operators.metrics import auc_per_group
from tasteloom.operators.narrow_features import ROWS_PER_TASK, NarrowStarSchema
from tasteloom.operators.ordering import MAX_SMALL_GROUP_ROWS, with_row_number
from tasteloom.session import Store, get_total_cores, scratch
from tasteloom.sources.store import HIGH_COMPRESSION_CODEC, VersionedTable

BUCKET_KEY = ["part", "msno"]
ROWS_PER_BUCKET = ROWS_PER_TASK
# Matches Spark's default bucket limit.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class MemberSnapshot:
    """A versioned ``table`` whose versions are registered as bucketed tables in the session catalog."""

    table: VersionedTable

    def write(
        self, plays: DataFrame, rows_per_part: int = MAX_SMALL_GROUP_ROWS
    ) -> None:
        """Write ``plays`` as the next version, one file per bucket. Requires ``msno`` and a unique ``row_id``."""
        with scratch(plays.sparkSession) as store:
            plays = store(plays)
            plays_with_part = _split_skewed_members(plays, rows_per_part, store)
            buckets = _choose_bucket_count(plays)
            self._save(
                plays_with_part.repartition(buckets, *BUCKET_KEY),
                buckets,
                rows_per_part,
            )

    def write_features(
        self, sources: MusicSources, rows_per_part: int = MAX_SMALL_GROUP_ROWS
    ) -> None:
        """Like calling ``write`` on the feature table, but assign buckets before attaching the wide features."""
        plays = sources.plays.select(PLAY_COLUMNS)
        with scratch(plays.sparkSession) as store:
            star_schema = NarrowStarSchema.of(sources, store)
            buckets = _choose_bucket_count(plays)
            # Match the bucket id that Spark's writer computes, so that each task writes one file.
            bucket_id = pmod(F.hash(*BUCKET_KEY), lit(buckets))
            skewed_members = _find_skewed_members(plays, rows_per_part, store)
            plays_with_part = lookup(
                plays, skewed_members, "msno", "left_anti"
            ).withColumn("part", lit(0))
            if not skewed_members.isEmpty():
                # The member join keeps all of a member's plays or none, so only the song join affects row positions.
                matched_plays = store(
                    star_schema.songs.known(
                        lookup(plays, skewed_members, "msno", "left_semi")
                    )
                )
                plays_with_part = plays_with_part.unionByName(
                    _split_skewed_members(matched_plays, rows_per_part, store)
                )
            self._save(
                star_schema.dealt(
                    plays_with_part.withColumn("task", bucket_id), buckets
                ),
                buckets,
                rows_per_part,
            )

    def _save(self, bucketed_df: DataFrame, buckets: int, rows_per_part: int) -> None:
        def save_bucketed(df: DataFrame, path: str) -> None:
            writer = df.write.bucketBy(buckets, *BUCKET_KEY).sortBy(
                *BUCKET_KEY, "row_id"
            )
            writer.saveAsTable(
                _catalog_table_name(path),
                "parquet",
                path=path,
                compression=HIGH_COMPRESSION_CODEC,
            )

        self.table.write(
            bucketed_df,
            {"buckets": buckets, "rows_per_part": rows_per_part},
            save=save_bucketed,
        )

    def read(self) -> DataFrame:
        """Read the snapshot, including ``part``, first registering it in the session catalog if needed."""
        spark = self.table.folder.spark
        path = self.table.location()
        key_sql = ", ".join(BUCKET_KEY)
        bucket_spec = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}, row_id) INTO {self.table.notes()['buckets']} BUCKETS"
        schema_ddl = self.table.read().schema.toDDL()
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_table_name(path)} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(_catalog_table_name(path))

    def first_plays(self, limit: int) -> DataFrame:
        """Return each member's first ``limit`` rows by ``row_id``, with a 1-based ``position``."""
        rows_per_part = self.table.notes()["rows_per_part"]
        leading_parts = self.read().filter(
            col("part") <= math.ceil(limit / rows_per_part)
        )
        ranked = with_row_number(
            leading_parts, BUCKET_KEY, ["row_id"], largest_group=rows_per_part
        )
        ranked = ranked.withColumn(
            "position", expr(f"position + greatest(part - 1, 0) * {rows_per_part}L")
        )
        return ranked.filter(col("position") <= limit).drop("part")

    def auc(self, scores: Mapping[str, Column]) -> DataFrame:
        """Compute ``auc_per_group`` for each member and named ``scorer``.

        Only the aggregated counts of skewed members are shuffled. A score computed in a Python UDF hides the
        bucketing from Spark, so prefer storing such scores in the snapshot.
        """
        score_structs = [
            struct(lit(name).alias("scorer"), score.alias("score"))
            for name, score in scores.items()
        ]
        scored = self.read().select(*BUCKET_KEY, "target", inline(array(score_structs)))
        rows_per_part = self.table.notes()["rows_per_part"]
        unskewed_auc = auc_per_group(
            scored.filter("part = 0"),
            ["scorer", *BUCKET_KEY],
            largest_group=rows_per_part,
        )
        return unskewed_auc.drop("part").unionByName(
            auc_per_group(scored.filter("part > 0"), ["scorer", "msno"])
        )


def _choose_bucket_count(plays: DataFrame) -> int:
    return min(
        max(
            get_total_cores(plays.sparkSession),
            math.ceil(plays.count() / ROWS_PER_BUCKET),
        ),
        MAX_BUCKETS,
    )


def _find_skewed_members(
    plays: DataFrame, rows_per_part: int, store: Store
) -> DataFrame:
    return store(
        plays.groupBy("msno")
        .count()
        .filter(col("count") > rows_per_part)
        .select("msno")
    )


def _split_skewed_members(
    plays: DataFrame, rows_per_part: int, store: Store
) -> DataFrame:
    skewed_members = _find_skewed_members(plays, rows_per_part, store)
    ranked = with_row_number(
        store(lookup(plays, skewed_members, "msno", "left_semi")),
        ["msno"],
        ["row_id"],
        stored=True,
    )
    split_plays = ranked.withColumn(
        "part", expr(f"int((position - 1) DIV {rows_per_part} + 1)")
    ).drop("position")
    return (
        lookup(plays, skewed_members, "msno", "left_anti")
        .withColumn("part", lit(0))
        .unionByName(split_plays)
    )


def _catalog_table_name(path: str) -> str:
    return f"member_snapshot_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
