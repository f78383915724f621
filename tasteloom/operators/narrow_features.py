"""Build the feature table with minimal shuffle volume, for jobs that write the full table.

Plays are shuffled with hashed member and song keys. The original keys and the features are joined back from the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tasteloom.operators.features import (
    FEATURE_TABLE_COLUMNS,
    PLAY_COLUMNS,
    SOURCE_FEATURES,
    MusicSources,
    build_member_features,
    is_complete,
    join_play_features,
    filter_rejected_rows,
)
from tasteloom.operators.joins import lookup
from tasteloom.operators.quality import fill_missing
from tasteloom.operators.short_keys import HashedKeys
from tasteloom.session import Store, run_in_parallel

# A feature row takes about 500 bytes in memory, and a task should sort its rows without spilling.
ROWS_PER_TASK = 500_000
# A hashed key takes about 40 bytes in a hash table, so this caps the broadcast at about 40 MB.
MAX_BROADCAST_INVALID_KEYS = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A member or song dimension with materialized ``features``. ``short`` is the name of its hashed key column."""

    features: DataFrame
    keys: HashedKeys
    short: str

    def with_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.short, self.keys.number())

    def widen(self, df: DataFrame) -> DataFrame:
        """Join in the original key and its features, dropping rows without a complete dimension record."""
        return lookup(df, self.with_key(self._complete()), self.short, "inner")

    def copies(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Return the dimension records that ``df`` references, replicated to each ``task`` partition that needs them."""
        referenced = self.widen(df.select(self.short, "task").distinct())
        return self.with_key(
            referenced.drop(self.short).repartitionById(num_partitions, "task")
        )

    def known(self, plays: DataFrame) -> DataFrame:
        """Filter to the plays that have a complete dimension record, i.e. those ``widen`` would keep."""
        return lookup(
            plays,
            self._complete().select(self.keys.column),
            self.keys.column,
            "left_semi",
        )

    def faults(self, store: Store) -> DataFrame:
        """Return the hashed keys that are missing from the dimension or have incomplete features."""
        joined = self.with_key(self.keys.texts).join(
            self.with_key(self.features), self.short, "left"
        )
        invalid_keys = store(
            joined.filter(~is_complete(joined)).select(self.short).distinct()
        )
        return (
            broadcast(invalid_keys)
            if invalid_keys.count() <= MAX_BROADCAST_INVALID_KEYS
            else invalid_keys
        )

    def _complete(self) -> DataFrame:
        return self.features.filter(is_complete(self.features))


@dataclass(frozen=True)
class NarrowStarSchema:
    """The ``plays`` fact table and its member and song dimensions. ``plays`` is scanned multiple times."""

    plays: DataFrame
    members: Dimension
    songs: Dimension

    @classmethod
    def of(cls, sources: MusicSources, store: Store) -> NarrowStarSchema:
        def build_dimension(spec: tuple[DataFrame, str]) -> Dimension:
            features, key = store(spec[0]), spec[1]
            return Dimension(
                features,
                HashedKeys.of(key, sources.plays, features, store=store),
                f"_short_{key}",
            )

        specs = [
            (build_member_features(sources.members), "msno"),
            (sources.song_dimension(), "song_id"),
        ]
        return cls(
            sources.plays,
            *run_in_parallel(sources.plays.sparkSession, build_dimension, specs),
        )

    def feature_table(self) -> DataFrame:
        """Return the same rows as ``MusicSources.feature_table``."""
        return self.songs.widen(self.members.widen(self._narrow(self.plays))).select(
            FEATURE_TABLE_COLUMNS
        )

    def dealt(self, plays: DataFrame, num_partitions: int) -> DataFrame:
        """Return the feature rows for a subset of ``plays``, using the ``task`` column as the partition ID.

        Extra columns are preserved. Each play is shuffled only once and joined to both dimensions within its partition.
        """
        narrow_plays = self._narrow(plays)
        df = narrow_plays.repartitionById(num_partitions, "task")
        for dimension in (self.members, self.songs):
            df = df.join(
                dimension.copies(narrow_plays, num_partitions).hint("shuffle_hash"),
                [dimension.short, "task"],
            )
        return df.select(
            *FEATURE_TABLE_COLUMNS, *plays.drop("task", *PLAY_COLUMNS).columns
        )

    def left_out(self, store: Store) -> DataFrame:
        """Return the plays rejected for missing features, with the reason. Only those with invalid or null keys are joined."""
        flagged = self.plays
        has_invalid_key = lit(False)
        for dimension in (self.members, self.songs):
            invalid_keys = dimension.faults(store).withColumn(
                flag_column := f"{dimension.short}_faulty", lit(True)
            )
            flagged = lookup(dimension.with_key(flagged), invalid_keys, dimension.short)
            has_invalid_key |= (
                col(flag_column).isNotNull() | col(dimension.short).isNull()
            )
        candidates = flagged.filter(has_invalid_key).select(PLAY_COLUMNS)
        return filter_rejected_rows(
            join_play_features(candidates, self.members.features, self.songs.features)
        )

    def _narrow(self, plays: DataFrame) -> DataFrame:
        return self.songs.with_key(
            self.members.with_key(fill_missing(plays, SOURCE_FEATURES))
        ).drop("msno", "song_id")
