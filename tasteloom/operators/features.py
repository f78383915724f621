"""Build the feature table from the listening log and its dimension tables: one null-free row per play."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, year

from tasteloom.functions.features import (
    MISSING_TEXT,
    UNKNOWN_COUNTRY,
    UNKNOWN_YEAR,
    age_group,
    credit_count,
    recording_country_code,
    recording_year,
)
from tasteloom.functions.parsing import parse_day
from tasteloom.operators.joins import lookup
from tasteloom.operators.quality import fill_missing
from tasteloom.operators.short_keys import HashedKeys
from tasteloom.operators.splits import MAX_ROWS_PER_MEMBER, cap_rows_per_member
from tasteloom.session import materialize

MEMBER_DATE_COLUMNS = ["registration_init_time", "expiration_date"]
CREDIT_COLUMNS = ["genre_ids", "artist_name", "composer", "lyricist"]
CREDIT_COUNT_COLUMNS = [f"{name}_count" for name in CREDIT_COLUMNS]

SOURCE_FEATURES = ["source_system_tab", "source_screen_name", "source_type"]
MEMBER_FEATURES = [
    "city",
    "gender",
    "registered_via",
    "age_group",
    "registration_init_year",
    "expiration_date_year",
]
SONG_FEATURES = [
    "song_length",
    *CREDIT_COLUMNS,
    "language",
    *CREDIT_COUNT_COLUMNS,
    "isrc_country",
    "isrc_year",
]

PLAY_COLUMNS = ["row_id", "msno", "song_id", *SOURCE_FEATURES, "target"]
FEATURE_TABLE_COLUMNS = [*PLAY_COLUMNS, *MEMBER_FEATURES, *SONG_FEATURES]
FEATURES = [name for name in FEATURE_TABLE_COLUMNS if name not in ("row_id", "target")]

# The first null column in this order determines a play's rejection reason. The first two are never
# null in their dimension tables, so a null there means that the join found no match.
_REJECTION_REASONS = {
    "language": "unknown_song",
    "age_group": "unknown_member",
    "song_length": "missing_song_length",
    "city": "missing_city",
    "registered_via": "missing_registered_via",
    "registration_init_year": "unusable_registration_date",
    "expiration_date_year": "unusable_expiration_date",
}


@dataclass(frozen=True)
class MusicSources:
    """The listening log and its dimension tables. The date columns of ``members`` are already parsed."""

    plays: DataFrame
    members: DataFrame
    songs: DataFrame
    song_extra: DataFrame
    countries: DataFrame

    def shortened(self) -> tuple[MusicSources, HashedKeys, HashedKeys]:
        """Return the sources with numeric surrogate keys for ``msno`` and ``song_id``, plus both key mappings."""
        member_keys = HashedKeys.of("msno", self.plays, self.members)
        song_keys = HashedKeys.of("song_id", self.plays, self.songs, self.song_extra)
        plays, members = map(member_keys.shorten, (self.plays, self.members))
        plays, songs, song_extra = map(
            song_keys.shorten, (plays, self.songs, self.song_extra)
        )
        return (
            MusicSources(plays, members, songs, song_extra, self.countries),
            member_keys,
            song_keys,
        )

    def song_dimension(self) -> DataFrame:
        return build_song_features(self.songs, self.song_extra, self.countries)

    def joined(self) -> DataFrame:
        """Return every play with its features and its rejection ``reason``, if any."""
        return join_play_features(
            self.plays, build_member_features(self.members), self.song_dimension()
        )

    def described(self, df: DataFrame) -> DataFrame:
        """Add member and song features to any DataFrame with ``msno`` and ``song_id`` columns."""
        return lookup(
            lookup(df, build_member_features(self.members), "msno"),
            self.song_dimension(),
            "song_id",
        )

    def feature_table(self) -> DataFrame:
        return filter_complete_rows(self.joined())

    def capped_table(self, limit: int = MAX_ROWS_PER_MEMBER) -> DataFrame:
        """Return each member's first ``limit`` rows of the feature table.

        Only plays of members over the limit are sorted, and before the wide feature columns are joined. A member with
        incomplete features yields no rows at all, so only the song determines whether a play counts toward the limit.
        """
        heavy_members = materialize(
            self.plays.groupBy("msno")
            .count()
            .filter(col("count") > limit)
            .select("msno")
        )
        songs_with_length = self.songs.filter("song_length IS NOT NULL").select(
            "song_id"
        )
        plays_to_cap = lookup(
            lookup(self.plays, heavy_members, "msno", "left_semi"),
            songs_with_length,
            "song_id",
            "left_semi",
        )
        plays = lookup(self.plays, heavy_members, "msno", "left_anti").unionByName(
            materialize(cap_rows_per_member(plays_to_cap, limit))
        )
        return replace(self, plays=plays).feature_table()


def parse_member_dates(members: DataFrame) -> DataFrame:
    """Parse the two ``yyyyMMdd`` string columns as dates. Invalid dates become null."""
    return members.withColumns(
        {name: parse_day(col(name)) for name in MEMBER_DATE_COLUMNS}
    )


def build_member_features(members: DataFrame) -> DataFrame:
    """Build one feature row per member, with null-filled gender, age group, and registration and expiration years."""
    return fill_missing(members, ["gender"]).select(
        "msno",
        "city",
        "gender",
        "registered_via",
        age_group(col("bd")).alias("age_group"),
        year("registration_init_time").alias("registration_init_year"),
        year("expiration_date").alias("expiration_date_year"),
    )


def build_isrc_features(song_extra: DataFrame, countries: DataFrame) -> DataFrame:
    """Extract the country and year from each song's ISRC, deduplicated by ``song_id``."""
    isrc = col("isrc")
    with_country_code = song_extra.withColumn("alpha2", recording_country_code(isrc))
    isrc_features = lookup(
        with_country_code, countries.select("alpha2", "country"), "alpha2"
    ).select(
        "song_id",
        coalesce("country", lit(UNKNOWN_COUNTRY)).alias("isrc_country"),
        recording_year(isrc).alias("isrc_year"),
    )
    return isrc_features.dropDuplicates(["song_id"])


def build_song_features(
    songs: DataFrame, song_extra: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build one feature row per song. Only ``song_length`` can still be null."""
    with_credit_counts = fill_missing(songs, [*CREDIT_COLUMNS, "language"]).withColumns(
        {f"{name}_count": credit_count(col(name)) for name in CREDIT_COLUMNS}
    )
    # Use a sort-merge join: both sides are as large as the catalogue, and the ISRC side is already sorted by song_id.
    with_isrc = with_credit_counts.join(
        build_isrc_features(song_extra, countries).hint("merge"), "song_id", "left"
    )
    return with_isrc.fillna(
        {"isrc_country": MISSING_TEXT, "isrc_year": UNKNOWN_YEAR}
    ).select("song_id", *SONG_FEATURES)


def join_play_features(
    plays: DataFrame, member_features: DataFrame, song_features: DataFrame
) -> DataFrame:
    """Join features onto batch or streaming plays and add the rejection ``reason``, if any.

    The wide song columns are joined last to keep them out of the log's shuffles.
    """
    with_members = lookup(fill_missing(plays, SOURCE_FEATURES), member_features, "msno")
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{reason}'"
        for column, reason in _REJECTION_REASONS.items()
    )
    with_songs = lookup(with_members, song_features, "song_id")
    return with_songs.selectExpr(
        *FEATURE_TABLE_COLUMNS, f"CASE {when_clauses} END AS reason"
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that all required features present in ``df`` (plays, members or songs) are non-null."""
    return expr(
        " AND ".join(
            f"{column} IS NOT NULL"
            for column in _REJECTION_REASONS
            if column in df.columns
        )
    )


def filter_complete_rows(joined_df: DataFrame) -> DataFrame:
    """Return the plays that have all required features."""
    # Filtering on the columns rather than on the reason lets Spark push the predicates down to the dimension tables.
    return joined_df.filter(is_complete(joined_df)).drop("reason")


def filter_rejected_rows(joined_df: DataFrame) -> DataFrame:
    """Return the plays that lack a required feature, with the rejection reason."""
    return joined_df.filter("reason IS NOT NULL").select(*PLAY_COLUMNS, "reason")


def with_artists(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add each play's ``artist_name`` with missing values filled. It is null only if the song is not in ``songs``."""
    return lookup(
        plays,
        fill_missing(songs.select("song_id", "artist_name"), ["artist_name"]),
        "song_id",
    )


def find_orphan_plays(
    plays: DataFrame, songs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the plays whose song is unknown or has no length, or whose member is unknown."""
    song_flags = songs.select("song_id", col("song_length").isNull().alias("no_length"))
    member_flags = members.select("msno", lit(True).alias("is_member"))
    flagged = lookup(
        lookup(plays, song_flags, "song_id"), member_flags, "msno"
    ).selectExpr(
        "row_id",
        "msno",
        "song_id",
        "no_length IS NULL AS unknown_song",
        "no_length IS TRUE AS missing_length",
        "is_member IS NULL AS unknown_member",
    )
    return flagged.filter("unknown_song OR missing_length OR unknown_member")
