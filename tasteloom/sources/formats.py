"""Input file formats. Parsing is a stateless projection, so it works for both batch and streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    explode,
    expr,
    isnotnull,
    isnull,
    transform,
    try_validate_utf8,
    when,
)

from tasteloom.functions.parsing import (
    csv_fields,
    null_if_missing,
    parse_day,
    parse_integer,
)
from tasteloom.sources.store import Folder

LINE_COLUMNS = ["line_id", "delivery_id", "file_name", "line_no", "content"]

# Rejection reason for a line whose ``fields`` is null. Only CSV lines can fail to split.
SPLIT_ERROR_SQL = "CASE WHEN fields IS NULL THEN IF(is_valid_utf8(string(content)), 'broken_quoting', 'invalid_utf8') END"


def split_csv(content: Column) -> Column:
    """Split a UTF-8 CSV line into fields, returning null for invalid UTF-8 or malformed quoting."""
    return csv_fields(try_validate_utf8(content.cast("string")))


def split_colons(content: Column) -> Column:
    """Split an unquoted Latin-1 line on the ``::`` delimiter."""
    return F.split(decode(content, "ISO-8859-1"), "::")


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    # A generator (explode) is evaluated once per line. A plain column would be inlined into every downstream filter.
    return lines.withColumn("fields", explode(array(fields)))


@dataclass(frozen=True)
class Field:
    """A field in a file's schema. ``parse`` returns the typed value, or null for invalid input.

    An invalid value causes the line to be rejected, unless the field is ``lenient``.
    """

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False
    lenient: bool = False
    kept: bool = True

    def value(self, text: Column) -> Column:
        return (self.parse(text) if self.parse else text).alias(self.name)

    def faults(self, text: Column) -> list[Column]:
        errors = [when(isnull(text), f"missing_{self.name}")] if self.required else []
        if self.parse and not self.lenient:
            errors.append(
                when(isnotnull(text) & isnull(self.parse(text)), f"invalid_{self.name}")
            )
        return errors


@dataclass(frozen=True)
class FileFormat:
    """A file's name, schema, line splitter and ``missing`` value handling."""

    file_name: str
    fields: tuple[Field, ...]
    split: Callable[[Column], Column] = split_csv
    header: bool = True
    missing: Callable[[Column], Column] = null_if_missing

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kept]

    def named(self, file_name: str) -> FileFormat:
        """Return a copy of this format with a different file name."""
        return replace(self, file_name=file_name)

    def is_data(self) -> Column:
        return expr("line_no <> 1" if self.header else "true")

    def texts(self) -> Column:
        """Return a line's fields as strings, with nulls for missing values."""
        return transform(self.split(col("content")), self.missing)

    def reason(self) -> Column:
        """Return a line's rejection reason, or null if valid. Expects ``texts()`` in the ``fields`` column."""
        field_count_error = expr(
            f"IF(size(fields) <> {len(self.fields)}, 'wrong_field_count', NULL)"
        )
        field_errors = [
            error
            for i, field in enumerate(self.fields)
            for error in field.faults(_field_at(i))
        ]
        return coalesce(expr(SPLIT_ERROR_SQL), field_count_error, *field_errors)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse this format's data lines into typed columns. Invalid lines keep their bytes and get a ``reason``."""
        return self.parse_any(lines.filter(col("file_name") == self.file_name))

    def parse_any(self, lines: DataFrame) -> DataFrame:
        """Like ``parse``, but without filtering by file name."""
        data_lines = with_fields(lines.filter(self.is_data()), self.texts())
        value_columns = [
            field.value(_field_at(i))
            for i, field in enumerate(self.fields)
            if field.kept
        ]
        parsed = data_lines.select(
            *LINE_COLUMNS, *value_columns, self.reason().alias("reason")
        )
        return parsed.withColumn("content", expr("IF(reason IS NULL, NULL, content)"))

    def accepted(self, parsed: DataFrame, output: Folder | None = None) -> DataFrame:
        """Return the valid rows of ``parsed``. Rejected lines are quarantined under ``output``, if given."""
        if output:
            write_quarantine(parsed, output, self.file_name)
        return parsed.filter("reason IS NULL").select(
            "line_id", "delivery_id", *self.columns
        )

    def read(self, lines: DataFrame, output: Folder | None = None) -> DataFrame:
        return self.accepted(self.parse(lines), output)


def write_quarantine(parsed: DataFrame, output: Folder, file_name: str) -> None:
    """Write lines with a rejection ``reason`` to ``quarantine/FILE_NAME``, preserving their raw bytes."""
    rejected = parsed.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
    (output / "quarantine").table(file_name).write(rejected)


def validate_lines(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Validate several formats in one scan, adding ``is_data`` and a rejection ``reason`` for invalid data lines."""

    def dispatch_by_format(build_column: Callable[[FileFormat], Column]) -> Column:
        return coalesce(
            *[
                when(col("file_name") == fmt.file_name, build_column(fmt))
                for fmt in formats
            ]
        )

    matched_lines = lines.filter(
        col("file_name").isin([fmt.file_name for fmt in formats])
    )
    split_lines = with_fields(
        matched_lines, dispatch_by_format(FileFormat.texts)
    ).withColumn("is_data", dispatch_by_format(FileFormat.is_data))
    reason = when(col("is_data"), dispatch_by_format(FileFormat.reason))
    return split_lines.select(*LINE_COLUMNS, "is_data", reason.alias("reason"))


def _field_at(index: int) -> Column:
    return expr(f"get(fields, {index})")


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def _parse_int32(text: Column) -> Column:
    return parse_integer(text, "int")


def _parse_rating(text: Column) -> Column:
    rating = _parse_int32(text)
    return when(rating.between(1, 5), rating)


def _parse_label(text: Column) -> Column:
    return when(text == "0", 0).when(text == "1", 1)


RATINGS = FileFormat(
    "ratings.dat",
    (
        Field("user_id", parse_integer, required=True),
        Field("movie_id", parse_integer, required=True),
        Field("rating", _parse_rating, required=True),
        Field("rated_at", kept=False),
    ),
    split=split_colons,
    header=False,
    missing=_null_if_empty,
)

MOVIES = FileFormat(
    "movies.dat",
    (Field("movie_id", parse_integer, required=True), Field("name"), Field("category")),
    split=split_colons,
    header=False,
    missing=_null_if_empty,
)

MEMBERS = FileFormat(
    "members.csv",
    (
        Field("msno", required=True),
        Field("city"),
        Field("bd", _parse_int32),
        Field("gender"),
        Field("registered_via"),
        Field("registration_init_time", parse_day, lenient=True),
        Field("expiration_date", parse_day, lenient=True),
    ),
)

SONGS = FileFormat(
    "songs.csv",
    (
        Field("song_id", required=True),
        Field("song_length", _parse_int32),
        Field("genre_ids"),
        Field("artist_name"),
        Field("composer"),
        Field("lyricist"),
        Field("language"),
    ),
)

SONG_EXTRA = FileFormat(
    "song_extra_info.csv",
    (Field("song_id", required=True), Field("name"), Field("isrc")),
)

PLAYS = FileFormat(
    "train.csv",
    (
        Field("msno", required=True),
        Field("song_id", required=True),
        Field("source_system_tab"),
        Field("source_screen_name"),
        Field("source_type"),
        Field("target", _parse_label, required=True),
    ),
)

# Treat only empty strings as missing here, because NA is a valid country code.
COUNTRIES = FileFormat(
    "countries.csv",
    (
        Field("country", required=True),
        Field("alpha2", required=True),
        Field("alpha3"),
        Field("numeric_code"),
        Field("iso_3166_2"),
    ),
    missing=_null_if_empty,
)

ALL_FORMATS = (RATINGS, MOVIES, MEMBERS, SONGS, SONG_EXTRA, PLAYS, COUNTRIES)
