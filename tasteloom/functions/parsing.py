"""Strict string parsers. Each returns null for malformed input, and none trims whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Strings that represent a missing value in the CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# One RFC 4180 field. The quantifiers are possessive, so a long field needs no backtracking stack.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Spark's CSV reader silently repairs an unclosed quote, which would let truncated lines pass as valid.
    """
    well_formed = _null_unless_matches(
        concat(lit(","), line), rf"(?:,(?:{_CSV_FIELD}))++"
    )
    fields = regexp_extract_all(well_formed, lit(f",({_CSV_FIELD})"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign, within the range of ``sql_type``."""
    return _null_unless_matches(text, "-?[0-9]+").try_cast(sql_type)


def parse_double(text: Column) -> Column:
    """Parse a finite double, written as an integer with an optional fraction and exponent."""
    number = _null_unless_matches(
        text, r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
    ).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_day(text: Column) -> Column:
    """Parse a valid eight-digit ``yyyyMMdd`` date in year 1 or later, independent of the time zone."""
    digits = _null_unless_matches(text, "(?!0000)[0-9]{8}")
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
