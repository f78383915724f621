"""Expressions that turn raw member and song columns into model features."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    substring,
    when,
)

# Sentinels for missing values in the feature table.
MISSING_TEXT = "FILL_NAN"
MISSING_LANGUAGE = "-1.0"
UNKNOWN_COUNTRY = "-1"
UNKNOWN_YEAR = -1

# Inclusive (min, max) age range of each age group.
AGE_GROUPS = {
    "child": (5, 12),
    "teen": (13, 18),
    "young": (19, 30),
    "normal": (31, 45),
    "middle": (46, 60),
    "elder": (61, 80),
    "top": (81, 100),
}

# Delimiters between names in a credit, or between codes in a genre list.
CREDIT_SEPARATORS = ("|", "/", "\\", ";", "&", "and")

# Two-digit recording years up to and including this one map to the 2000s, later ones to the 1900s.
CENTURY_PIVOT = 17


def age_group(age: Column) -> Column:
    """Bucket an age into its age group. Null and out-of-range ages map to ``MISSING_TEXT``."""
    cases = [when(age.between(*bounds), name) for name, bounds in AGE_GROUPS.items()]
    return coalesce(*cases, lit(MISSING_TEXT))


def credit_count(
    credit: Column, separators: Sequence[str] = CREDIT_SEPARATORS
) -> Column:
    """Count the names in a null-filled credit column. Separators also match inside words: 'Sandu' gives 2."""
    pattern = "|".join(map(re.escape, separators))
    return when(credit == MISSING_TEXT, 0).otherwise(
        regexp_count(credit, lit(pattern)) + 1
    )


def recording_country_code(isrc: Column) -> Column:
    return substring(isrc, 1, 2)


def recording_year(isrc: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Extract the year from characters 6 and 7 of an ISRC, or return -1 if they are not two digits."""
    short_year = regexp_extract(substring(isrc, 6, 2), "[0-9]{2}", 0).try_cast("int")
    return coalesce(
        short_year + when(short_year > pivot, 1900).otherwise(2000), lit(UNKNOWN_YEAR)
    )
