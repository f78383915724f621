"""Numeric surrogate keys for long string keys, which would otherwise dominate the size of every shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tasteloom.functions.draws import random_bits
from tasteloom.operators.joins import lookup
from tasteloom.session import Store, materialize


@dataclass(frozen=True)
class HashedKeys:
    """A hash of ``column`` verified to be collision-free over ``texts``, so encoding is lossless and needs no join."""

    column: str
    texts: DataFrame
    seed: int

    @classmethod
    def of(
        cls, column: str, *tables: DataFrame, store: Store = materialize
    ) -> HashedKeys:
        """Build keys that are valid only for the values in ``tables``, retrying with the next seed on a hash collision."""
        distinct_keys_df = store(
            reduce(
                DataFrame.union, [table.select(column) for table in tables]
            ).distinct()
        )
        candidates = (cls(column, distinct_keys_df, seed) for seed in count())
        return next(
            keys
            for keys in candidates
            if distinct_keys_df.groupBy(keys.number())
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace the string key with its hash, preserving nulls."""
        return df.withColumn(self.column, self.number())

    def restore(self, df: DataFrame, key_column: str | None = None) -> DataFrame:
        """Restore the original string keys. Pass ``key_column`` if the column has been renamed."""
        key_column = key_column or self.column
        mapping_df = self.texts.select(
            self.number().alias(key_column), col(self.column).alias("_text")
        )
        return (
            lookup(df, mapping_df, key_column)
            .withColumn(key_column, col("_text"))
            .drop("_text")
        )

    def number(self) -> Column:
        """Return the hash of the string key in ``column``."""
        return when(col(self.column).isNotNull(), random_bits(self.seed, self.column))
