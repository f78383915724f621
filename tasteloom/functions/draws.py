"""Deterministic random values derived only from a seed and a row's keys.

``rand(seed)`` depends on partitioning and row order, so a task retried after an executor loss could
produce different values. Hashing the keys avoids this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42


def random_bits(seed: int, *keys: Column | str) -> Column:
    return xxhash64(lit(seed), *keys)


def random_int(bound: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return pmod(random_bits(seed, *keys), lit(bound))


def random_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(seed, *keys), 11) / float(2**53)


def random_vector(
    size: int, low: float, high: float, seed: int, *keys: Column | str
) -> Column:
    """Return an array of ``size`` independent values, uniform in ``[low, high)``."""
    indices = sequence(lit(1), lit(size))
    return transform(
        indices, lambda index: low + (high - low) * random_uniform(seed, *keys, index)
    )
