"""Deterministic random values computed from a seed and a row's key columns.

``rand(seed)`` depends on partitioning, so a task retry or a cluster resize can change its
result. Hashing the row key avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, shiftrightunsigned, xxhash64

from cellframe.functions.numeric import round_half_even

MANTISSA_BITS = 53


def uniform(
    seed: int, key_cols: Sequence[Column | str], low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform sample from ``[low, high)``, independent for each distinct key."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - MANTISSA_BITS)
    return bits * ((high - low) / 2.0**MANTISSA_BITS) + low


def add_uniform_noise(
    x: Column,
    seed: int,
    key_cols: Sequence[Column | str],
    low: float,
    high: float,
    decimals: int,
) -> Column:
    """Add uniform noise from ``[low, high)`` to ``x`` and round the result."""
    return round_half_even(x + uniform(seed, key_cols, low, high), decimals)


def assign_category(
    seed: int, key_cols: Sequence[Column | str], choices: Sequence
) -> Column:
    """Select one of ``choices`` with equal probability."""
    if not choices:
        raise ValueError("there is nothing to choose from")
    index = uniform(seed, key_cols, 0, len(choices)).cast("int")
    return get(lit(list(choices)), index)
