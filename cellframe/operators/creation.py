"""Create tensors of any size from shapes and ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit

from cellframe.functions.draws import uniform
from cellframe.operators.skew import expand_range
from cellframe.tensor import (
    Tensor,
    extent_names,
    index_names,
    alias_as_bigint,
    size_sql,
    unravel_sql,
)


def full(shapes: DataFrame, keys: Sequence[str], value: Column) -> Tensor:
    """Create one array per row of ``shapes`` (keys and extents), filled with ``value``.

    ``value`` may reference the key and index columns.
    """
    ndim = len(shapes.columns) - len(keys)
    extents = extent_names(ndim)
    indices = alias_as_bigint(unravel_sql("_offset", extents), index_names(ndim))
    positions = expand_range(shapes, size_sql(extents), "_offset").select(
        *keys, *indices, *extents
    )
    return Tensor(positions.withColumn("v", value), shapes, tuple(keys), ndim)


def zeros(shapes: DataFrame, keys: Sequence[str]) -> Tensor:
    """Create arrays filled with 0.0."""
    return full(shapes, keys, lit(0.0))


def ones(shapes: DataFrame, keys: Sequence[str]) -> Tensor:
    """Create arrays filled with 1.0."""
    return full(shapes, keys, lit(1.0))


def random_uniform(
    shapes: DataFrame,
    keys: Sequence[str],
    seed: int,
    low: float = 0.0,
    high: float = 1.0,
) -> Tensor:
    """Create arrays of independent uniform samples from ``[low, high)``, deterministic per seed."""
    indices = index_names(len(shapes.columns) - len(keys))
    return full(shapes, keys, uniform(seed, [*keys, *indices], low, high))


def arange(
    df: DataFrame, keys: Sequence[str], start: Column, stop: Column, step: float
) -> Tensor:
    """Create the vector ``start, start + step, ...`` up to ``stop`` (exclusive) for each row."""
    if step == 0:
        raise ValueError("the step must not be zero")
    length = greatest(ceil((stop - start) / step), lit(0))
    ranges = df.select(*keys, start.alias("_start"), length.alias("n0"))
    value = (col("_start") + col("i0") * step).alias("v")
    rows = expand_range(ranges, "n0", "i0").select(*keys, "i0", value, "n0")
    return Tensor(rows, ranges.drop("_start"), tuple(keys), ndim=1)
