"""Pearson correlation of matrix columns, using pairwise-complete observations.

Tiles are reduced to central moments, which merge without cancellation (Chan, Golub and LeVeque,
1983). Each mean is stored as an anchor (one of the observed values) plus a small offset, so a
constant column has a standard deviation of exactly 0 and a large mean loses no precision. Standard
deviations are stored instead of variances, and computed from scaled values, to avoid overflow and
underflow.
"""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellframe.operators.kernels import (
    Tile,
    map_blocks,
    map_stacks,
    safe_divide,
    power_of_two_scale,
)
from cellframe.operators.linalg.products import TILE_PAIR_COLUMNS, pair_column_blocks
from cellframe.operators.linalg.tiles import BLOCK_SCHEMA, TILE_SIDE, Tiling
from cellframe.tensor import Tensor

# Each tile pair produces eight moment matrices, so use smaller tiles than the default.
MOMENT_TILE_SIDE = TILE_SIDE // 2
# A variance below this fraction of the mean square has lost too much precision to cancellation.
CANCELLATION_LIMIT = 1e-3
# A mean square below this risks underflow, given values scaled to a maximum of about 1.
UNDERFLOW_LIMIT = 1e-200
# Values are first multiplied by this factor so that their differences cannot overflow.
HEADROOM = 0.25
PAIRS_PER_CHUNK = 1024

CORRELATION_SCHEMA = "j bigint, k bigint, observations bigint, r double, varies boolean"


class Moments(NamedTuple):
    """One array per statistic, with an entry for every pair of columns ``x`` and ``y``.

    The ``*_spread`` fields are standard deviations, and ``r`` is 0 where either of them is 0.
    """

    n: np.ndarray
    x_anchor: np.ndarray
    x_offset: np.ndarray
    x_spread: np.ndarray
    y_anchor: np.ndarray
    y_offset: np.ndarray
    y_spread: np.ndarray
    r: np.ndarray


def correlate_columns(matrices: Tensor, tile_size: int = MOMENT_TILE_SIDE) -> DataFrame:
    """Return ``observations`` and ``r`` for column pairs ``j < k`` that share at least two rows.

    Values must be finite. Rows are observations, so matrices with more columns than rows are
    skipped. ``r`` is NULL where either column is constant.
    """
    keys = matrices.keys
    tiling = Tiling.of(
        replace(matrices, shapes=matrices.shapes.where("n1 BETWEEN 2 AND n0")),
        tile_size,
    )
    whole_pairs, split_pairs = pair_column_blocks(tiling)
    result = map_stacks(
        whole_pairs, _correlate_tiles, TILE_PAIR_COLUMNS, CORRELATION_SCHEMA, keys
    )
    if tiling.any_split:
        group_cols = [*keys, "j", "k"]
        partial_moments = map_stacks(
            split_pairs,
            _compute_moment_blocks,
            ["left", "right"],
            BLOCK_SCHEMA,
            [*group_cols, "i0"],
        )
        merged = tiling.fold(partial_moments, group_cols, "i0", _merge_moment_blocks)
        result = result.unionByName(
            map_blocks(
                merged,
                _block_to_correlations,
                ["block", "j", "k"],
                CORRELATION_SCHEMA,
                keys,
                explode=True,
            )
        )
    return result.withColumn("r", expr("if(varies, r, NULL)")).drop("varies")


def _compute_moments(left: Tile, right: Tile) -> Moments:
    """The moments for each pair of a stack of tiles, by a few matrix products."""
    (x_anchor, x_scale, x), (y_anchor, y_scale, y) = (
        _shift_and_scale(tile.values.mT, tile.present.mT) for tile in (left, right)
    )
    x_mask = left.present.mT.astype(float)
    y_mask = right.present.astype(float)
    y = y.mT
    n = x_mask @ y_mask
    sums = np.array([x @ y_mask, x_mask @ y, x**2 @ y_mask, x_mask @ y**2, x @ y])
    dx, dy, xx, yy, xy = safe_divide(sums, n)
    sx, sy = np.sqrt(np.maximum([xx - dx * dx, yy - dy * dy], 0))
    x_stats = (x_anchor, dx * x_scale, sx * x_scale)
    y_stats = (y_anchor.mT, dy * y_scale.mT, sy * y_scale.mT)
    stats = np.stack(
        np.broadcast_arrays(n, *x_stats, *y_stats, safe_divide(xy - dx * dy, sx * sy))
    )

    # A column's anchor or maximum may be far from its values in the rows shared with another column.
    # Recompute the pairs that lost precision with the two-pass algorithm.
    imprecise = x.any(axis=2, keepdims=True) & (
        sx**2 < CANCELLATION_LIMIT * xx + UNDERFLOW_LIMIT
    )
    imprecise |= y.any(axis=1, keepdims=True) & (
        sy**2 < CANCELLATION_LIMIT * yy + UNDERFLOW_LIMIT
    )
    recompute_idx = np.argwhere(imprecise & (n > 0))
    for start in range(0, len(recompute_idx), PAIRS_PER_CHUNK):
        stack_idx, j, k = recompute_idx[start : start + PAIRS_PER_CHUNK].T
        shared_mask = left.present[stack_idx, :, j] & right.present[stack_idx, :, k]
        columns = left.values[stack_idx, :, j], right.values[stack_idx, :, k]
        stats[:, stack_idx, j, k] = _two_pass_moments(*columns, shared_mask)
    return Moments(*stats)


def _two_pass_moments(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the moments of corresponding rows of ``x`` and ``y`` where ``mask`` is true."""
    n = mask.sum(axis=1, keepdims=True)

    def masked_mean(values: np.ndarray) -> np.ndarray:
        return values.sum(axis=1, keepdims=True, where=mask) / n

    def standardize(values: np.ndarray) -> tuple[np.ndarray, ...]:
        anchor, scale, values = _shift_and_scale(values, mask)
        offset = masked_mean(values)
        std = np.sqrt(masked_mean((values - offset) ** 2))
        return anchor, offset * scale, std * scale, safe_divide(values - offset, std)

    (*x_stats, x), (*y_stats, y) = standardize(x), standardize(y)
    return np.hstack([n, *x_stats, *y_stats, masked_mean(x * y)]).T


def _shift_and_scale(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the anchor (first present value), scale and scaled differences along the last axis."""
    values = values * HEADROOM
    anchor = np.take_along_axis(values, mask.argmax(axis=-1, keepdims=True), axis=-1)
    differences = (values - anchor) * mask
    scale = power_of_two_scale(differences, -1)
    return anchor, scale, differences / scale


def _merge_moments(a: Moments, b: Moments) -> Moments:
    n = a.n + b.n
    a_fraction = safe_divide(a.n, n)
    b_fraction = safe_divide(b.n, n)
    weights = np.sqrt([a_fraction, b_fraction, a_fraction * b_fraction])
    dx = (b.x_anchor - a.x_anchor) + (b.x_offset - a.x_offset)
    dy = (b.y_anchor - a.y_anchor) + (b.y_offset - a.y_offset)
    x = weights * [a.x_spread, b.x_spread, dx]
    y = weights * [a.y_spread, b.y_spread, dy]
    sx, sy = np.hypot.reduce(x), np.hypot.reduce(y)
    within_a, within_b, between = safe_divide(x, sx) * safe_divide(y, sy)
    x_stats = a.x_anchor, a.x_offset + b_fraction * dx, sx
    y_stats = a.y_anchor, a.y_offset + b_fraction * dy, sy
    merged = Moments(n, *x_stats, *y_stats, within_a * a.r + within_b * b.r + between)
    return Moments(*np.where(a.n > 0, merged, b))


def _moments_to_correlations(
    moments: Moments, j: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, ...]:
    mask = np.where((j == k)[:, None, None], np.triu(moments.n >= 2, 1), moments.n >= 2)
    stack_idx, rows, columns = mask.nonzero()
    has_variance = (moments.x_spread > 0) & (moments.y_spread > 0)
    stats = moments.n[mask], moments.r[mask].clip(-1, 1), has_variance[mask]
    return stack_idx, rows + j[stack_idx], columns + k[stack_idx], *stats


def _correlate_tiles(
    left: Tile, right: Tile, j: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, ...]:
    return _moments_to_correlations(_compute_moments(left, right), j, k)


def _compute_moment_blocks(left: Tile, right: Tile) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(left.shape[0]), np.concatenate(
        _compute_moments(left, right), axis=1
    )


def _block_to_moments(block: np.ndarray) -> Moments:
    return Moments(*np.split(block, len(Moments._fields), axis=-2))


def _merge_moment_blocks(stack: np.ndarray, parts: int) -> np.ndarray:
    return np.vstack(
        reduce(_merge_moments, map(_block_to_moments, np.split(stack, parts)))
    )


def _block_to_correlations(block: np.ndarray, j: int, k: int) -> tuple[np.ndarray, ...]:
    return _moments_to_correlations(
        _block_to_moments(block[None]), np.array([j]), np.array([k])
    )[1:]
