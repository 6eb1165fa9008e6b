"""Batched least squares regression with an intercept, for matrices of any size.

Observations are reduced tile by tile to a small R factor, which preserves precision even for
ill-conditioned problems. If the columns span more than one tile, the factor is computed by block
QR. Both code paths discard the same linearly dependent directions.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellframe.operators.kernels import Tile, map_blocks, map_stacks, safe_divide
from cellframe.operators.linalg.block_qr import (
    invert_singular_values,
    fit_wide_matrices,
)
from cellframe.operators.linalg.tiles import (
    BLOCK_SCHEMA,
    TILE_SIDE,
    tree_reduce_blocks,
    operand_tiles,
    triangular_factor,
)
from cellframe.operators.pairs import OperandPairs

FIT_SCHEMA = "observations bigint, intercept double, weights array<double>, rmse double"


def fit_least_squares(pairs: OperandPairs, side: int = TILE_SIDE) -> DataFrame:
    """Regress each pair's response column (right) on its feature matrix (left).

    Returns ``observations, intercept, weights, rmse`` for pairs that have at least two more
    complete, finite rows than columns. Constant and collinear columns are supported.
    """
    pairs = pairs.require("left_n0 = right_n0 AND right_n1 = 1", "no_response_column")
    pairs = pairs.require("left_n0 >= left_n1 + 2", "too_few_rows")
    max_rows, max_cols = pairs.greatest("left_n0", "left_n1")
    fits = _fit_narrow_matrices(pairs.where(f"left_n1 <= {side}"), side, max_rows)
    if max_cols > side:
        fits = fits.unionByName(
            fit_wide_matrices(pairs.where(f"left_n1 > {side}"), side)
        )
    return fits.where("observations >= size(weights) + 2")


def _fit_narrow_matrices(pairs: OperandPairs, side: int, max_rows: int) -> DataFrame:
    keys = pairs.keys
    left, right = operand_tiles(pairs, side)
    response = right.select(*keys, "left_n0", "i0", col("tile").alias("response")).hint(
        "merge"
    )
    joined = left.join(response, [*keys, "left_n0", "i0"])
    input_cols = ["tile", "response"]
    fits = map_stacks(
        joined.where(f"left_n0 <= {side}"), _fit_tiles, input_cols, FIT_SCHEMA, keys
    )
    if max_rows <= side:
        return fits
    tall_tiles = joined.where(f"left_n0 > {side}")
    partial_factors = map_blocks(
        tall_tiles, _design_r_factor, input_cols, BLOCK_SCHEMA, [*keys, "i0"]
    )
    factors = tree_reduce_blocks(
        partial_factors, keys, "i0", max_rows, side, triangular_factor
    )
    return fits.unionByName(
        map_blocks(factors, _solve_from_r_factor, ["block"], FIT_SCHEMA, keys)
    )


def _fit_tiles(tiles: Tile, responses: Tile) -> tuple[np.ndarray, ...]:
    return np.arange(tiles.shape[0]), *_solve_from_r_factor(
        _design_r_factor(tiles, responses)
    )


def _design_r_factor(tile: Tile, response: Tile) -> np.ndarray:
    """Return the R factor of ``[1, x, y]``. Invalid rows are zeroed so they have no effect."""
    design = np.concatenate(
        [np.ones(response.shape), tile.values, response.values], axis=-1
    )
    is_valid = (
        tile.present.all(axis=-1)
        & response.present[..., 0]
        & np.isfinite(design).all(axis=-1)
    )
    design[~is_valid] = 0
    return triangular_factor(design)


def _solve_from_r_factor(r: np.ndarray) -> tuple[np.ndarray, ...]:
    # The first column of the design matrix is all ones, so its squared norm is the observation
    # count, and the rows of R below the first describe the mean-centered problem.
    sqrt_n = r[..., :1, 0]
    x = r[..., 1:-1]
    y = r[..., -1:]
    col_norms = np.hypot.reduce(x, axis=-2, keepdims=True)
    u, singular_values, vt = np.linalg.svd(
        safe_divide(x, col_norms)[..., 1:, :], full_matrices=False
    )
    svd_coeffs = (
        u.mT @ y[..., 1:, :] * invert_singular_values(singular_values)[..., None]
    )
    weights = safe_divide(vt.mT @ svd_coeffs, col_norms.mT)
    residual = (y - x @ weights)[..., 0] / sqrt_n
    rmse = np.hypot.reduce(residual[..., 1:], axis=-1)
    return np.rint(sqrt_n[..., 0] ** 2), residual[..., 0], weights[..., 0], rmse
