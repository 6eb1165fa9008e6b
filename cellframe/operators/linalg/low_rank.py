"""Best low-rank approximation of a matrix, treating missing cells as 0.

Small and thin matrices are decomposed directly. Large matrices reach the same optimum through
randomized subspace iteration (Halko, Martinsson and Tropp, 2011), which runs until the captured
energy (squared Frobenius norm) converges.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from cellframe.functions.draws import uniform
from cellframe.operators.frames import union_all
from cellframe.operators.kernels import (
    Tile,
    dense_to_coo,
    map_blocks,
    map_stacks,
    power_of_two_scale,
)
from cellframe.operators.linalg import panels
from cellframe.operators.linalg.tiles import (
    BLOCK_SCHEMA,
    TILE_SIDE,
    Tiling,
    triangular_factor,
    transpose_wide_matrices,
)
from cellframe.operators.skew import join_sharded
from cellframe.sources.storage import checkpoint, checkpoint_and_measure
from cellframe.tensor import Tensor

OVERSAMPLING = 14
# A matrix has converged when an iteration reduces its squared error by less than SETTLED_SHARE of
# that error, or by less than ROUNDING_SHARE of its total energy (the level of rounding error).
SETTLED_SHARE, ROUNDING_SHARE = 1e-4, 1e-13
# Singular values below this fraction of the largest are treated as rounding noise.
NOISE_THRESHOLD = 1e-8

CELL_SCHEMA = "i0 bigint, i1 bigint, v double"


def approximate_low_rank(
    matrices: Tensor, rank: int, seed: int = 0, side: int = TILE_SIDE
) -> Tensor:
    """Return a dense approximation of each finite matrix, with rank at most ``rank``."""
    if rank < 1:
        raise ValueError("the rank must be at least 1")
    tiling = Tiling.of(matrices, side, iterative=True, keep_empty=True)
    parts = [
        map_stacks(
            tiling.whole,
            partial(_truncated_svd_cells, rank=rank),
            ["tile"],
            CELL_SCHEMA,
            tiling.keys,
        )
    ]
    if tiling.any_split:
        parts.append(_approximate_thin(tiling, rank))
    if tiling.any_large:
        parts.append(_approximate_large(tiling, rank, seed))
    return replace(matrices, rows=union_all(parts), has_copies=False)


def _approximate_thin(tiling: Tiling, rank: int) -> DataFrame:
    """Compute the top singular vectors from the small R factor and project each tile onto them."""
    tiles = transpose_wide_matrices(tiling.normalized(tiling.thin))
    group_cols = tiling.by
    partial_factors = map_blocks(
        tiles, _tile_r_factor, ["tile"], BLOCK_SCHEMA, [*group_cols, "i0"]
    )
    r_factors = tiling.fold(partial_factors, group_cols, "i0", triangular_factor)
    bases = map_blocks(
        r_factors,
        partial(_top_singular_vectors, rank=rank),
        ["block"],
        BLOCK_SCHEMA,
        group_cols,
    )
    joined = join_sharded(tiles, bases, group_cols, "i0", "n0 - 1", tiling.side)
    input_cols = ["tile", "block", "unit", "i0", "flipped"]
    return map_blocks(
        joined, _project_tile, input_cols, CELL_SCHEMA, tiling.keys, explode=True
    )


def _approximate_large(tiling: Tiling, rank: int, seed: int) -> DataFrame:
    with panels.pinned(tiling, tiling.normalized(tiling.large)) as matrix:
        basis, scores, r_factors = _run_subspace_iteration(matrix, rank, seed)
    top_vectors_kernel = partial(_top_singular_vectors, rank=rank)
    joined = matrix.with_panel(
        panels.right_multiply(tiling, scores, r_factors, top_vectors_kernel),
        0,
        "scores",
    )
    joined = joined.with_panel(
        panels.right_multiply(tiling, basis, r_factors, top_vectors_kernel), 1, "basis"
    )
    input_cols = ["scores", "basis", "unit", "i0", "i1"]
    return map_blocks(
        joined.tiles,
        _outer_product_cells,
        input_cols,
        CELL_SCHEMA,
        tiling.keys,
        explode=True,
    )


def _run_subspace_iteration(
    matrix: panels.PartitionedTiles, rank: int, seed: int
) -> tuple[DataFrame, ...]:
    """Return an orthonormal basis Q of the dominant subspace, A @ Q, and the R factor of A @ Q."""
    tiling = matrix.tiling
    group_cols = matrix.tiling.by
    energy = expr("sum(aggregate(tile.v, 0D, (total, v) -> total + v * v)) AS energy")
    progress = (
        matrix.tiles.groupBy(*group_cols).agg(energy).withColumn("captured", lit(0.0))
    )
    is_unconverged = f"gain > greatest({SETTLED_SHARE} * (energy - captured), {ROUNDING_SHARE} * energy)"

    random_panel = matrix.panel(
        1, rank + OVERSAMPLING, lambda *indices: uniform(seed, indices, -1, 1)
    )
    scores = matrix.times(random_panel)
    r_factors = panels.compute_r_factor(tiling, scores)
    while True:
        basis = matrix.transposed_times(
            panels.right_multiply(tiling, scores, r_factors, _whitening_matrix)
        )
        basis = checkpoint(
            panels.right_multiply(
                tiling, basis, panels.compute_r_factor(tiling, basis), _whitening_matrix
            )
        )
        scores = matrix.times(basis)
        r_factors = checkpoint(panels.compute_r_factor(tiling, scores))
        current_energy = map_blocks(
            r_factors,
            partial(_captured_energy, rank=rank),
            ["block"],
            "now double",
            group_cols,
        )
        updates = {
            "gain": expr("now - captured"),
            "captured": greatest("now", "captured"),
        }
        progress, (num_unconverged,) = checkpoint_and_measure(
            progress.join(current_energy, group_cols).withColumns(updates).drop("now"),
            f"count_if({is_unconverged})",
        )
        if not num_unconverged:
            return basis, scores, r_factors


def _captured_energy(r_factor: np.ndarray, rank: int) -> float:
    return (np.linalg.svdvals(r_factor)[:rank] ** 2).sum()


def _outer_product_cells(
    left: np.ndarray, right: np.ndarray, unit: float, i0: int, i1: int
) -> tuple[np.ndarray, ...]:
    rows, columns, values = dense_to_coo(left @ right.T * unit)
    return rows + i0, columns + i1, values


def _top_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    return np.linalg.svd(matrix, full_matrices=False).Vh[..., :rank, :].mT


def _truncated_svd_cells(tiles: Tile, rank: int) -> tuple[np.ndarray, ...]:
    scales = power_of_two_scale(tiles.values, (1, 2))
    scaled = tiles.values / scales
    basis = _top_singular_vectors(scaled, rank)
    return dense_to_coo(scaled @ basis @ basis.mT * scales)


def _tile_r_factor(tile: Tile) -> np.ndarray:
    return triangular_factor(tile.values)


def _project_tile(
    tile: Tile, basis: np.ndarray, unit: float, start: int, flipped: bool
) -> tuple[np.ndarray, ...]:
    scores = tile.values @ basis
    if flipped:
        return _outer_product_cells(basis, scores, unit, 0, start)
    return _outer_product_cells(scores, basis, unit, start, 0)


def _whitening_matrix(r_factor: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalizes a panel with this R factor, zeroing noise directions."""
    _, singular_values, vh = np.linalg.svd(r_factor, full_matrices=False)
    return vh.T * np.where(
        singular_values > NOISE_THRESHOLD * singular_values[0], 1 / singular_values, 0
    )
