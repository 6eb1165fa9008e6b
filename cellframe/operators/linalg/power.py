"""Power iteration for dominant singular vectors and Markov chain state distributions.

Missing cells are treated as 0, and empty tiles are skipped. Small matrices are processed as single
tiles, many per kernel call. A thin matrix is reduced to its small Gram matrix in one pass. Only
large matrices need a distributed pass for every multiplication.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from cellframe.operators.frames import union_all
from cellframe.operators.kernels import (
    Tile,
    dense_to_coo,
    map_blocks,
    map_stacks,
    safe_divide,
    power_of_two_scale,
)
from cellframe.operators.linalg import panels
from cellframe.operators.linalg.tiles import BLOCK_SCHEMA, TILE_SIDE, Tiling, add_blocks
from cellframe.operators.skew import MeasuredLookup, join_sharded
from cellframe.sources.storage import checkpoint
from cellframe.tensor import Tensor

SINGULAR_VECTOR_SCHEMA = "i1 bigint, weight double, strength double"


def dominant_direction(
    matrices: Tensor, steps: int, side: int = TILE_SIDE
) -> DataFrame:
    """Estimate the dominant right singular vector of each finite matrix by power iteration.

    ``x`` starts as all ones, and each step replaces it with the L2-normalized ``A.T @ A @ x``.
    Returns the ``weight`` of each column ``i1`` in the final ``x``, and the norm of ``A @ x`` as
    ``strength``. A zero vector stays zero.
    """
    if steps < 1:
        raise ValueError("at least one step is needed")
    tiling = Tiling.of(matrices, side, iterative=True)
    kernel = partial(_power_iterate_single_tile, steps=steps)
    results = [
        map_stacks(tiling.whole, kernel, ["tile"], SINGULAR_VECTOR_SCHEMA, tiling.keys)
    ]
    if tiling.any_split:
        results.append(_power_iterate_thin(tiling, steps))
    if tiling.any_large:
        results.append(_power_iterate_large(tiling, steps))
    renamed = (df.withColumnRenamed("v", "weight") for df in results)
    return union_all([df.select(*results[0].columns) for df in renamed])


def propagate_distribution(
    matrices: Tensor, steps: int, side: int = TILE_SIDE
) -> DataFrame:
    """Propagate a uniform distribution through each transition matrix and return ``pos, share``.

    Only square matrices with finite, non-negative values are included. Each row is normalized by
    its sum, and a zero-weight row transitions to all states with equal probability.
    """
    keys = list(matrices.keys)
    invalid_keys = (
        matrices.rows.where("v < 0 OR isnan(v) OR v = double('inf')")
        .select(*keys)
        .distinct()
    )
    valid_shapes = MeasuredLookup.of(
        matrices.shapes.where("n0 = n1").join(invalid_keys, keys, "anti")
    )
    rows = matrices.rows
    if valid_shapes.is_small:
        rows = rows.join(broadcast(valid_shapes.table), keys, "semi")
    tiling = Tiling.of(
        replace(matrices, rows=rows, shapes=valid_shapes.table), side, iterative=True
    )

    kernel = partial(_propagate_single_tile, steps=steps)
    output_schema = "pos bigint, share double"
    result = map_stacks(tiling.whole, kernel, ["tile"], output_schema, tiling.keys)
    return (
        result.unionByName(_propagate_large(tiling, steps))
        if tiling.any_large
        else result
    )


def _power_iterate_thin(tiling: Tiling, steps: int) -> DataFrame:
    """Run power iteration on the shorter axis. Wide matrices need one final multiplication."""
    layout_cols = {"is_wide": expr("n1 > n0"), "start": expr("i0 + i1")}
    tiles = tiling.normalized(tiling.thin).withColumns(layout_cols)
    group_cols = [*tiling.by, "is_wide", "unit"]
    blocks = map_blocks(
        tiles,
        _gram_and_initial_vector,
        ["tile", "is_wide"],
        BLOCK_SCHEMA,
        [*group_cols, "start"],
    )
    solutions = checkpoint(
        map_blocks(
            tiling.fold(blocks, group_cols, "start", add_blocks),
            partial(_power_iterate_gram, steps=steps),
            ["block", "is_wide", "unit"],
            "vector array<double>, strength double",
            tiling.by,
        )
    )
    shard_args = "start", "n1 - 1", tiling.side
    joined = join_sharded(tiles.where("i0 = 0"), solutions, tiling.by, *shard_args)
    x = map_blocks(
        joined,
        _recover_thin_weights,
        ["tile", "is_wide", "vector"],
        BLOCK_SCHEMA,
        [*tiling.by, "start"],
    )
    return panels.to_cells(tiling, x, solutions.drop("vector"))


def _power_iterate_large(tiling: Tiling, steps: int) -> DataFrame:
    normalized_block = expr(
        "transform(block, x -> array(coalesce(try_divide(x[0], length), 0)))"
    )
    with panels.pinned(tiling, tiling.normalized(tiling.large)) as matrix:
        x = matrix.panel(1, 1, lambda *_: lit(1.0))
        for _ in range(steps):
            x = matrix.transposed_times(matrix.times(x))
            x = panels.join_per_matrix(tiling, x, panels.lengths(tiling, x, "length"))
            x = x.withColumn("block", normalized_block).drop("length")
        norms = panels.lengths(tiling, matrix.times(x), "length")
    scales = matrix.corners.where("i0 = 0 AND i1 = 0")
    strength_col = expr("length * unit AS strength")
    singular_values = norms.join(scales, tiling.by).select(*tiling.by, strength_col)
    return panels.to_cells(tiling, x, singular_values)


def _propagate_large(tiling: Tiling, steps: int) -> DataFrame:
    """Compute each probability as its inflow plus a uniform term from zero-weight rows."""
    matrix_keys = tiling.by
    block_keys = [*tiling.by, "start"]
    append_probs_sql = "transform(block, (row, k) -> array_append(row, even + coalesce(flow[k][0], 0)))"
    total_flow_sql = "sum(aggregate(flatten(block), 0D, (total, x) -> total + x))"
    with panels.pinned(tiling, tiling.large) as matrix:
        row_totals = matrix.sum_along(1, _row_totals, ["tile"], _merge_row_totals)
        flow = matrix.panel(1, 1, lambda *_: lit(0.0))
        uniform = flow.groupBy(*matrix_keys).agg(expr("1 / n0 AS even"))
        for _ in range(steps):
            rows = row_totals.join(
                flow.withColumnRenamed("block", "flow"), block_keys, "left"
            )
            rows = panels.join_per_matrix(tiling, rows, uniform)
            rows = rows.withColumn("block", expr(append_probs_sql))
            flow = matrix.with_panel(rows, 0, "rows").sum_along(
                0, _compute_tile_flow, ["tile", "rows"]
            )
            uniform = flow.groupBy(*matrix_keys).agg(
                expr(f"greatest(1 - {total_flow_sql}, 0) / n0 AS even")
            )
    cells = panels.to_cells(tiling, flow, uniform)
    return cells.select(*tiling.keys, expr("i1 AS pos"), expr("v + even AS share"))


def _l2_norm(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=-1, keepdims=True)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return safe_divide(vectors, _l2_norm(vectors))


def _power_iterate_single_tile(tiles: Tile, steps: int) -> tuple[np.ndarray, ...]:
    scales = power_of_two_scale(tiles.values, (1, 2))
    a = tiles.values / scales
    x = np.ones_like(a[:, :1])
    for _ in range(steps):
        x = _l2_normalize(x @ a.mT @ a)
    matrix_idx, _, col_idx, weights = dense_to_coo(x)
    return (
        matrix_idx,
        col_idx,
        weights,
        (_l2_norm(x @ a.mT) * scales).ravel()[matrix_idx],
    )


def _gram_and_initial_vector(tile: Tile, is_wide: bool) -> np.ndarray:
    """Return the shorter axis's Gram matrix with the first iterate appended as the last row."""
    b = tile.values.T if is_wide else tile.values
    return np.vstack([b.T @ b, b.sum(axis=0) if is_wide else b.sum(axis=1) @ b])


def _power_iterate_gram(
    block: np.ndarray, is_wide: bool, unit: float, steps: int
) -> tuple[np.ndarray, float]:
    gram, z = block[:-1], _l2_normalize(block[-1])
    for _ in range(steps - 1):
        z = _l2_normalize(gram @ z)
    norm = np.sqrt(max(z @ gram @ z, 0.0))
    if is_wide and norm:
        return z / norm, np.linalg.norm(gram @ z) / norm * unit
    return z, norm * unit


def _recover_thin_weights(tile: Tile, is_wide: bool, vector: np.ndarray) -> np.ndarray:
    return (vector @ tile.values if is_wide else vector)[:, None]


def _propagate_single_tile(tiles: Tile, steps: int) -> tuple[np.ndarray, ...]:
    batch_size, num_states, _ = tiles.shape
    weights = tiles.values / power_of_two_scale(tiles.values, -1)
    row_sums = weights.sum(axis=-1, keepdims=True)
    transitions = np.where(row_sums > 0, weights / row_sums, 1 / num_states)
    probs = np.full((batch_size, 1, num_states), 1 / num_states)
    for _ in range(steps):
        probs = probs @ transitions
    return dense_to_coo(probs[:, 0])


def _row_totals(tile: Tile) -> np.ndarray:
    """Return each row's maximum weight and its sum, scaled by that maximum to avoid overflow."""
    row_idx = tile.index[0]
    row_max = np.zeros(tile.shape[0])
    np.maximum.at(row_max, row_idx, tile.entries)
    scaled_sums = np.bincount(
        row_idx, safe_divide(tile.entries, row_max[row_idx]), len(row_max)
    )
    return np.column_stack([row_max, scaled_sums])


def _merge_row_totals(stack: np.ndarray, parts: int) -> np.ndarray:
    scales, scaled_sums = stack.T.reshape(2, parts, -1)
    row_max = scales.max(axis=0)
    return np.column_stack(
        [row_max, (scaled_sums * safe_divide(scales, row_max)).sum(axis=0)]
    )


def _compute_tile_flow(tile: Tile, rows: np.ndarray) -> np.ndarray:
    row_max, scaled_sums, probs = rows[tile.index[0]].T
    cell_flow = safe_divide(tile.entries, row_max) * safe_divide(probs, scaled_sums)
    return np.bincount(tile.index[1], cell_flow, tile.shape[1]).astype(float)[:, None]
