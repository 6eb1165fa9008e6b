"""Exact nearest-neighbor search between the rows of two matrices.

Distances are materialized only as blocks, one per tile pair. Each block emits the nearest neighbor
of each row or, if other blocks cover the same rows, the few candidates that could still win a
tie-break. When both matrices are tall, :mod:`cellframe.operators.linalg.sweep` first prunes the
blocks that cannot contain a nearest neighbor.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cellframe.operators.frames import union_all
from cellframe.operators.kernels import Tile, map_blocks, map_stacks
from cellframe.operators.linalg.distances import (
    TIE_FACTOR,
    nearest_candidate_mask,
    pairwise_distances,
)
from cellframe.operators.linalg.sweep import CANDIDATE_SCHEMA, find_nearest_candidates
from cellframe.operators.linalg.tiles import (
    BLOCK_SCHEMA,
    TILE_SIDE,
    TILES_PER_BAND,
    tree_reduce_blocks,
    join_tiles_on_rows,
    operand_tiles,
    transposed,
)
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.skew import with_group_aggregates
from cellframe.sources.storage import checkpoint


def find_nearest_rows(pairs: OperandPairs, tile_size: int = TILE_SIDE) -> DataFrame:
    """Return the ``nearest`` right row and its Euclidean ``distance`` for each left row ``i0``.

    Only matrices of equal width are compared, and rows with missing or non-finite values are skipped.
    """
    pairs = pairs.require("left_n1 = right_n1", "widths_differ")
    keys = list(pairs.keys)
    # Brute force is already linear if either matrix has few rows, and pruning fails in high dimensions.
    use_sweep = f"(least(left_n0, right_n0) > {tile_size * TILES_PER_BAND} AND right_n1 <= {tile_size})"
    max_height, max_width, any_use_sweep = pairs.greatest(
        "right_n0", "right_n1", use_sweep
    )
    operands = operand_tiles(pairs, tile_size)
    candidates = _find_candidates(
        *(t.where(f"NOT {use_sweep}") for t in operands), keys, tile_size, max_width
    )
    if max_height <= tile_size:
        return candidates.drop("settled")
    if any_use_sweep:
        sweep_candidates = find_nearest_candidates(
            *(t.where(use_sweep) for t in operands), [*keys, "n1"], tile_size
        )
        candidates = union_all(
            [candidates, sweep_candidates.drop("n1").withColumn("settled", lit(False))]
        )
    candidates = checkpoint(candidates)
    nearest = _select_nearest(candidates.where("NOT settled"), [*keys, "i0"], tile_size)
    return candidates.where("settled").drop("settled").unionByName(nearest)


def _find_candidates(
    left: DataFrame, right: DataFrame, keys: list[str], tile_size: int, max_width: int
) -> DataFrame:
    """Find candidates per tile pair, marked ``settled`` (final) if one tile spans all right rows."""
    height_cols = "left_n0", "right_n0"
    joined = join_tiles_on_rows(
        transposed(left),
        transposed(right),
        [*keys, "right_n0", "right_n1"],
        height_cols,
        tile_size,
    )
    joined = joined.withColumn("settled", expr(f"right_n0 <= {tile_size}"))
    keep_cols = [*keys, "settled"]
    block_cols = ["j", "k", "settled"]

    narrow = joined.where(f"right_n1 <= {tile_size}")
    candidates = map_stacks(
        narrow,
        _search_tiles,
        ["left", "right", *block_cols],
        CANDIDATE_SCHEMA,
        keep_cols,
    )
    if max_width <= tile_size:
        return candidates
    # For rows that span several tiles, combine the partial distances before searching.
    wide = joined.where(f"right_n1 > {tile_size}")
    block_keys = [*keys, "right_n1", *block_cols]
    partial_distances = map_blocks(
        wide, _distance_block, ["left", "right"], BLOCK_SCHEMA, [*block_keys, "i0"]
    )
    combined = tree_reduce_blocks(
        partial_distances,
        block_keys,
        "i0",
        max_width,
        tile_size,
        _merge_distance_blocks,
    )
    input_cols = ["block", "right_n1", *block_cols]
    wide_candidates = map_blocks(
        combined, _search_block, input_cols, CANDIDATE_SCHEMA, keep_cols, explode=True
    )
    return candidates.unionByName(wide_candidates)


def _select_nearest(
    candidates: DataFrame, row_keys: list[str], tile_size: int
) -> DataFrame:
    return (
        with_group_aggregates(
            candidates, row_keys, "nearest", {"least": F.min("distance")}, tile_size**2
        )
        .where(col("distance") <= col("least") * TIE_FACTOR)
        .groupBy(*row_keys)
        .agg(F.min("nearest").alias("nearest"), F.min("distance").alias("distance"))
    )


def _column_distances(left: Tile, right: Tile) -> np.ndarray:
    """Return distances between the columns of two tiles, NaN for incomplete or non-finite columns."""
    valid_masks = [
        (t.present & np.isfinite(t.values)).all(axis=-2)[..., None]
        for t in (left, right)
    ]
    a, b = (
        np.where(mask, tile.values.mT, 0)
        for mask, tile in zip(valid_masks, (left, right))
    )
    return pairwise_distances(a, b, valid_masks[0] & valid_masks[1].mT)


def _search_tiles(
    left: Tile, right: Tile, *place: np.ndarray
) -> tuple[np.ndarray, ...]:
    return _extract_candidates(_column_distances(left, right), *place)


def _distance_block(left: Tile, right: Tile) -> np.ndarray:
    """Return partial distances plus a row of dimension counts, to detect missing tiles on merge."""
    return np.vstack(
        [_column_distances(left, right), np.full(right.shape[1], right.shape[0])]
    )


def _merge_distance_blocks(stack: np.ndarray, parts: int) -> np.ndarray:
    blocks = stack.reshape(parts, -1, stack.shape[1])
    distances = np.where(np.isnan(blocks).any(axis=0), np.nan, np.hypot.reduce(blocks))
    return np.vstack([distances[:-1], blocks[:, -1].sum(axis=0)])


def _search_block(block: np.ndarray, width: int, *place: int) -> tuple[np.ndarray, ...]:
    distances = np.where(block[-1] == width, block[:-1], np.nan)
    return _extract_candidates(distances[None], *map(np.atleast_1d, place))[1:]


def _extract_candidates(
    distances: np.ndarray, j: np.ndarray, k: np.ndarray, is_final: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extract candidates from stacked blocks; final blocks emit each row's first, at its minimum distance."""
    mask = nearest_candidate_mask(distances)
    is_final = is_final[:, None, None]
    mask &= ~is_final | (mask.cumsum(axis=-1) == 1)
    distances = np.where(
        is_final, np.fmin.reduce(distances, axis=-1, keepdims=True), distances
    )
    stack_idx, left_rows, right_rows = mask.nonzero()
    return (
        stack_idx,
        left_rows + j[stack_idx],
        right_rows + k[stack_idx],
        distances[mask],
    )
