"""Sparse matrix products. Missing cells contribute no term, and outputs with no terms are omitted.

A cell-level join would produce one row per term, whereas a tile-level join produces one row per
tile pair. Each partial product stays packed in a single row until it is summed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline

from cellframe.operators.frames import union_all
from cellframe.operators.kernels import Tile, map_blocks, map_stacks
from cellframe.operators.linalg.tiles import (
    TILE_SIDE,
    Tiling,
    tree_reduce_blocks,
    join_tiles_on_rows,
    operand_tiles,
    transposed,
    transpose_wide_matrices,
)
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.shape_rules import product_rule
from cellframe.tensor import Tensor

TILE_PAIR_COLUMNS = ("left", "right", "j", "k")
# An integer sum cannot overflow if the absolute values of its terms total less than this.
SAFE_INTEGER_LIMIT = 2.0**62


def matmul(pairs: OperandPairs, side: int = TILE_SIDE) -> Tensor:
    """The matrix product of every pair. Two integer matrices give integers, and overflow raises."""
    rule = product_rule(*pairs.extents)
    pairs = pairs.require(rule.fits, rule.reason)
    spark_type = (
        "bigint" if pairs.left.is_integer and pairs.right.is_integer else "double"
    )
    (max_inner_dim,) = pairs.greatest("left_n1")
    left, right = operand_tiles(pairs, side, spark_type)
    tile_pairs = join_tiles_on_rows(
        transposed(left), right, [*pairs.keys, "left_n1"], ("left_n0", "right_n1"), side
    )

    # If the inner dimension fits in one tile, tile products are final and need no aggregation.
    cells = _compute_final_products(
        tile_pairs.where(f"left_n1 <= {side}"), pairs.keys, spark_type
    )
    if max_inner_dim > side:
        multi_tile_pairs = tile_pairs.where(f"left_n1 > {side}")
        summed = _sum_partial_products(
            multi_tile_pairs, pairs.keys, spark_type, max_inner_dim, side
        )
        cells = cells.unionByName(summed)
    return pairs.result(cells.withColumnsRenamed({"j": "i0", "k": "i1"}), rule.extents)


def gram(matrices: Tensor, side: int = TILE_SIDE) -> DataFrame:
    """Compute each Gram matrix's upper triangle: the inner products ``v`` of columns ``j <= k``.

    Wide matrices are transposed and marked ``flipped``, so they yield inner products of rows.
    """
    tiling = Tiling.of(matrices, side)
    group_cols = [*matrices.keys, "flipped"]
    single_tile_pairs, multi_tile_pairs = pair_column_blocks(tiling)
    cells = _compute_final_products(single_tile_pairs, group_cols, "double")
    if tiling.any_split:
        cells = cells.unionByName(
            _sum_partial_products(
                multi_tile_pairs, group_cols, "double", tiling.longest, side
            )
        )
    return cells.where("j <= k")


def pair_column_blocks(tiling: Tiling) -> tuple[DataFrame, DataFrame]:
    """Pair tiles that cover the same rows, for ``j <= k``, after transposing wide matrices.

    Returns the pairs from single-tile matrices, whose results are final, and the pairs from
    multi-tile matrices, whose results are partial. Single-tile and thin matrices only pair each
    tile with itself, which needs no join.
    """
    group_cols = [*tiling.keys, "flipped"]

    def pair_with_self(tiles: DataFrame) -> DataFrame:
        select_exprs = ["i0", "i1 AS j", "i1 AS k", "tile AS left", "tile AS right"]
        return transpose_wide_matrices(tiles).select(
            *group_cols, *map(expr, select_exprs)
        )

    multi_tile_pairs = [pair_with_self(tiling.thin)]
    if tiling.any_large:
        large = transpose_wide_matrices(tiling.large)
        multi_tile_pairs.append(
            join_tiles_on_rows(
                large, large, group_cols, ("n1", "n1"), tiling.side, upper=True
            )
        )
    return pair_with_self(tiling.whole), union_all(multi_tile_pairs)


def _compute_final_products(
    tile_pairs: DataFrame, group_cols: Sequence[str], spark_type: str
) -> DataFrame:
    def multiply_to_cells(
        left: Tile, right: Tile, j: np.ndarray, k: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sums, has_term = _inner_products(left, right)
        pair_idx, rows, columns = has_term.nonzero()
        return pair_idx, rows + j[pair_idx], columns + k[pair_idx], sums[has_term]

    return map_stacks(
        tile_pairs,
        multiply_to_cells,
        TILE_PAIR_COLUMNS,
        f"j bigint, k bigint, v {spark_type}",
        group_cols,
    )


def _sum_partial_products(
    tile_pairs: DataFrame,
    group_cols: Sequence[str],
    spark_type: str,
    max_inner_dim: int,
    side: int,
) -> DataFrame:
    def multiply_and_pack(left: Tile, right: Tile) -> tuple[np.ndarray, np.ndarray]:
        sums, has_term = _inner_products(left, right)
        rows, columns = has_term.nonzero()
        return rows * side + columns, sums[has_term]

    block_keys = [*group_cols, "j", "k"]
    schema = f"place array<int>, v array<{spark_type}>"
    partials = map_blocks(
        tile_pairs, multiply_and_pack, ["left", "right"], schema, [*block_keys, "i0"]
    )
    summed = tree_reduce_blocks(
        partials, block_keys, "i0", max_inner_dim, side, _sum_by_position, lists=schema
    )
    cells = summed.select(*block_keys, inline(arrays_zip("place", "v")))
    index_cols = expr(f"j + place div {side} AS j"), expr(f"k + place % {side} AS k")
    return cells.select(*group_cols, *index_cols, "v")


def _inner_products(left: Tile, right: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise column inner products and a mask of those with at least one term."""
    has_term = left.present.mT.astype(np.float32) @ right.present.astype(np.float32) > 0
    a, b = left.values, right.values
    if a.dtype.kind == "i":
        is_safe = (
            np.abs(a.mT, dtype=float) @ np.abs(b, dtype=float)
        ).max() < SAFE_INTEGER_LIMIT
        return (a.mT @ (b if is_safe else b.astype(object))).astype(np.int64), has_term
    # Infinity times a zero-filled missing cell would be NaN, so add non-finite rows one by one.
    is_finite = np.isfinite(a).all(axis=-1) & np.isfinite(b).all(axis=-1)
    sums = np.where(is_finite[..., None], a, 0).mT @ np.where(
        is_finite[..., None], b, 0
    )
    for row in zip(*np.nonzero(~is_finite)):
        both_present = np.outer(left.present[row], right.present[row])
        total = sums[row[:-1]]
        np.add(total, np.outer(a[row], b[row]), out=total, where=both_present)
    return sums, has_term


def _sum_by_position(
    positions: np.ndarray, values: np.ndarray, parts: int
) -> tuple[np.ndarray, ...]:
    may_overflow = (
        values.dtype.kind == "i"
        and np.abs(values, dtype=float).sum() >= SAFE_INTEGER_LIMIT
    )
    term_counts = np.bincount(positions)
    sums = np.zeros(len(term_counts), object if may_overflow else values.dtype)
    np.add.at(sums, positions, values.astype(sums.dtype))
    return np.flatnonzero(term_counts), sums[term_counts > 0].astype(values.dtype)
