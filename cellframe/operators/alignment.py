"""Align the cells of two arrays by position."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, first, sort_array, struct

from cellframe.operators.frames import evaluate_once, union_all
from cellframe.operators.pairs import SIDES, OperandPairs
from cellframe.operators.shape_rules import (
    all_of_sql,
    broadcast_rule,
    equal_rule,
    pad_to_rank,
)
from cellframe.operators.skew import SHARD_WIDTH, shard_sql, shards_sql
from cellframe.tensor import (
    Tensor,
    columnar_to_cells,
    block_to_columnar,
    block_side,
    index_names,
    alias_as_bigint,
)

# Along a broadcast axis, a cell is replicated once per shard of this many positions.
BROADCAST_BLOCK_WIDTH = 256
# Each cell scans the other operand's block for matches, so keep blocks small.
CELLS_PER_JOINED_BLOCK = 256


def align(pairs: OperandPairs) -> Tensor:
    """Align arrays of equal shape. The value is a struct ``left, right`` where both have a cell.

    A union followed by a group-by joins and deduplicates the two sides in a single shuffle.
    """
    rule = equal_rule(*pairs.extents)
    pairs = pairs.require(rule.fits, rule.reason)
    position_cols = [*pairs.keys, *pairs.left.indices]
    sides = zip(SIDES, pairs.operands(keep_copies=True))
    unioned = union_all(
        [cells.select(*position_cols, col("v").alias(side)) for side, cells in sides]
    )
    grouped = unioned.groupBy(*position_cols).agg(
        *(first(side, True).alias(side) for side in SIDES)
    )
    cells = grouped.where("`left` IS NOT NULL AND `right` IS NOT NULL")
    return pairs.result(cells.withColumn("v", struct(*SIDES)), rule.extents)


def filter_by_mask(
    pairs: OperandPairs, predicate: Callable[[Column], Column]
) -> Tensor:
    """Keep the left cells where the right array, of equal shape, satisfies ``predicate``."""
    mask = replace(pairs.right, rows=pairs.right.rows.where(predicate(col("v"))))
    return align(replace(pairs, right=mask)).map(lambda v: v["left"])


def broadcast_align(pairs: OperandPairs) -> Tensor:
    """Like :func:`align`, with NumPy broadcasting: shapes are right-aligned and extents of 1 expand.

    Joining only on the non-broadcast axes would cause skew, sending an entire matrix to the task
    that holds its scalar. Instead, the join key along a broadcast axis is a shard of positions,
    and the broadcast operand is replicated once per shard.

    Cells are shuffled in blocks, which are joined on their origins and unpacked after the join.
    """
    rule = broadcast_rule(*pairs.extents)
    pairs = pairs.require(rule.fits, rule.reason)
    ndim = len(rule.extents)
    indices = index_names(ndim)
    join_keys = [f"_meet{axis}" for axis in range(ndim)]

    def pack_blocks(tensor: Tensor) -> Tensor:
        blocks = tensor.blocks(
            min(block_side(ndim, CELLS_PER_JOINED_BLOCK), SHARD_WIDTH)
        )
        # Sorted indices are nearly identical across blocks, so they compress well.
        return blocks.map(sort_array).map(
            lambda block: block_to_columnar(block, tensor.indices)
        )

    def with_join_keys(
        cells: DataFrame, side: str, extents: list[str], other_extents: list[str]
    ) -> DataFrame:
        padded_indices = pad_to_rank(index_names(len(extents)), ndim, "0L")
        axes = zip(
            join_keys,
            padded_indices,
            pad_to_rank(extents, ndim, "1L"),
            pad_to_rank(other_extents, ndim, "1L"),
        )
        for join_key, i, extent, other_extent in axes:
            key_values_sql = f"""CASE
                WHEN {extent} = {other_extent} THEN array({i})
                WHEN {extent} = 1 THEN {shards_sql(other_extent + " - 1", BROADCAST_BLOCK_WIDTH)}
                ELSE array({shard_sql(i, BROADCAST_BLOCK_WIDTH)})
            END"""
            cells = cells.withColumn(join_key, expr(f"explode({key_values_sql})"))
        aliased_indices = alias_as_bigint(
            padded_indices, [f"{side}_{i}" for i in indices]
        )
        return cells.select(
            *pairs.keys, *join_keys, *extents, *aliased_indices, col("v").alias(side)
        )

    left, right = pairs.operands(pack=pack_blocks)
    left = with_join_keys(left, "left", *pairs.extents)
    right = with_join_keys(right, "right", *reversed(pairs.extents))
    joined = left.join(right, [*pairs.keys, *join_keys])
    return pairs.result(_explode_matching_cells(joined, pairs, ndim), rule.extents)


def _explode_matching_cells(
    joined: DataFrame, pairs: OperandPairs, ndim: int
) -> DataFrame:
    """Explode joined blocks into the cell pairs whose indices match on every non-broadcast axis."""
    indices = index_names(ndim)
    operands = dict(zip(SIDES, (pairs.left, pairs.right)))
    cell_arrays = {
        f"_{side}": columnar_to_cells(col(side), tensor.indices)
        for side, tensor in operands.items()
    }
    cells = evaluate_once(joined, **cell_arrays)
    for side, tensor in operands.items():
        offsets = pad_to_rank([f"`{side}`.{i}" for i in tensor.indices], ndim, "0")
        absolute_indices = {
            f"{side}_{i}": expr(f"{side}_{i} + {offset}")
            for i, offset in zip(indices, offsets)
        }
        cells = cells.withColumn(side, explode(f"_{side}")).withColumns(
            absolute_indices
        )
    axes = zip(
        indices, *(pad_to_rank(extents, ndim, "1L") for extents in pairs.extents)
    )
    cells = cells.where(
        all_of_sql(f"({m} != {n} OR left_{i} = right_{i})" for i, m, n in axes)
    )
    # An operand's index is 0 along an axis it is broadcast on, so the result takes the larger index.
    result_indices = alias_as_bigint(
        [f"greatest(left_{i}, right_{i})" for i in indices], indices
    )
    v = struct(*(col(side)["v"].alias(side) for side in SIDES))
    return cells.select(*pairs.keys, *result_indices, v.alias("v"))
