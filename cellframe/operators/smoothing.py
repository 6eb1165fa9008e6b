"""Neighbourhood mean smoothing (box filter) for tensors."""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cellframe.functions.numeric import is_finite
from cellframe.operators.skew import SHARD_WIDTH, shard_column
from cellframe.session import get_target_parallelism
from cellframe.tensor import (
    Tensor,
    columnar_to_cells,
    block_to_columnar,
    block_side,
    diagonal_sql,
    alias_as_bigint,
)

# The join and the partial and final aggregations all run in one task, so give each task fewer cells.
TASKS_PER_PARTITION = 4


def neighbourhood_means(tensor: Tensor) -> Tensor:
    """Average the finite cells within one step of each position along every axis.

    Each value is a struct of the ``mean``, the number of ``cells`` averaged, and a ``filled`` flag
    that is set when the position had no finite value of its own. Edges are neither padded nor
    wrapped. Each block is colocated with its halo cells, so the aggregation needs no extra shuffle.
    """
    block_size = min(block_side(tensor.ndim), SHARD_WIDTH)
    corner_cols = [f"_corner_{i}" for i in tensor.indices]
    cells = _cells_by_shard(
        _with_halo_cells(tensor.blocks(block_size), block_size), corner_cols
    )
    cells = cells.where(is_finite(col("v"))).withColumn("_moved", lit(False))
    for i, n, corner in zip(tensor.indices, tensor.extents, corner_cols):
        neighbour_indices = expr(f"explode(array({i} - 1, {i}, {i} + 1))")
        in_block = f"_place >= 0 AND _place < least({block_size}, {n} - {corner})"
        updates = {
            "_moved": expr(f"_moved OR _place != {i}"),
            i: expr(f"{corner} + _place"),
        }
        cells = (
            cells.withColumn("_place", neighbour_indices)
            .where(in_block)
            .withColumns(updates)
            .drop("_place")
        )

    # If the sum overflows, fall back to averaging scaled-down values.
    scale = 4.0**tensor.ndim
    max_float = lit(sys.float_info.max)
    safe_mean = greatest(least(avg(col("v") / scale) * scale, max_float), -max_float)
    stats = struct(
        when(is_finite(avg("v")), avg("v")).otherwise(safe_mean).alias("mean"),
        count("*").alias("cells"),
        bool_and("_moved").alias("filled"),
    )
    means = cells.groupBy(*tensor.keys, "_shard", *tensor.indices).agg(stats.alias("v"))
    return replace(tensor, rows=means.drop("_shard"), has_copies=False)


def _with_halo_cells(blocks: Tensor, block_size: int) -> Tensor:
    """Replicate each block's boundary cells to the adjacent blocks, keyed by block corner."""
    rows = blocks.rows
    for i in blocks.indices:
        first = f"(array_min(v.{i}) - 1) div {block_size}"
        last = f"(array_max(v.{i}) + 1) div {block_size}"
        target_corners = expr(
            f"explode(sequence({first} * {block_size}, {last} * {block_size}, {block_size}))"
        )
        halo_cells = (
            f"filter(v, cell -> cell.{i} IN (_corner - 1, _corner + {block_size}))"
        )
        updates = {"v": expr(f"if(_corner = {i}, v, {halo_cells})"), i: col("_corner")}
        rows = (
            rows.withColumn("_corner", target_corners)
            .withColumns(updates)
            .drop("_corner")
        )
    return replace(blocks, rows=rows)


def _cells_by_shard(blocks: Tensor, corner_cols: list[str]) -> DataFrame:
    """Explode blocks into cells with their extents and with indices relative to ``corner_cols``.

    The result is partitioned by the keys and ``_shard``, as required by the join with the shapes.
    Any later grouping that includes those columns reuses the same shuffle.
    """
    diagonal, _ = diagonal_sql(blocks.indices, blocks.extents)
    shard = shard_column(diagonal)
    num_tasks = TASKS_PER_PARTITION * get_target_parallelism(blocks.rows.sparkSession)
    rows = blocks.map(lambda block: block_to_columnar(block, blocks.indices)).rows
    shaped = replace(
        blocks, rows=rows.repartition(num_tasks, *blocks.keys, shard)
    ).shaped()
    return shaped.rows.select(
        *blocks.keys,
        *blocks.extents,
        shard.alias("_shard"),
        *alias_as_bigint(blocks.indices, corner_cols),
        inline(columnar_to_cells(col("v"), blocks.indices)),
    )
