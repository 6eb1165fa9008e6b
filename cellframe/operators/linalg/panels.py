"""Repeated multiplication with matrices that are large along both axes.

A panel is a vector or narrow matrix, split into pieces aligned with the tiles. It has one row per
piece, holding the matrix's keys and dimensions, the piece's ``start`` offset and its ``block``.
Tiles are partitioned and cached once, and only panels are shuffled after that. Pieces are joined
only to existing tiles and unmatched pieces are dropped, so the cost scales with the stored cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, transform

from cellframe.operators.kernels import Tile, map_blocks
from cellframe.operators.linalg.tiles import (
    BLOCK_SCHEMA,
    Tiling,
    add_blocks,
    triangular_factor,
)
from cellframe.operators.skew import expand_range, join_sharded
from cellframe.session import get_target_parallelism
from cellframe.sources.storage import cached, checkpoint

# Panel pieces are much smaller than tiles, so their reductions can use a larger fan-in.
MAX_PIECES_PER_BATCH = 512
# Tiles below this density are multiplied in sparse form instead of being densified.
SPARSE_DENSITY_THRESHOLD = 0.02


@dataclass(frozen=True)
class PartitionedTiles:
    """Pre-partitioned tiles and their positions, so panel joins do not reshuffle the tiles."""

    tiling: Tiling
    tiles: DataFrame
    corners: DataFrame

    def panel(
        self, axis: int, width: int, value_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Build a panel along ``axis``, filled with ``value_fn(position, column)``."""
        pieces = self.corners.select(
            *self.tiling.by, col(f"i{axis}").alias("start")
        ).distinct()
        block = transform(
            expr(f"sequence(start, least(start + {self.tiling.side}, n{axis}) - 1)"),
            lambda position: array(*(value_fn(position, lit(k)) for k in range(width))),
        )
        return pieces.withColumn("block", block)

    def with_panel(self, panel: DataFrame, axis: int, alias: str) -> PartitionedTiles:
        """Join each tile to the matching piece of a panel along ``axis``, as column ``alias``."""
        group_cols = self.tiling.by
        tile_keys = [*self.tiling.keys, "i0", "i1"]
        pieces = panel.select(
            *group_cols, col("start").alias(f"i{axis}"), col("block").alias(alias)
        )
        shard_args = (
            f"i{1 - axis}",
            f"n{1 - axis} - 1",
            self.tiling.side * MAX_PIECES_PER_BATCH,
        )
        tile_pieces = join_sharded(
            self.corners, pieces, [*group_cols, f"i{axis}"], *shard_args
        )
        joined = self.tiles.join(
            tile_pieces.select(*tile_keys, alias).hint("merge"), tile_keys
        )
        return replace(self, tiles=joined)

    def sum_along(
        self,
        axis: int,
        kernel: Callable,
        input_cols: Sequence[str],
        combine: Callable = add_blocks,
    ) -> DataFrame:
        """Sum a kernel's output blocks along ``axis`` into a checkpointed panel on the other axis."""
        group_cols = self.tiling.by
        other_axis_col = f"i{1 - axis}"
        blocks = map_blocks(
            self.tiles, kernel, input_cols, BLOCK_SCHEMA, [*group_cols, "i0", "i1"]
        )
        summed = self.tiling.fold(
            blocks,
            [*group_cols, other_axis_col],
            f"i{axis}",
            combine,
            MAX_PIECES_PER_BATCH,
        )
        return checkpoint(summed.withColumnRenamed(other_axis_col, "start"))

    def times(self, panel: DataFrame) -> DataFrame:
        """Multiply each matrix by its panel."""
        return self.with_panel(panel, 1, "piece").sum_along(
            1, _multiply_tile, ["tile", "piece"]
        )

    def transposed_times(self, panel: DataFrame) -> DataFrame:
        """Multiply the transpose of each matrix by its panel."""
        return self.with_panel(panel, 0, "piece").sum_along(
            0, _multiply_transposed_tile, ["tile", "piece"]
        )


@contextmanager
def pinned(tiling: Tiling, tiles: DataFrame) -> Iterator[PartitionedTiles]:
    """Repartition, sort and cache ``tiles`` for the duration of the ``with`` block."""
    tile_keys = [*tiling.keys, "i0", "i1"]
    tiles = tiles.repartition(
        get_target_parallelism(tiles.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys)
    with cached(tiles):
        yield PartitionedTiles(tiling, tiles, checkpoint(tiles.drop("tile")))


def to_cells(tiling: Tiling, panel: DataFrame, per_matrix_df: DataFrame) -> DataFrame:
    """Expand ``per_matrix_df`` to one row per column ``i1``, with the panel's value ``v`` or 0."""
    tile_size = tiling.side
    pieces = expand_range(
        per_matrix_df, f"(n1 + {tile_size - 1}) div {tile_size}", "start"
    )
    pieces = pieces.withColumn("start", col("start") * tile_size)
    joined = pieces.join(panel.hint("merge"), [*tiling.by, "start"], "left")
    values = expr(
        f"coalesce(flatten(block), array_repeat(0D, int(least({tile_size}, n1 - start))))"
    )
    cells = joined.select(
        *per_matrix_df.columns, "start", posexplode(values).alias("i1", "v")
    )
    return cells.withColumn("i1", expr("start + i1")).drop("start")


def lengths(tiling: Tiling, panel: DataFrame, alias: str) -> DataFrame:
    """Compute the Euclidean norm of each matrix's panel."""
    sum_squares_sql = "aggregate(flatten(block), 0D, (total, x) -> total + x * x)"
    return panel.groupBy(*tiling.by).agg(
        expr(f"sqrt(sum({sum_squares_sql}))").alias(alias)
    )


def join_per_matrix(
    tiling: Tiling, panel: DataFrame, per_matrix_df: DataFrame
) -> DataFrame:
    """Join each matrix's row in ``per_matrix_df`` to every piece of its panel."""
    return join_sharded(
        panel, per_matrix_df, tiling.by, "start", "greatest(n0, n1) - 1", tiling.side
    )


def compute_r_factor(tiling: Tiling, panel: DataFrame) -> DataFrame:
    """Compute the small R factor of each matrix's panel, returned in the ``block`` column."""
    partial_factors = map_blocks(
        panel, triangular_factor, ["block"], BLOCK_SCHEMA, [*tiling.by, "start"]
    )
    return tiling.fold(partial_factors, tiling.by, "start", triangular_factor)


def right_multiply(
    tiling: Tiling, panel: DataFrame, factors: DataFrame, kernel: Callable
) -> DataFrame:
    """Right-multiply each panel by the result of applying ``kernel`` to its matrix's factor."""
    transforms = map_blocks(factors, kernel, ["block"], BLOCK_SCHEMA, tiling.by)
    joined = join_per_matrix(
        tiling, panel, transforms.withColumnRenamed("block", "mixer")
    )
    return map_blocks(
        joined, np.matmul, ["block", "mixer"], BLOCK_SCHEMA, [*tiling.by, "start"]
    )


def _multiply_tile(tile: Tile, piece: np.ndarray) -> np.ndarray:
    if len(tile.entries) >= SPARSE_DENSITY_THRESHOLD * np.prod(tile.shape):
        return tile.values @ piece
    product = np.zeros((tile.shape[0], piece.shape[1]))
    np.add.at(product, tile.index[0], tile.entries[:, None] * piece[tile.index[1]])
    return product


def _multiply_transposed_tile(tile: Tile, piece: np.ndarray) -> np.ndarray:
    return _multiply_tile(Tile(tile.shape[::-1], tile.index[::-1], tile.entries), piece)
