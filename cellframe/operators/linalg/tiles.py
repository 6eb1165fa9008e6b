"""Split matrices into tiles, join tiles, and reduce per-tile results.

A tile DataFrame contains the key columns, the matrix dimensions ``n0, n1``, the indices ``i0, i1``
of the tile's top-left corner, and a ``tile`` struct with its height, width and cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cellframe.operators.frames import collect_distinct, union_all
from cellframe.operators.kernels import map_blocks
from cellframe.operators.ordered import collect_ordered_list
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.skew import (
    explode_shards,
    expand_range,
    join_sharded,
    shard_column,
    shard_sql,
    with_group_aggregates,
)
from cellframe.sources.storage import checkpoint, checkpoint_and_measure
from cellframe.tensor import Tensor, alias_as_bigint

# A dense tile of doubles takes 2 MB, and each reduction step holds FAN_IN such blocks in memory.
TILE_SIDE = 512
FAN_IN = 20
TILES_PER_BAND = 4

BLOCK_SCHEMA = "block array<array<double>>"


def to_tiles(matrices: Tensor, side: int, *, keep_empty: bool = False) -> DataFrame:
    """Split matrices into tiles of doubles.

    Empty tiles, other than each matrix's first tile, are omitted unless ``keep_empty`` is set.
    """
    if matrices.ndim != 2:
        raise ValueError(f"expected matrices, got rank {matrices.ndim}")
    keys = matrices.keys
    if not keep_empty:
        placeholders = matrices.shapes.select(
            *keys, *alias_as_bigint([0, 0], ["i0", "i1"])
        )
        packed = _packed(union_all([matrices.rows, placeholders]), keys, side, "double")
        with_shapes = join_sharded(
            packed, matrices.shapes, keys, "i0 + i1", "n0 + n1 - 2", side
        )
        return _build_tile_column(with_shapes, side)
    grid_rows, grid_cols = (
        f"(({n} + {side - 1}) div {side})" for n in matrices.extents
    )
    offset_cols = alias_as_bigint(
        [f"_tile div {grid_cols} * {side}", f"_tile % {grid_cols} * {side}"],
        ["i0", "i1"],
    )
    num_tiles = f"{grid_rows} * {grid_cols}"
    single_tile = matrices.shapes.where(f"{num_tiles} = 1").withColumn(
        "_tile", expr("0L")
    )
    multi_tile = expand_range(
        matrices.shapes.where(f"{num_tiles} > 1"), num_tiles, "_tile"
    )
    grid = single_tile.unionByName(multi_tile).select(*keys, "n0", "n1", *offset_cols)
    packed = _packed(matrices.rows, keys, side, "double")
    return _build_tile_column(
        grid.join(packed.hint("merge"), [*keys, "i0", "i1"], "left"), side
    )


def operand_tiles(
    pairs: OperandPairs, side: int, spark_type: str = "double"
) -> list[DataFrame]:
    """Return the left and right operand tiles of every pair, each with both operands' shapes."""

    def pack_operand(matrices: Tensor) -> Tensor:
        packed = checkpoint(_packed(matrices.rows, matrices.keys, side, spark_type))
        return replace(matrices, rows=packed, has_copies=False)

    return [
        _build_tile_column(
            packed.select("*", *alias_as_bigint(extents, ["n0", "n1"])), side
        )
        for packed, extents in zip(
            pairs.prepared(pack_operand).operands(), pairs.extents
        )
    ]


def transposed(tiles: DataFrame, condition: str = "true") -> DataFrame:
    """Transpose the matrices that match a SQL condition and flag them in the ``flipped`` column."""
    swapped = {
        "n0": "n1",
        "n1": "n0",
        "i0": "i1",
        "i1": "i0",
        "tile": _tile_sql("tile.width", "tile.height", "tile.c", "tile.r", "tile.v"),
    }
    return tiles.withColumn("flipped", expr(condition)).withColumns(
        {
            name: expr(f"if(flipped, {swapped_sql}, {name})")
            for name, swapped_sql in swapped.items()
        }
    )


def transpose_wide_matrices(tiles: DataFrame) -> DataFrame:
    """Transpose the matrices that have more columns than rows."""
    return transposed(tiles, "n1 > n0")


def join_tiles_on_rows(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    width_cols: tuple[str, str],
    side: int,
    *,
    upper: bool = False,
) -> DataFrame:
    """Join tiles that cover the same rows, returning the keys and ``i0, j, k, left, right``.

    ``j`` and ``k`` are the column offsets of the two tiles, and ``width_cols`` names the columns
    holding the two matrix widths. Each tile is replicated once per column band of the other matrix.
    This limits each join key to a few tiles per side, so no task receives an entire row or column
    of tiles. Set ``upper`` for a self-join to replicate tiles only as needed for ``j <= k``.
    """
    band_width = side * TILES_PER_BAND

    def replicate(
        tiles: DataFrame, alias: str, own_index: str, other_index: str, other_width: str
    ) -> DataFrame:
        last_col = f"({other_width} - 1)"
        replicated = tiles.withColumn(f"_{own_index}", shard_column("i1", band_width))
        replicated = replicated.withColumn(
            f"_{other_index}", explode_shards(last_col, band_width)
        )
        if upper:
            # Once shard IDs wrap around, they no longer follow column order and cannot be pruned.
            replicated = replicated.where(
                f"_j <= _k OR {shard_sql(last_col, band_width)} < {last_col} div {band_width}"
            )
        return replicated.select(
            *join_keys,
            "i0",
            tiles.i1.alias(own_index),
            tiles.tile.alias(alias),
            "_j",
            "_k",
        )

    left = replicate(left, "left", "j", "k", width_cols[1])
    right = replicate(right, "right", "k", "j", width_cols[0])
    joined = left.join(right.hint("merge"), [*join_keys, "i0", "_j", "_k"]).drop(
        "_j", "_k"
    )
    return joined.where("j <= k") if upper else joined


def tree_reduce_blocks(
    blocks: DataFrame,
    group_cols: Sequence[str],
    offset_col: str,
    extent: int,
    side: int,
    combine: Callable,
    fan_in: int = FAN_IN,
    lists: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Tree-reduce each group to a single row, combining up to ``fan_in`` rows at a time.

    ``offset_col`` holds each tile's offset on an axis no longer than ``extent``. ``combine``
    receives one argument per column of the DDL schema ``lists``, holding the rows' values
    concatenated in a deterministic order, followed by the number of rows being combined.
    """
    value_cols = StructType.fromDDL(lists).names
    blocks = blocks.withColumn("_place", expr(f"{offset_col} div {side}"))
    num_blocks = math.ceil(extent / side)
    while num_blocks > 1:
        num_blocks = math.ceil(num_blocks / fan_in)
        stacked = blocks.groupBy(
            *group_cols, expr(f"_place div {fan_in} AS _place")
        ).agg(
            *(
                flatten(collect_ordered_list(col(name), ["_place"])).alias(name)
                for name in value_cols
            ),
            count("*").alias("_parts"),
        )
        blocks = map_blocks(
            stacked, combine, [*value_cols, "_parts"], lists, [*group_cols, "_place"]
        )
    return blocks.select(*group_cols, *value_cols)


def add_blocks(stack: np.ndarray, parts: int) -> np.ndarray:
    """Return the element-wise sum of vertically stacked blocks of the same shape."""
    return stack.reshape(parts, -1, stack.shape[1]).sum(axis=0)


def triangular_factor(stack: np.ndarray, parts: int = 1) -> np.ndarray:
    """Return the R factor of the QR decomposition of vertically stacked blocks.

    The size of R is bounded by the column count, yet it preserves all column inner products. Using
    it in a tree reduction (TSQR) shrinks a tall matrix without squaring its condition number
    (Demmel et al., 2012).
    """
    return np.linalg.qr(stack, mode="r")


@dataclass(frozen=True)
class Tiling:
    """The checkpointed tiles of a tensor, classified by matrix size.

    ``longest`` is the largest dimension of any matrix. Together with the flags, it lets callers
    omit query plan branches for size classes that do not occur.
    """

    tiles: DataFrame
    keys: tuple[str, ...]
    side: int
    longest: int
    any_large: bool
    any_rejoined: bool

    @classmethod
    def of(
        cls,
        matrices: Tensor,
        side: int,
        *,
        iterative: bool = False,
        keep_empty: bool = False,
    ) -> Tiling:
        """Split ``matrices`` into tiles and checkpoint the result.

        Each iteration over a large matrix requires a shuffle, so with ``iterative`` set, matrices
        that span only a few tiles along each axis are merged back into a single tile.
        """
        merge_threshold = side * (TILES_PER_BAND if iterative else 1)
        size_class = f"""CASE
            WHEN greatest(n0, n1) <= {side} THEN 'single'
            WHEN least(n0, n1) <= {side} THEN 'thin'
            WHEN greatest(n0, n1) <= {merge_threshold} THEN 'rejoined'
            ELSE 'large'
        END"""
        tiles, stats = checkpoint_and_measure(
            to_tiles(matrices, side, keep_empty=keep_empty).withColumn(
                "_size", expr(size_class)
            ),
            "max(greatest(n0, n1))",
            "bool_or(_size = 'large')",
            "bool_or(_size = 'rejoined')",
        )
        return cls(tiles, matrices.keys, side, *stats)

    @property
    def by(self) -> list[str]:
        """The grouping columns shared by all tiles of a matrix."""
        return [*self.keys, "n0", "n1"]

    @property
    def whole(self) -> DataFrame:
        """The matrices that fit in one kernel call, each as a single tile."""
        single_tile = self.tiles.where("_size = 'single'")
        if not self.any_rejoined:
            return single_tile
        return union_all(
            [
                single_tile,
                _merge_tile_parts(self.tiles.where("_size = 'rejoined'"), self.by),
            ]
        )

    @property
    def thin(self) -> DataFrame:
        """The matrices that span multiple tiles along exactly one axis."""
        return self.tiles.where("_size = 'thin'")

    @property
    def large(self) -> DataFrame:
        """The matrices that remain split into multiple tiles along both axes."""
        return self.tiles.where("_size = 'large'")

    @property
    def any_split(self) -> bool:
        """Whether any matrix has more than one tile."""
        return self.longest > self.side

    def normalized(self, tiles: DataFrame) -> DataFrame:
        """Divide each matrix by ``unit``, a power of two near its maximum absolute value.

        This scaling is exact and prevents overflow or underflow when squaring extreme values.
        """
        max_abs_sql = "max(greatest(array_max(tile.v), -array_min(tile.v)))"
        scale_agg = {
            "unit": expr(
                f"pow(2, least(coalesce(floor(log2({max_abs_sql})), 0), 1023))"
            )
        }
        with_scale = with_group_aggregates(
            tiles, self.by, "i0 + i1", scale_agg, self.side
        )
        scaled = transform("tile.v", lambda v: v / col("unit"))
        return with_scale.withColumn("tile", col("tile").withField("v", scaled))

    def fold(
        self,
        blocks: DataFrame,
        group_cols: Sequence[str],
        offset_col: str,
        combine: Callable[[np.ndarray, int], np.ndarray],
        fan_in: int = FAN_IN,
    ) -> DataFrame:
        """Tree-reduce the per-tile blocks along one axis of each matrix."""
        return tree_reduce_blocks(
            blocks, group_cols, offset_col, self.longest, self.side, combine, fan_in
        )


def _packed(
    cells: DataFrame, group_cols: Sequence[str], side: int, spark_type: str
) -> DataFrame:
    """Collect each tile's cells into an array ``v``, with indices relative to the tile's offset."""
    offset_cols = alias_as_bigint(
        [f"i0 - i0 % {side}", f"i1 - i1 % {side}"], ["i0", "i1"]
    )
    entry_sql = f"struct(smallint(i0 % {side}) AS r, smallint(i1 % {side}) AS c, {spark_type}(v) AS v)"
    return collect_distinct(
        cells, [*group_cols, *offset_cols], when(isnotnull("v"), expr(entry_sql)), "v"
    )


def _build_tile_column(packed: DataFrame, side: int) -> DataFrame:
    extents = [f"int(least({side}, n{axis} - i{axis}))" for axis in (0, 1)]
    coo_arrays = [f"coalesce(v.{field}, array())" for field in "rcv"]
    return packed.withColumn("tile", expr(_tile_sql(*extents, *coo_arrays))).drop("v")


def _merge_tile_parts(tiles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    grouped = tiles.groupBy(*group_cols).agg(
        collect_list(struct("i0", "i1", "tile")).alias("_parts")
    )
    rows, columns = (
        f"flatten(transform(_parts, p -> transform(p.tile.{index_field}, k -> smallint(p.{offset_col} + k))))"
        for index_field, offset_col in [("r", "i0"), ("c", "i1")]
    )
    tile = _tile_sql("int(n0)", "int(n1)", rows, columns, "flatten(_parts.tile.v)")
    return grouped.select(
        *group_cols, *alias_as_bigint([0, 0], ["i0", "i1"]), expr(tile).alias("tile")
    )


def _tile_sql(height: str, width: str, rows: str, columns: str, values: str) -> str:
    """Build SQL for a tile struct: its size and its cells as COO row, column and value arrays."""
    return f"struct({height} AS height, {width} AS width, {rows} AS r, {columns} AS c, {values} AS v)"
