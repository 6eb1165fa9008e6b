"""Distributed arrays of any size, stored in coordinate format with one row per cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, expr, inline, lit, struct
from pyspark.sql.types import IntegralType

from cellframe.functions.numeric import SPARK_TYPES
from cellframe.operators.frames import collect_distinct, union_all
from cellframe.operators.skew import fits_broadcast, join_sharded

CELLS_PER_BLOCK = 4096


def index_names(ndim: int) -> list[str]:
    """Return the index column names for an array of rank ``ndim``."""
    return [f"i{axis}" for axis in range(ndim)]


def extent_names(ndim: int, prefix: str = "") -> list[str]:
    """Return the extent column names for an array of rank ``ndim``."""
    return [f"{prefix}n{axis}" for axis in range(ndim)]


def block_side(ndim: int, target_cells: int = CELLS_PER_BLOCK) -> int:
    """Return the side length of a block of rank ``ndim`` with about ``target_cells`` cells."""
    return round(target_cells ** (1 / max(ndim, 1)))


def block_to_columnar(block: Column, indices: Sequence[str]) -> Column:
    """Convert a block from :meth:`Tensor.blocks` to a struct with one array per field.

    Indices are encoded as offsets from the block origin, and each offset must be less than 128.
    This layout has about half the shuffle size of an array of structs.
    """

    def encode_offsets(index_col: str) -> Column:
        return F.transform(
            block[index_col], lambda index: (index - col(index_col)).cast("tinyint")
        ).alias(index_col)

    return struct(*map(encode_offsets, indices), block["v"].alias("v"))


def columnar_to_cells(columnar_block: Column, indices: Sequence[str]) -> Column:
    """Zip the output of :func:`block_to_columnar` into an array of cells; indices remain offsets."""
    return arrays_zip(*(columnar_block[name].alias(name) for name in (*indices, "v")))


def size_sql(extents: Sequence[str | int]) -> str:
    """Build a SQL expression for the number of cells in a shape."""
    return "(" + " * ".join(["1L", *(f"({extent})" for extent in extents)]) + ")"


def shape_sql(extents: Sequence[str | int]) -> str:
    """Build a SQL expression for a shape as an ``array<bigint>``."""
    return f"cast(array({', '.join(map(str, extents))}) AS array<bigint>)"


def unravel_sql(offset: str, extents: Sequence[str | int]) -> list[str]:
    """Build SQL expressions that convert a row-major offset into one index per axis."""
    return [
        f"({offset}) div {size_sql(extents[axis + 1 :])} % ({extent})"
        for axis, extent in enumerate(extents)
    ]


def alias_as_bigint(
    expressions: Sequence[str | int], names: Sequence[str]
) -> list[Column]:
    """Cast SQL expressions to ``bigint`` and alias them with the given names."""
    pairs = zip(expressions, names, strict=True)
    return [expr(f"bigint({sql}) AS {name}") for sql, name in pairs]


@dataclass(frozen=True)
class Tensor:
    """A collection of arrays of the same rank, identified by ``keys``, each with its own shape.

    ``rows`` contains the keys, the 0-based indices ``i0, i1, ...`` and the value ``v``. A position
    with no row is a missing cell. ``shapes`` contains the keys and the extents ``n0, n1, ...``. It
    has one row per array, so it stays distributed and is never collected to the driver.

    Operators defer the two steps that require a shuffle until they are needed:

    * Deduplication: ``rows`` may contain duplicates while ``has_copies`` is set. :attr:`cells`
      never does.
    * Joining shapes: ``rows`` gains the extent columns in :meth:`shaped` and keeps them afterwards.

    An array whose shape is invalid for an operation is quarantined in :attr:`rejected`, so one bad
    array does not fail a job that processes billions.
    """

    rows: DataFrame
    shapes: DataFrame
    keys: tuple[str, ...]
    ndim: int
    has_copies: bool = False
    rejections: tuple[DataFrame, ...] = ()

    @classmethod
    def from_cells(cls, cells_df: DataFrame, keys: Sequence[str], ndim: int) -> Tensor:
        """Create a tensor from cells that may contain duplicates. NULL values count as missing.

        Each extent is inferred as the maximum index on its axis plus one.
        """
        indices = index_names(ndim)
        rows_df = cells_df.where("v IS NOT NULL").select(
            *keys, *alias_as_bigint(indices, indices), "v"
        )
        extents = alias_as_bigint(
            [f"coalesce(max({i}) + 1, 0)" for i in indices], extent_names(ndim)
        )
        return cls(
            rows_df,
            rows_df.groupBy(*keys).agg(*extents),
            tuple(keys),
            ndim,
            has_copies=True,
        )

    @property
    def indices(self) -> list[str]:
        """The names of the index columns."""
        return index_names(self.ndim)

    @property
    def extents(self) -> list[str]:
        """The names of the extent columns."""
        return extent_names(self.ndim)

    @property
    def size(self) -> str:
        """SQL expression for the number of positions in an array."""
        return size_sql(self.extents)

    @property
    def offset(self) -> str:
        """SQL expression for the row-major offset of a cell. Requires :meth:`shaped` rows."""
        terms = (
            f"{i} * {size_sql(self.extents[k + 1 :])}"
            for k, i in enumerate(self.indices)
        )
        return "(" + " + ".join(["0L", *terms]) + ")"

    @property
    def dtype(self) -> str:
        """The element type as an array dtype name, falling back to the Spark type name."""
        spark_type = self.rows.schema["v"].dataType.simpleString()
        return {sql_type: name for name, sql_type in SPARK_TYPES.items()}.get(
            spark_type, spark_type
        )

    @property
    def is_integer(self) -> bool:
        """Whether the values are integers of any width."""
        return isinstance(self.rows.schema["v"].dataType, IntegralType)

    @property
    def cells(self) -> DataFrame:
        """The deduplicated cells, with the keys, indices and ``v``."""
        cells_df = self.rows.select(*self.keys, *self.indices, "v")
        return (
            cells_df.dropDuplicates([*self.keys, *self.indices])
            if self.has_copies
            else cells_df
        )

    @property
    def rejected(self) -> DataFrame:
        """The arrays rejected by upstream operations, with their shapes and a ``reason``."""
        return union_all(self.rejections or [self._report("false", "")])

    def axis(self, axis: int) -> int:
        """Validate and normalize an axis number. Negative values count from the end."""
        if not -self.ndim <= axis < self.ndim:
            raise ValueError(f"axis {axis} is out of range for rank {self.ndim}")
        return axis % self.ndim

    def map(self, func: Callable[[Column], Column]) -> Tensor:
        """Apply a deterministic function to every value. Pandas UDFs are supported."""
        return replace(self, rows=self.rows.withColumn("v", func(col("v"))))

    def join_cells(
        self, per_array_df: DataFrame, size_bytes: int | None = None
    ) -> DataFrame:
        """Join each cell to its row in ``per_array_df``, which must have the keys and extents.

        Uses a broadcast join if ``size_bytes`` is known and small enough. Otherwise, large arrays
        are sharded for the join.
        """
        if (
            self.keys
            and size_bytes is not None
            and fits_broadcast(per_array_df, size_bytes)
        ):
            return self.by_blocks(
                lambda df: df.join(broadcast(per_array_df), list(self.keys))
            )
        shard_exprs = diagonal_sql(self.indices, self.extents)
        return self.by_blocks(
            lambda df: join_sharded(df, per_array_df, self.keys, *shard_exprs)
        )

    def by_blocks(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Like :attr:`cells`, but deduplicate within bounded blocks of adjacent cells.

        Adjacent cells stay in the same partition, so a downstream aggregation can combine them
        map-side before its shuffle. ``transform`` may join on the keys. It receives each block as a
        single cell indexed by the block origin, so it processes far fewer rows.
        """
        if not (self.has_copies and self.ndim):
            return transform(self.cells)
        blocks_df = transform(self.blocks(block_side(self.ndim)).rows)
        return blocks_df.select(
            *blocks_df.drop(*self.indices, "v").columns, inline("v")
        )

    def blocks(self, side_length: int) -> Tensor:
        """Group cells into blocks of ``side_length`` positions along each axis.

        Each block becomes one cell at the block origin. Its value is an array with the indices and
        ``v`` of the block's deduplicated cells.
        """
        origin = alias_as_bigint(
            [f"{i} - {i} % {side_length}" for i in self.indices], self.indices
        )
        blocks_df = collect_distinct(
            self.rows, [*self.keys, *origin], struct(*self.indices, "v"), "v"
        )
        return replace(self, rows=blocks_df, has_copies=False)

    def shaped(self) -> Tensor:
        """Return the tensor with each array's extents joined onto its rows."""
        if self._is_shaped:
            return self
        return replace(self, rows=self.join_cells(self.shapes), has_copies=False)

    def require(self, condition: str, reason: str) -> Tensor:
        """Keep the arrays whose extents satisfy a SQL condition and reject the rest."""
        filtered = self.require_shapes(condition, reason)
        if self._is_shaped:
            return replace(filtered, rows=self.rows.where(condition))
        return filtered.shaped()

    def require_shapes(self, condition: str, reason: str) -> Tensor:
        """Like :meth:`require`, but skip the join. The caller must drop the rejected cells."""
        rejected_df = self._report(f"NOT ({condition})", reason)
        return replace(
            self,
            shapes=self.shapes.where(condition),
            rejections=(*self.rejections, rejected_df),
        )

    def reindex(
        self,
        indices: Sequence[str | int],
        extents: Sequence[str | int],
        rows_df: DataFrame | None = None,
    ) -> Tensor:
        """Map cells to new indices and extents, given as SQL expressions over the current ones.

        ``rows_df`` overrides the tensor's rows, for callers that have filtered or replicated them.
        """
        ndim = len(indices)
        new_extents = alias_as_bigint(extents, extent_names(ndim))
        reindexed_df = (self.rows if rows_df is None else rows_df).select(
            *self.keys,
            *alias_as_bigint(indices, index_names(ndim)),
            "v",
            *(new_extents if self._is_shaped else []),
        )
        shapes_df = self.shapes.select(*self.keys, *new_extents)
        return replace(self, rows=reindexed_df, shapes=shapes_df, ndim=ndim)

    @property
    def _is_shaped(self) -> bool:
        return set(self.extents) <= set(self.rows.columns)

    def _report(self, condition: str, reason: str) -> DataFrame:
        shape = expr(shape_sql(self.extents)).alias("shape")
        return self.shapes.where(condition).select(
            *self.keys, shape, lit(reason).alias("reason")
        )


def diagonal_sql(indices: Sequence[str], extents: Sequence[str]) -> tuple[str, str]:
    """Build SQL expressions for the sum of a cell's indices and the maximum such sum in a shape.

    This sum works as a shard key for tall, wide and square arrays alike.
    """
    return " + ".join(["0L", *indices]), " + ".join([f"-{len(extents)}L", *extents])
