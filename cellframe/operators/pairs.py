"""Operand pairs for binary operations: shape validation and joining cells to their pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from cellframe.operators.frames import union_all
from cellframe.operators.shape_rules import all_of_sql
from cellframe.operators.skew import (
    broadcast_size_sql,
    explode_shards,
    fits_broadcast,
    join_salted,
    join_sharded,
    shard_column,
    prefilter_by_bitmap,
)
from cellframe.sources.storage import checkpoint
from cellframe.tensor import (
    Tensor,
    diagonal_sql,
    extent_names,
    index_names,
    alias_as_bigint,
    shape_sql,
)

SIDES = ("left", "right")

# Above this many pairs per array, a broadcast join would put too much fan-out in the scanning task.
MAX_BROADCAST_USES = 64


@dataclass(frozen=True)
class OperandPairs:
    """The operands of a binary array operation, batched over any number of pairs.

    ``table`` has one row per pair: its ``keys``, plus the keys and extents of both operands,
    prefixed with ``left_`` and ``right_``. Shapes are validated on this table, so the cells of a
    rejected pair are never shuffled. ``is_short`` is set if the table's measured size is small
    enough to broadcast.
    """

    left: Tensor
    right: Tensor
    table: DataFrame
    keys: tuple[str, ...]
    rejections: tuple[DataFrame, ...] = ()
    is_short: bool = False

    @classmethod
    def listed(
        cls, arrays: Tensor, pairs_df: DataFrame, key: str, left_id: str, right_id: str
    ) -> OperandPairs:
        """Pair the arrays of one tensor as listed in ``pairs_df``. An array may be in many pairs."""
        (array_key,) = arrays.keys
        operands = pairs_df.select(
            key, col(left_id).alias("left"), col(right_id).alias("right")
        )
        operand_refs = operands.unpivot(key, list(SIDES), "_side", array_key)
        usage_stats = operand_refs.groupBy(col(array_key).alias("array")).agg(
            count("*").alias("n"),
            F.expr(broadcast_size_sql(operand_refs)).alias("size"),
        )
        size_bytes, max_uses = usage_stats.selectExpr(
            "sum(size)", "max(n) FILTER (WHERE array IS NOT NULL)"
        ).first()
        can_broadcast = (
            fits_broadcast(operand_refs, size_bytes or 0)
            and (max_uses or 0) <= MAX_BROADCAST_USES
        )
        if can_broadcast:
            operand_shapes = union_all(
                [operand_refs, arrays.shapes.join(broadcast(operand_refs), array_key)]
            )
        else:
            operand_shapes = join_salted(
                operand_refs, arrays.shapes, [array_key], [key], "left"
            )
        table = operand_shapes.groupBy(key).agg(
            *(
                F.expr(f"max(if(_side = '{side}', `{name}`, NULL))").alias(
                    f"{side}_{name}"
                )
                for side in SIDES
                for name in (array_key, *arrays.extents)
            )
        )
        return cls(arrays, arrays, table, (key,), arrays.rejections, can_broadcast)

    @classmethod
    def by_key(cls, left: Tensor, right: Tensor) -> OperandPairs:
        """Pair arrays that have equal keys. A tensor without keys is paired with every array."""
        if left.keys and right.keys and left.keys != right.keys:
            raise ValueError(f"keys {left.keys} and {right.keys} differ")
        left_shapes = _operand_shapes(left, "left")
        right_shapes = _operand_shapes(right, "right")
        if left.keys and right.keys:
            table = left_shapes.join(right_shapes, list(left.keys), "full")
        else:
            keyed, unkeyed = (
                (right_shapes, left_shapes)
                if right.keys
                else (left_shapes, right_shapes)
            )
            table = keyed.withColumns(
                {name: unkeyed.select(name).scalar() for name in unkeyed.columns}
            )
        return cls(
            left,
            right,
            table,
            left.keys or right.keys,
            left.rejections + right.rejections,
        )

    @property
    def extents(self) -> tuple[list[str], list[str]]:
        """The extent column names of the left and right operands."""
        return extent_names(self.left.ndim, "left_"), extent_names(
            self.right.ndim, "right_"
        )

    @property
    def complete(self) -> str:
        """A SQL predicate that is true when both operands of a pair exist."""
        return all_of_sql(map(_extents_not_null_sql, self.extents))

    @property
    def rejected(self) -> DataFrame:
        """The pairs rejected so far, with both shapes and a ``reason``."""
        return union_all(
            self.rejections or self.where("false").require("true", "").rejections
        )

    def checkpointed(self) -> OperandPairs:
        """Checkpoint the pair table, which is read for each operand and for the rejection report."""
        return replace(self, table=checkpoint(self.table))

    def with_shapes(self) -> DataFrame:
        """Return the table with ``left_shape`` and ``right_shape`` lists, NULL if missing."""
        shape_exprs = (
            f"if({_extents_not_null_sql(extents)}, {shape_sql(extents)}, NULL) AS {side}_shape"
            for side, extents in zip(SIDES, self.extents)
        )
        return self.table.selectExpr("*", *shape_exprs)

    def greatest(self, *exprs: str) -> list[int]:
        """Return the maximum of each SQL expression over the extents, to plan for actual sizes."""
        max_values = self.table.selectExpr(*(f"max({expr})" for expr in exprs)).first()
        return [value or 0 for value in max_values]

    def where(self, condition: str) -> OperandPairs:
        """Filter pairs by a SQL condition, without recording rejections."""
        return replace(self, table=self.table.where(condition))

    def require(self, condition: str, reason: str) -> OperandPairs:
        """Keep the complete pairs whose extents meet a SQL condition, and reject the others."""
        is_valid = f"{self.complete} AND ({condition})"
        reason_col = when(F.expr(self.complete), reason).otherwise("missing_operand")
        rejected_df = (
            self.with_shapes()
            .where(f"NOT ({is_valid})")
            .withColumn("reason", reason_col)
        )
        rejected_df = rejected_df.drop(*self.extents[0], *self.extents[1])
        return replace(self.where(is_valid), rejections=(*self.rejections, rejected_df))

    def prepared(self, transform: Callable[[Tensor], Tensor]) -> OperandPairs:
        """Apply a shape-preserving transform once per array, however many pairs it is in.

        For listed pairs, arrays that no pair references are dropped first.
        """
        if self.left is not self.right:
            return replace(self, left=transform(self.left), right=transform(self.right))
        arrays = transform(self._used_arrays())
        return replace(self, left=arrays, right=arrays)

    def operands(
        self,
        *,
        keep_copies: bool = False,
        pack: Callable[[Tensor], Tensor] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the left and right cells of every pair, with the pair's keys and both shapes.

        ``keep_copies`` skips deduplication where that avoids a shuffle, for callers that group by
        position anyway. ``pack`` groups the cells into blocks, which are then joined instead.
        """
        if self.left is self.right:
            # Use one join for both sides, so the cells are scanned and shuffled only once.
            needs_shuffle = not self.is_short or (
                self.left.has_copies and not keep_copies
            )
            arrays = self._pruned_arrays() if needs_shuffle or pack else self.left
            both_sides = self._routed(
                pack(arrays) if pack else arrays, SIDES, keep_copies
            )
            operand_dfs = [both_sides.where(f"_side = '{side}'") for side in SIDES]
        else:
            operand_dfs = [
                self._routed(pack(tensor) if pack else tensor, [side], keep_copies)
                for side, tensor in zip(SIDES, (self.left, self.right))
            ]
        return operand_dfs[0].drop("_side"), operand_dfs[1].drop("_side")

    def result(self, cells: DataFrame, extents: Sequence[str]) -> Tensor:
        """Build a tensor from an operation's output cells, with ``extents`` given as SQL."""
        ndim = len(extents)
        shapes = self.table.select(
            *self.keys, *alias_as_bigint(extents, extent_names(ndim))
        )
        rows = cells.select(*self.keys, *index_names(ndim), "v")
        return Tensor(rows, shapes, self.keys, ndim, rejections=self.rejections)

    def _used_shapes(self) -> DataFrame:
        """Return the keys and extents of every operand, when both sides share one tensor."""
        names = [*self.left.keys, *self.left.extents]
        operands = (
            struct(*(col(f"{side}_{n}").alias(n) for n in names)) for side in SIDES
        )
        return self.table.select(inline(array(*operands)))

    def _pruned_arrays(self) -> Tensor:
        """Prune unused arrays from the shared tensor, as far as possible without a shuffle."""
        arrays = self.left
        if arrays.keys == self.keys:
            return arrays
        used_shapes = self._used_shapes()
        if self.is_short:
            return replace(
                arrays,
                rows=arrays.rows.join(broadcast(used_shapes), [*arrays.keys], "semi"),
            )
        return replace(
            arrays, rows=prefilter_by_bitmap(arrays.rows, used_shapes, arrays.keys)
        )

    def _used_arrays(self) -> Tensor:
        """Filter the shared tensor to exactly the cells that at least one pair needs."""
        arrays = self._pruned_arrays()
        if self.is_short or arrays.keys == self.keys:
            return arrays
        cells = arrays.rows.drop(*arrays.extents)
        used_shapes = self._used_shapes().distinct()
        diagonal = diagonal_sql(arrays.indices, arrays.extents)
        return replace(
            arrays, rows=join_sharded(cells, used_shapes, arrays.keys, *diagonal)
        )

    def _routed(
        self, tensor: Tensor, sides: Sequence[str], keep_copies: bool
    ) -> DataFrame:
        """Join cells to the pairs that reference them.

        A small pair table is broadcast. Otherwise the join is sharded to handle large arrays and
        salted to handle arrays that are in many pairs.
        """
        join_keys = [f"_operand_{key}" for key in tensor.keys]
        pair_cols = [*self.keys, *self.extents[0], *self.extents[1]]

        def select_operand_refs(side: str) -> DataFrame:
            _, last_position = diagonal_sql(
                tensor.indices, extent_names(tensor.ndim, f"{side}_")
            )
            return self.table.select(
                *pair_cols,
                *(
                    col(f"{side}_{key}").alias(name)
                    for key, name in zip(tensor.keys, join_keys)
                ),
                lit(side).alias("_side"),
                F.expr(f"{last_position} AS _last"),
            )

        operand_refs = union_all([select_operand_refs(side) for side in sides])

        def join_to_pairs(cells: DataFrame) -> DataFrame:
            key_cols = (
                col(key).alias(name) for key, name in zip(tensor.keys, join_keys)
            )
            cells = cells.select(*key_cols, *tensor.indices, "v")
            if self.is_short:
                return cells.join(broadcast(operand_refs), join_keys)
            position, _ = diagonal_sql(tensor.indices, tensor.extents)
            cells = cells.withColumn("_shard", shard_column(position))
            sharded_refs = operand_refs.withColumn("_shard", explode_shards("_last"))
            if tensor.keys == self.keys:
                return cells.join(sharded_refs, [*join_keys, "_shard"])
            return join_salted(sharded_refs, cells, [*join_keys, "_shard"], self.keys)

        joined = (
            join_to_pairs(tensor.rows)
            if keep_copies and self.is_short
            else tensor.by_blocks(join_to_pairs)
        )
        return joined.select(*pair_cols, "_side", *tensor.indices, "v")


def _extents_not_null_sql(extents: Sequence[str]) -> str:
    return all_of_sql(f"{extent} IS NOT NULL" for extent in extents)


def _operand_shapes(tensor: Tensor, side: str) -> DataFrame:
    prefixed = (
        col(name).alias(f"{side}_{name}") for name in (*tensor.keys, *tensor.extents)
    )
    return tensor.shapes.select(*tensor.keys, *prefixed)
