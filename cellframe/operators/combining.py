"""Concatenate arrays along an existing axis or stack them along a new one."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellframe.operators.frames import union_all
from cellframe.operators.ordered import with_row_number, with_running_aggregates
from cellframe.operators.pairs import OperandPairs
from cellframe.operators.shape_rules import concatenation_rule, equal_rule
from cellframe.operators.skew import MeasuredLookup
from cellframe.tensor import Tensor, extent_names, index_names, alias_as_bigint


def concatenate_pairs(pairs: OperandPairs, axis: int | str = 0) -> Tensor:
    """Append each pair's right array to its left array. ``axis`` may name a key column of the pairs."""
    if isinstance(axis, int):
        axis = pairs.left.axis(axis)
    rule = concatenation_rule(*pairs.extents, axis)
    pairs = pairs.require(rule.fits, rule.reason)
    left, right = pairs.operands()
    shifted_indices = {
        i: expr(f"{i} + if({axis} = {k}, {extent}, 0)")
        for k, (i, extent) in enumerate(zip(pairs.left.indices, pairs.extents[0]))
    }
    return pairs.result(
        left.unionByName(right.withColumns(shifted_indices)), rule.extents
    )


def stack_pairs(pairs: OperandPairs) -> Tensor:
    """Stack the two arrays of each pair along a new leading axis; their shapes must match."""
    rule = equal_rule(*pairs.extents)
    pairs = pairs.require(rule.fits, rule.reason)
    index_cols = index_names(pairs.left.ndim + 1)
    layers = [
        cells.select(
            *pairs.keys, *alias_as_bigint([layer, *pairs.left.indices], index_cols), "v"
        )
        for layer, cells in enumerate(pairs.operands())
    ]
    return pairs.result(union_all(layers), ["2", *rule.extents])


def concatenate(tensors: Sequence[Tensor], axis: int = 0) -> Tensor:
    """Concatenate the arrays with equal keys along an axis; their other extents must match."""
    return reduce(
        lambda a, b: concatenate_pairs(OperandPairs.by_key(a, b), axis), tensors
    )


def stack(tensors: Sequence[Tensor]) -> Tensor:
    """Stack the arrays with equal keys along a new leading axis; their shapes must match."""
    return concatenate([t.reindex([0, *t.indices], [1, *t.extents]) for t in tensors])


def stack_along_key(tensor: Tensor, key: str) -> Tensor:
    """Convert a 0-based integer key, such as a time step, into a new leading axis.

    Gaps in the key and positions outside the smaller arrays become missing cells.
    """
    keys = tuple(name for name in tensor.keys if name != key)
    ndim = tensor.ndim + 1
    rows = tensor.rows.select(
        *keys, *alias_as_bigint([f"`{key}`", *tensor.indices], index_names(ndim)), "v"
    )
    extents = [f"max(`{key}`) + 1", *(f"max({extent})" for extent in tensor.extents)]
    shapes = tensor.shapes.groupBy(*keys).agg(
        *alias_as_bigint(extents, extent_names(ndim))
    )
    return replace(tensor, rows=rows, shapes=shapes, keys=keys, ndim=ndim)


def stack_by_shape(tensor: Tensor) -> DataFrame:
    """Stack same-shape arrays by ascending key, returning the cells with extents and ``layer``."""
    shapes, _, size = MeasuredLookup.of(tensor.shapes)
    return tensor.join_cells(
        with_row_number(shapes, tensor.extents, tensor.keys, "layer"), size
    )


def concatenate_flattened(tensor: Tensor) -> DataFrame:
    """Flatten all arrays and concatenate them by ascending key, returning ``pos, keys, flat, v``.

    ``flat`` is a cell's offset in its own array and ``pos`` is its offset in the concatenated
    vector. Only the shapes table is sorted, not the cells.
    """
    shapes, _, size = MeasuredLookup.of(tensor.shapes)
    end_offsets = with_running_aggregates(
        shapes, [], tensor.keys, sums={"_end": expr(tensor.size)}
    )
    pos, flat = alias_as_bigint(
        [f"_end - {tensor.size} + {tensor.offset}", tensor.offset], ["pos", "flat"]
    )
    return tensor.join_cells(end_offsets, size).select(pos, *tensor.keys, flat, "v")
