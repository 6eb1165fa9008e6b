"""NumPy-style tensor API: ``a[a > 3]``, ``a @ b.T``, ``a * [10, 20, 30]``, ``a.max(axis=0)``.

Each expression uses the tensor operators to build one Spark plan for all arrays in the tensor.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellframe.functions import numeric
from cellframe.operators import (
    combining,
    creation,
    elementwise,
    indexing,
    nesting,
    reduction,
    reshaping,
)
from cellframe.operators.alignment import filter_by_mask
from cellframe.operators.linalg.products import matmul
from cellframe.operators.pairs import OperandPairs
from cellframe.sources.literals import tensor_from_stored
from cellframe.tensor import Tensor, extent_names, alias_as_bigint


def _make_binary_operator(
    func: Callable[[Column, Column], Column],
) -> Callable[[Array, Operand], Array]:
    def method(self: Array, other: Operand) -> Array:
        other = self._operand(other)
        if other.source is self.source:
            return Array(self.source, func(self.value, other.value))
        return Array(elementwise.combine(func, self.tensor, other.tensor))

    return method


def _make_comparison_operator(op: str) -> Callable[[Array, Operand], Array]:
    return _make_binary_operator(lambda a, b: numeric.compare(a, op, b))


@dataclass(frozen=True, eq=False)
class Array:
    """A tensor wrapper with NumPy-style operators that accept arrays, lists or scalars.

    ``value`` is an expression evaluated on each cell of ``source``. Arrays that share a source are
    already aligned and need no join: ``a * a - a`` is one projection and ``a[a > 3]`` one filter.
    """

    source: Tensor
    value: Column = field(default_factory=lambda: col("v"))

    @classmethod
    def from_cells(cls, cells_df: DataFrame, keys: Sequence[str], ndim: int) -> Array:
        """Create arrays from a DataFrame with one row per cell: keys, ``i0, i1, ...`` and ``v``."""
        return cls(Tensor.from_cells(cells_df, keys, ndim))

    @classmethod
    def from_nested(cls, df: DataFrame, column: str, keys: Sequence[str]) -> Array:
        """Create arrays from a column of nested lists, with one array per row."""
        return cls(nesting.from_nested(df, column, keys))

    @classmethod
    def from_stored(cls, stored_df: DataFrame, dtype: str, ndim: int) -> Array:
        """Load the arrays of the given dtype and rank from the ``array_ingest`` output table."""
        return cls(tensor_from_stored(stored_df, ["array_id"], dtype, ndim))

    @classmethod
    def constant(cls, spark: SparkSession, values: list) -> Array:
        """Create a small array without keys, such as weights to apply to every array in a table."""
        return cls.from_nested(
            spark.createDataFrame(pa.table({"v": [values]})), "v", []
        )

    @classmethod
    def zeros(cls, spark: SparkSession, *shape: int) -> Array:
        """Create a single array of any size, filled with 0.0."""
        return cls(creation.zeros(_create_shape_df(spark, shape), []))

    @classmethod
    def ones(cls, spark: SparkSession, *shape: int) -> Array:
        """Create a single array of any size, filled with 1.0."""
        return cls(creation.ones(_create_shape_df(spark, shape), []))

    @classmethod
    def uniform(
        cls,
        spark: SparkSession,
        *shape: int,
        seed: int,
        low: float = 0.0,
        high: float = 1.0,
    ) -> Array:
        """Create a single array of any size with deterministic samples from ``[low, high)``."""
        return cls(
            creation.random_uniform(_create_shape_df(spark, shape), [], seed, low, high)
        )

    @classmethod
    def arange(
        cls, spark: SparkSession, start: float, stop: float, step: float = 1
    ) -> Array:
        """Create a vector of evenly spaced values, excluding ``stop``."""
        return cls(creation.arange(spark.range(1), [], lit(start), lit(stop), step))

    @property
    def tensor(self) -> Tensor:
        """The array as a tensor, for use with the operators."""
        return self.source.map(lambda _: self.value)

    @property
    def cells(self) -> DataFrame:
        """A DataFrame with one row per cell: keys, indices and ``v``."""
        return self.tensor.cells

    @property
    def rejected(self) -> DataFrame:
        """The arrays whose shapes are incompatible with the expression, with a ``reason``."""
        return self.tensor.rejected

    def checked(self) -> Array:
        """Return ``self``, or raise ``ValueError`` if any upstream operation rejected an array."""
        if (rejected_row := self.rejected.first()) is not None:
            details = {
                name: value
                for name, value in rejected_row.asDict().items()
                if value is not None
            }
            raise ValueError(f"an array was rejected: {details}")
        return self

    def describe(self) -> DataFrame:
        """Return the rank, dtype, shape and size of each array."""
        return reduction.describe(self.tensor)

    def to_nested(self, keep_axes: int = 0) -> DataFrame:
        """Collect all axes except the first ``keep_axes`` into nested lists in ``v``."""
        return nesting.to_nested(self.tensor, keep_axes)

    __add__ = __radd__ = _make_binary_operator(operator.add)
    __mul__ = __rmul__ = _make_binary_operator(operator.mul)
    __sub__ = _make_binary_operator(operator.sub)
    __rsub__ = _make_binary_operator(lambda a, b: b - a)
    __and__ = __rand__ = _make_binary_operator(operator.and_)
    __or__ = __ror__ = _make_binary_operator(operator.or_)
    __lt__, __le__, __gt__, __ge__ = map(
        _make_comparison_operator, ("<", "<=", ">", ">=")
    )
    __eq__, __ne__ = map(_make_comparison_operator, ("==", "!="))

    def __invert__(self) -> Array:
        return self.map(operator.invert)

    def __neg__(self) -> Array:
        return self.map(operator.neg)

    def __pow__(self, exponent: float) -> Array:
        if isinstance(exponent, int) and self.tensor.is_integer:
            return self.map(lambda v: numeric.integer_power(v, exponent))
        return self.map(lambda v: F.pow(v, exponent))

    def __matmul__(self, other: Array | list) -> Array:
        if not isinstance(other, Array | list):
            return NotImplemented
        return Array(
            matmul(OperandPairs.by_key(self.tensor, self._operand(other).tensor))
        )

    def __bool__(self) -> bool:
        raise TypeError(
            "an array has no single truth value; combine masks with &, | and ~"
        )

    # Disable iteration; otherwise Python falls back to __getitem__ and loops forever.
    __iter__ = None

    def __getitem__(self, selector: int | slice | tuple | list | Array) -> Array:
        """Index by integers and slices, a list of indices or booleans on axis 0, or a mask."""
        if isinstance(selector, Array) and selector.source is self.source:
            return Array(
                indexing.mask_select(self.source, lambda _: selector.value), self.value
            )
        if isinstance(selector, Array):
            pairs = OperandPairs.by_key(self.tensor, selector.tensor)
            return Array(indexing.compact(filter_by_mask(pairs, lambda flag: flag)))
        if isinstance(selector, list):
            return self._select_by_list(selector)
        selectors = selector if isinstance(selector, tuple) else (selector,)
        return Array(indexing.subscript(self.tensor, *selectors))

    def take(self, indices: Sequence[int], axis: int = 0) -> Array:
        """Select the elements at ``indices`` along an axis."""
        return Array(indexing.take(self.tensor, indices, axis))

    def with_cell(self, index: Sequence[int], value: object) -> Array:
        """Return a copy with the cell at ``index`` set to ``value`` in every array."""
        return Array(indexing.set_cell(self.tensor, index, value))

    def copy_slice(self, source: int, target: int, axis: int = 0) -> Array:
        """Return a copy with the slice at ``target`` overwritten by the slice at ``source``."""
        return Array(indexing.copy_slice(self.tensor, axis, source, target))

    def map(self, func: Callable[[Column], Column]) -> Array:
        """Apply a Column function, such as ``F.exp`` or ``numeric.log``, to every cell."""
        return Array(self.source, func(self.value))

    def round(self, decimals: int = 0) -> Array:
        """Round to ``decimals`` places using round-half-to-even."""
        return self.map(lambda v: numeric.round_half_even(v, decimals))

    def astype(self, dtype: str) -> Array:
        """Cast to a dtype such as ``"uint8"``."""
        return self.map(lambda v: numeric.cast_or_fail(v, dtype))

    def sum(self, axis: int | None = None) -> Array:
        """Return the sum along an axis, or over all cells."""
        return Array(reduction.reduce(self.tensor, "sum", axis))

    def min(self, axis: int | None = None) -> Array:
        """Return the minimum along an axis, or over all cells."""
        return Array(reduction.reduce(self.tensor, "min", axis))

    def max(self, axis: int | None = None) -> Array:
        """Return the maximum along an axis, or over all cells."""
        return Array(reduction.reduce(self.tensor, "max", axis))

    def transpose(self) -> Array:
        """Reverse the axes."""
        return Array(reshaping.transpose(self.tensor))

    T = property(transpose)

    def ravel(self) -> Array:
        """Flatten in row-major order."""
        return Array(reshaping.ravel(self.tensor))

    def reshape(self, *shape: int) -> Array:
        """Change the shape, preserving row-major element order."""
        return Array(reshaping.reshape(self.tensor, shape))

    def resize(self, *shape: int, repeat: bool = False) -> Array:
        """Truncate or zero-pad to ``shape``. With ``repeat``, pad by cycling the values instead."""
        resize = reshaping.resize_cyclic if repeat else reshaping.resize_pad
        return Array(resize(self.tensor, shape))

    def _select_by_list(self, selector: list) -> Array:
        if np.asarray(selector).dtype != bool:
            return self.take(selector)
        if np.ndim(selector) > 1:
            return self[self._operand(selector)]
        valid_tensor = self.tensor.require(
            f"n0 = {len(selector)}", "mask_length_differs"
        )
        return Array(valid_tensor).take(np.flatnonzero(selector).tolist())

    def _operand(self, other: Operand) -> Array:
        if isinstance(other, list):
            return Array.constant(self.source.rows.sparkSession, other)
        return other if isinstance(other, Array) else Array(self.source, lit(other))


Operand = Array | list | float


def concatenate(arrays: Sequence[Array], axis: int = 0) -> Array:
    """Concatenate arrays along an existing axis."""
    return Array(combining.concatenate([array.tensor for array in arrays], axis))


def stack(arrays: Sequence[Array]) -> Array:
    """Stack arrays of the same shape along a new leading axis."""
    return Array(combining.stack([array.tensor for array in arrays]))


def _create_shape_df(spark: SparkSession, shape: Sequence[int]) -> DataFrame:
    if any(extent < 0 for extent in shape):
        raise ValueError(f"negative extent in {shape}")
    return spark.range(1).select(*alias_as_bigint(shape, extent_names(len(shape))))
