"""Small arrays packed one per row, as a flat row-major list of values plus a shape.

This layout suits large numbers of small arrays, such as images, because no operation shuffles.
Use :class:`cellframe.tensor.Tensor` for arrays that might not fit in a single row.

Spark interprets lambda bodies instead of generating code for them. Index arithmetic is therefore
done once per 1-D slice where possible, leaving little more than a lookup in the innermost lambda.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_multiply,
    when,
    zip_with,
)

Shape = Sequence[Column]


def shape_size(shape: Shape) -> Column:
    """Return the number of cells in a shape, or NULL on 64-bit overflow."""
    return reduce(try_multiply, [extent.cast("bigint") for extent in shape])


def to_nested_array(values: Column, shape: Shape) -> Column:
    """Convert a packed array to nested arrays, with one level per axis."""

    def build_subarray(offset: Column, axis: int) -> Column:
        start = offset * shape[axis]
        if axis == len(shape) - 1:
            return F.slice(values, start + 1, shape[axis])
        return transform(
            _strided_range(start, shape[axis], lit(1)),
            lambda k: build_subarray(k, axis + 1),
        )

    return build_subarray(lit(0), 0)


def transpose(values: Column, shape: Shape) -> Column:
    """Reverse the axes. The result has the reversed shape."""
    offsets = _strided_offsets(list(zip(shape, _strides(shape)))[::-1])
    return transform(offsets, lambda offset: get(values, offset))


def index_last_axis(values: Column, last_extent: Column, index: int) -> Column:
    """Select one index along the last axis, dropping that axis."""
    count = (size(values) / last_extent).cast("int")
    return transform(
        _strided_range(lit(index), count, last_extent), lambda i: get(values, i)
    )


def max_along_first_axis(values: Column, first_extent: Column) -> Column:
    """Return the maximum along the first axis, dropping that axis."""
    stride = (size(values) / first_extent).cast("int")

    def slice_max(start: Column) -> Column:
        axis_slice = transform(
            _strided_range(start, first_extent, stride), lambda i: get(values, i)
        )
        return array_max(axis_slice)

    return transform(_strided_range(lit(0), stride, lit(1)), slice_max)


def combine_with_vector(
    values: Column,
    last_extent: Column,
    vector: Column,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Combine an array with a vector along its last axis, with NumPy-style broadcasting.

    The result is NULL if the lengths differ and neither is 1.
    """
    length = size(vector)
    tiled_vector = flatten(array_repeat(vector, (size(values) / length).cast("int")))
    outer_result = transform(values, lambda v: transform(vector, lambda w: func(v, w)))
    return when(
        (last_extent == length) | (length == 1),
        zip_with(values, tiled_vector, lambda v, w: func(v, w)),
    ).when(last_extent == 1, flatten(outer_result))


def pooled_extent(extent: Column, pool_size: int) -> Column:
    """Return the number of pooling windows along an axis, including a partial one at the edge."""
    return ceil(extent / pool_size).cast("int")


def max_pool(values: Column, shape: Shape, pool_size: int) -> Column:
    """Max-pool each channel of a (height, width, channel) array over square windows.

    Out-of-bounds indices are clamped to the last row or column, which cannot change the maximum.
    """
    height, width, channels = shape
    row_stride = width * channels

    def window_column_offsets(x: Column) -> Column:
        starts = [least(x + step, width - 1) * channels for step in range(pool_size)]
        spans = (
            _strided_range(start, channels, lit(1)).alias(f"x{k}")
            for k, start in enumerate(starts)
        )
        return arrays_zip(*spans)

    def window_row_offsets(y: Column) -> Column:
        return struct(
            *(
                (least(y + k, height - 1) * row_stride).alias(f"y{k}")
                for k in range(pool_size)
            )
        )

    def window_max(y: Column, x: Column) -> Column:
        window_indices = itertools.product(range(pool_size), repeat=2)
        return reduce(
            greatest, [get(values, y[f"y{i}"] + x[f"x{j}"]) for i, j in window_indices]
        )

    def window_starts(extent: Column) -> Column:
        return _strided_range(lit(0), pooled_extent(extent, pool_size), lit(pool_size))

    def pool_rows(column_offsets: Column) -> Column:
        row_offsets = transform(window_starts(height), window_row_offsets)
        pooled_rows = transform(
            row_offsets, lambda y: transform(column_offsets, lambda x: window_max(y, x))
        )
        return flatten(pooled_rows)

    # A single-element array binds the column offsets to a lambda variable, so they are evaluated
    # once and reused for every output row.
    return transform(
        array(flatten(transform(window_starts(width), window_column_offsets))),
        pool_rows,
    )[0]


def has_null(values: Column) -> Column:
    """Check whether an array of integers narrower than 64 bits contains a NULL.

    ``array_contains`` returns NULL when there is no match and the array contains a NULL. Unlike
    ``exists``, it supports codegen.
    """
    return array_contains(values, lit(2**63 - 1)).isNull()


def validate_uint8_array(values: Column, shape: Shape) -> Column:
    """Return a rejection reason, or NULL if ``values`` is a complete, non-empty uint8 array."""
    has_positive_extents = reduce(
        operator.and_, [coalesce(extent, lit(0)) > 0 for extent in shape]
    )
    return (
        when(~has_positive_extents, "bad_extent")
        .when(
            ~coalesce(array_size(values) == shape_size(shape), lit(False)), "wrong_size"
        )
        .when(has_null(values), "null_value")
        .when((array_min(values) < 0) | (array_max(values) > 255), "out_of_range")
    )


def validate_matrix(rows: Column, width: int) -> Column:
    """Return a rejection reason, or NULL if ``rows`` is a complete matrix of ``width`` columns."""
    lengths = array_distinct(transform(rows, array_size))
    return (
        when(rows.isNull(), "missing")
        .when(exists(rows, isnull) | (size(lengths) > 1), "ragged")
        .when(array_size(get(rows, 0)) != width, "width")
        .when(exists(flatten(rows), isnull), "null_value")
    )


def _strides(shape: Shape) -> list[Column]:
    return [
        reduce(operator.mul, shape[axis + 1 :], lit(1)) for axis in range(len(shape))
    ]


def _strided_range(start: Column, count: Column, stride: Column) -> Column:
    """Return ``count`` evenly spaced integers. Unlike ``sequence``, the result can be empty."""
    indices = sequence(start, start + (count - 1) * stride, stride)
    return when(count > 0, indices).otherwise(array())


def _strided_offsets(axes: Sequence[tuple[Column, Column]]) -> Column:
    """Return the flat offsets for ``(extent, stride)`` axes, with the last axis varying fastest."""
    *outer, innermost = axes
    if not outer:
        return _strided_range(lit(0), *innermost)
    return flatten(
        transform(
            _strided_offsets(outer), lambda start: _strided_range(start, *innermost)
        )
    )
