"""Array reshaping. These operations are projections: cells are reindexed without a shuffle.

Each extent of a new shape is an integer, or a SQL expression over the current extents such as
``"n0 + 2"``.
"""

from collections.abc import Sequence

from pyspark.sql.functions import expr, lit

from cellframe.operators.frames import union_all
from cellframe.operators.skew import RANGE_CHUNK, expand_range
from cellframe.tensor import Tensor, size_sql, unravel_sql

Shape = Sequence[int | str]


def transpose(tensor: Tensor) -> Tensor:
    """Reverse the axes."""
    return tensor.reindex(tensor.indices[::-1], tensor.extents[::-1])


def ravel(tensor: Tensor) -> Tensor:
    """Flatten to a vector, in row-major order."""
    return tensor.shaped().reindex([tensor.offset], [tensor.size])


def reshape(tensor: Tensor, shape: Shape) -> Tensor:
    """Reshape in row-major order, rejecting arrays whose size does not match the new shape.

    One extent may be -1, in which case it is inferred from the array size.
    """
    known_extents = [extent for extent in shape if extent != -1]
    if len(shape) - len(known_extents) > 1:
        raise ValueError("only one extent can be left open")
    _validate_shape(known_extents)
    inferred_extent = f"{tensor.size} div greatest({size_sql(known_extents)}, 1)"
    extents = [inferred_extent if extent == -1 else extent for extent in shape]
    tensor = tensor.require(f"{size_sql(extents)} = {tensor.size}", "size_mismatch")
    return tensor.reindex(unravel_sql(tensor.offset, extents), extents)


def resize_cyclic(tensor: Tensor, shape: Shape) -> Tensor:
    """Resize in row-major order, truncating or repeating the values to fill the new shape."""
    _validate_shape(shape)
    old_size = tensor.size
    new_size = size_sql(shape)
    offset = tensor.offset
    num_repeats = f"({new_size} - {offset} + {old_size} - 1) div {old_size}"
    is_low_fanout = f"{new_size} div {RANGE_CHUNK} <= {old_size}"
    rows = tensor.shaped().rows.where(f"{offset} < {new_size}")
    # Explode in place for low fan-out. Only arrays that grow many thousandfold are repartitioned.
    repeated = union_all(
        [
            rows.where(is_low_fanout).withColumn(
                "_lap", expr(f"explode(sequence(0L, {num_repeats} - 1))")
            ),
            expand_range(rows.where(f"NOT ({is_low_fanout})"), num_repeats, "_lap"),
        ]
    )
    return tensor.reindex(
        unravel_sql(f"{offset} + _lap * {old_size}", shape), shape, repeated
    )


def resize_pad(tensor: Tensor, shape: Shape) -> Tensor:
    """Resize in row-major order, truncating or zero-padding the values to fill the new shape."""
    _validate_shape(shape)
    old_size, new_size = tensor.size, size_sql(shape)
    source_rows = tensor.shaped().rows.withColumn("_offset", expr(tensor.offset))
    zero = lit(0).cast(tensor.rows.schema["v"].dataType)
    padding = expand_range(
        tensor.shapes, f"{new_size} - {old_size}", "_extra"
    ).withColumns({"_offset": expr(f"{old_size} + _extra"), "v": zero})
    rows = union_all([source_rows.where(f"_offset < {new_size}"), padding])
    return tensor.reindex(unravel_sql("_offset", shape), shape, rows)


def _validate_shape(shape: Shape) -> None:
    if any(isinstance(extent, int) and extent < 0 for extent in shape):
        raise ValueError(f"negative extent in {tuple(shape)}")
