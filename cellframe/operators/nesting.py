"""Convert between nested array columns and tensors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.types import ArrayType, DataType

from cellframe.operators.frames import collect_distinct, union_all
from cellframe.operators.skew import join_sharded
from cellframe.sources.storage import checkpoint, checkpoint_and_measure
from cellframe.tensor import (
    Tensor,
    diagonal_sql,
    extent_names,
    index_names,
    alias_as_bigint,
)

MAX_CHUNK_LENGTH = 65536


def from_nested(df: DataFrame, column: str, keys: Sequence[str]) -> Tensor:
    """Build a tensor with one array per key from a nested array column.

    Rows with the same key are treated as duplicates. The rank is the nesting depth of the column's
    type. NULL elements become missing cells. Ragged and NULL arrays are rejected.
    """
    ndim = _array_depth(df.schema[column].dataType)
    extents = extent_names(ndim)
    level_sql = "v"
    lengths = ["array_size(v)"]
    checks = ["v IS NOT NULL"]
    for extent in extents[1:]:
        # ``level_sql`` selects all subarrays along this axis; the first one determines the extent.
        lengths.append(f"coalesce(array_size(get({level_sql}, 0)), 0)")
        checks.append(f"forall({level_sql}, item -> array_size(item) <=> {extent})")
        level_sql = f"flatten({level_sql})"
    with_extents = df.select(*keys, col(column).alias("v")).select(
        "*", *alias_as_bigint(lengths, extents)
    )
    is_rectangular = " AND ".join(checks)

    rows = with_extents.where(is_rectangular)
    for index in index_names(ndim):
        other_cols = [name for name in rows.columns if name != "v"]
        rows = rows.select(*other_cols, posexplode("v").alias(index, "v"))
    indices = alias_as_bigint(index_names(ndim), index_names(ndim))
    rows = rows.where("v IS NOT NULL").select(*keys, *indices, "v", *extents)
    validated = Tensor(
        rows, with_extents, tuple(keys), ndim, has_copies=True
    ).require_shapes(is_rectangular, "ragged")
    return replace(validated, shapes=validated.shapes.drop("v").distinct())


def to_nested(
    tensor: Tensor, keep_axes: int = 0, piece_length: int = MAX_CHUNK_LENGTH
) -> DataFrame:
    """Return the keys, the first ``keep_axes`` indices, and the other axes as a nested array ``v``.

    Missing cells become NULL. Each nested array must fit in a single row. Long arrays are sorted
    in parallel chunks, so the final task only has to concatenate them.
    """
    if tensor.ndim <= keep_axes:
        return tensor.cells
    shapes, max_extents = checkpoint_and_measure(
        tensor.shapes, *(f"max({n})" for n in tensor.extents)
    )
    tensor = replace(tensor, shapes=shapes)
    for axis in reversed(range(keep_axes, tensor.ndim)):
        group_cols = [*tensor.keys, *tensor.indices[:axis]]
        arrays = _collect_chunks(tensor, piece_length)
        if max_extents[axis] > piece_length:
            arrays = _concat_chunks(
                checkpoint(arrays), group_cols, tensor.extents[axis], piece_length
            )
        tensor = replace(tensor, rows=arrays.select(*group_cols, "v"), has_copies=False)
        tensor = tensor.reindex(tensor.indices[:axis], tensor.extents[:axis])
    return tensor.cells


def nest_in_chunks(tensor: Tensor, chunk_length: int) -> DataFrame:
    """Collect the last axis into arrays ``v`` of at most ``chunk_length``, at offsets ``start``."""
    return _collect_chunks(tensor, chunk_length).select(
        *tensor.keys, *tensor.indices[:-1], "start", "v"
    )


def _collect_chunks(tensor: Tensor, chunk_length: int) -> DataFrame:
    """Group cells into chunks before joining shapes, so the join processes one row per chunk."""
    *outer_indices, inner_index = tensor.indices
    start = expr(f"{inner_index} - {inner_index} % {chunk_length:d} AS start")
    entry = expr(f"struct({inner_index} % {chunk_length} AS i, v)")
    chunks = collect_distinct(
        tensor.rows, [*tensor.keys, *outer_indices, start], entry, "_entries"
    )
    position, last_position = diagonal_sql([*outer_indices, "start"], tensor.extents)
    chunks = join_sharded(chunks, tensor.shapes, tensor.keys, position, last_position)

    size_sql = f"least({tensor.extents[-1]} - start, {chunk_length})"
    singletons_sql = (
        "transform(sort_array(_entries), e -> struct(e.i AS i, array(e.v) AS v))"
    )
    padded_sql = f"transform(array({singletons_sql}), parts -> {_null_padded_array_sql('parts', size_sql)})[0]"
    values_sql = (
        f"if(size(_entries) = {size_sql}, sort_array(_entries).v, {padded_sql})"
    )
    return chunks.withColumn("v", expr(values_sql))


def _concat_chunks(
    chunks: DataFrame, group_cols: list[str], extent: str, chunk_length: int
) -> DataFrame:
    multi_chunk_groups = chunks.where(f"{extent} > {chunk_length}").groupBy(
        *group_cols, extent
    )
    collected = multi_chunk_groups.agg(
        expr("sort_array(collect_list(struct(start AS i, v))) AS _parts")
    )
    concatenated = collected.withColumn(
        "v", expr(_null_padded_array_sql("_parts", extent))
    )
    return union_all([chunks.where(f"{extent} <= {chunk_length}"), concatenated])


def _null_padded_array_sql(parts: str, size: str) -> str:
    """Build SQL that places each sorted part ``v`` at its offset ``i`` and fills gaps with NULL."""

    def padding_before(k: str, offset: str) -> str:
        previous = f"get({parts}, {k} - 1)"
        return f"array_repeat(NULL, int({offset} - nvl({previous}.i + size({previous}.v), 0)))"

    padded_sql = f"transform({parts}, (part, k) -> concat({padding_before('k', 'part.i')}, part.v))"
    return f"concat(flatten({padded_sql}), {padding_before(f'size({parts})', size)})"


def _array_depth(data_type: DataType) -> int:
    return (
        1 + _array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )
