"""Select and update cells. Positions are 0-based; negative positions count from the end."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from cellframe.operators.frames import collect_distinct, union_all
from cellframe.operators.ordered import with_running_aggregates
from cellframe.operators.skew import join_salted
from cellframe.tensor import Tensor, alias_as_bigint

OUT_OF_RANGE = "position_out_of_range"
# Small enough that run counts remain a good proxy for cell counts when balancing partitions.
CELLS_PER_RUN = 32


def subscript(tensor: Tensor, *selectors: int | slice) -> Tensor:
    """Index along the leading axes: an integer drops its axis and a slice keeps it.

    An out-of-range slice is clamped, while an out-of-range integer rejects the array. Without
    negative positions, this is a plain filter that is pushed down to the scan.
    """
    if len(selectors) > tensor.ndim:
        raise ValueError(
            f"{len(selectors)} selectors are too many for rank {tensor.ndim}"
        )
    selectors += (slice(None),) * (tensor.ndim - len(selectors))
    filters = []
    bounds_checks = []
    indices = []
    extents = []
    for selector, i, n in zip(selectors, tensor.indices, tensor.extents):
        if isinstance(selector, slice):
            start, stop, step = _slice_bounds(selector, n)
            filters.append(
                f"{i} >= {start} AND {i} < {stop} AND ({i} - {start}) % {step} = 0"
            )
            indices.append(f"({i} - {start}) div {step}")
            extents.append(
                f"greatest(least({stop}, {n}) - {start} + {step - 1}, 0) div {step}"
            )
        else:
            filters.append(f"{i} = {_position(selector, n)}")
            bounds_checks.append(_in_range_sql([selector], n))
    if bounds_checks:
        tensor = tensor.require_shapes(" AND ".join(bounds_checks), OUT_OF_RANGE)
    if any(map(_has_negative_index, selectors)):
        tensor = tensor.shaped()
    return tensor.reindex(
        indices, extents, tensor.rows.where(" AND ".join(filters or ["true"]))
    )


def index_axis(tensor: Tensor, axis: int, position: int) -> Tensor:
    """Select one position on an axis and drop that axis."""
    return subscript(tensor, *[slice(None)] * tensor.axis(axis), position)


def slice_axis(
    tensor: Tensor, axis: int, start: int | None, stop: int | None
) -> Tensor:
    """Select a half-open range of an axis, reindexed from 0."""
    return subscript(tensor, *[slice(None)] * tensor.axis(axis), slice(start, stop))


def take(tensor: Tensor, positions: Sequence[int], axis: int = 0) -> Tensor:
    """Gather positions along an axis in the order given; they may repeat."""
    axis = tensor.axis(axis)
    i, n = tensor.indices[axis], tensor.extents[axis]
    tensor = tensor.require(_in_range_sql(positions, n), OUT_OF_RANGE)
    positions_sql = (
        f"cast(array({', '.join(str(int(p)) for p in positions)}) AS array<bigint>)"
    )
    positions_df = tensor.rows.sparkSession.sql(
        f"SELECT posexplode({positions_sql}) AS (_place, _position)"
    )
    # Match each cell by both its non-negative and its negative position. ``positions_df`` holds
    # only the caller's list, so it is small enough to broadcast.
    exploded = tensor.rows.withColumn(
        "_position", expr(f"explode(array({i}, {i} - {n}))")
    )
    return tensor.reindex(
        _replace_at(tensor.indices, axis, "_place"),
        _replace_at(tensor.extents, axis, str(len(positions))),
        exploded.join(broadcast(positions_df), "_position"),
    )


def copy_slice(tensor: Tensor, axis: int, source: int, target: int) -> Tensor:
    """Replace the slice at ``target`` with a copy of the one at ``source``, including missing cells."""
    axis = tensor.axis(axis)
    i, n = tensor.indices[axis], tensor.extents[axis]
    tensor = tensor.require(_in_range_sql([source, target], n), OUT_OF_RANGE)
    retained_index = f"if({i} != {_position(target, n)}, {i}, NULL)"
    copied_index = f"if({i} = {_position(source, n)}, {_position(target, n)}, NULL)"
    exploded = tensor.rows.withColumn(
        "_place", expr(f"explode(array({retained_index}, {copied_index}))")
    )
    indices = _replace_at(tensor.indices, axis, "_place")
    return tensor.reindex(indices, tensor.extents, exploded.where("_place IS NOT NULL"))


def mask_select(tensor: Tensor, predicate: Callable[[Column], Column]) -> Tensor:
    """Return the values that satisfy ``predicate`` as one vector per array, in row-major order.

    To mask by another tensor, :func:`compact` the result of ``alignment.filter_by_mask``.
    """
    return compact(replace(tensor, rows=tensor.rows.where(predicate(col("v")))))


def compact(tensor: Tensor) -> Tensor:
    """Return the non-missing cells as one dense vector per array, in row-major order.

    Adjacent cells are first collected into short runs, which also deduplicates them. The sort and
    running count then operate on runs rather than on individual cells.
    """
    keys, (*outer_indices, inner_index) = tensor.keys, tensor.indices
    run_id = expr(f"{inner_index} div {CELLS_PER_RUN} AS _run")
    runs = collect_distinct(
        tensor.rows,
        [*keys, *outer_indices, run_id],
        struct(inner_index, "v"),
        "_values",
    )
    runs = runs.withColumn("_values", sort_array("_values")["v"])
    runs_with_offsets = with_running_aggregates(
        runs, keys, [*outer_indices, "_run"], sums={"_end": size("_values")}
    )
    rows = runs_with_offsets.select(
        *keys,
        expr("_end - size(_values) AS _start"),
        posexplode("_values").alias("_k", "v"),
    ).select(*keys, expr("_start + _k AS i0"), "v")
    # Union with the original shapes so that an array with no cells becomes an empty vector.
    length = expr("coalesce(sum(array_size(_values)), 0) AS n0")
    shapes = union_all([runs, tensor.shapes]).groupBy(*keys).agg(length)
    return replace(tensor, rows=rows, shapes=shapes, ndim=1, has_copies=False)


def set_cell(tensor: Tensor, index: Sequence[int], value: object) -> Tensor:
    """Set the cell at ``index`` to ``value`` in every array. The input tensor is not modified."""
    axes = list(zip(index, tensor.extents, strict=True))
    tensor = tensor.require(
        " AND ".join(_in_range_sql([k], n) for k, n in axes), OUT_OF_RANGE
    )
    position = [_position(k, n) for k, n in axes]
    unchanged_rows = tensor.rows.where(
        " OR ".join(f"{i} != {k}" for i, k in zip(tensor.indices, position))
    )
    v = lit(value).cast(tensor.rows.schema["v"].dataType).alias("v")
    new_rows = tensor.shapes.select("*", *alias_as_bigint(position, tensor.indices), v)
    return replace(tensor, rows=unchanged_rows.unionByName(new_rows))


def validate_updates(
    tensor: Tensor, updates: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Validate cell updates (keys, indices, ``v``) against the tensor's shapes.

    Adds an ``error`` column. Valid updates have a NULL error and their negative indices resolved;
    rejected updates keep their original indices.
    """
    axes = list(zip(tensor.indices, tensor.extents))
    error_sql = f"""CASE
        WHEN {" OR ".join(f"{i} IS NULL" for i, _ in axes)} THEN 'null_index'
        WHEN v IS NULL THEN 'null_value'
        WHEN n0 IS NULL THEN 'unknown_array'
        WHEN {" OR ".join(f"{i} < -{n} OR {i} >= {n}" for i, n in axes)} THEN '{OUT_OF_RANGE}'
    END"""
    resolved_indices = {
        i: expr(f"if(error IS NULL, pmod({i}, {n}), {i})") for i, n in axes
    }
    return (
        join_salted(updates, tensor.shapes, tensor.keys, id_cols, "left")
        .withColumn("error", expr(error_sql))
        .withColumns(resolved_indices)
        .select(*updates.columns, "error")
    )


def set_cells(tensor: Tensor, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` and return all cells, with any extra columns from the matching update.

    ``updates`` must hold at most one validated update per position, and may insert missing cells.
    Cells are deduplicated by sorting, both before and after the shuffle. Nearly every cell is its
    own group, so a hash aggregation would use far more memory, and the join needs that sort order
    anyway.
    """
    position_cols = [*tensor.keys, *tensor.indices]
    extra_cols = [name for name in updates.columns if name not in (*position_cols, "v")]
    cells = tensor.rows.select(*position_cols, col("v").alias("_old"))
    row_number = F.row_number().over(Window.partitionBy(*position_cols).orderBy(lit(0)))
    merged = (
        cells.withColumn("_copy", row_number)
        .where("_copy = 1")
        .join(updates, position_cols, "full")
    )
    return merged.select(*position_cols, coalesce("v", "_old").alias("v"), *extra_cols)


def _position(position: int, extent: str) -> str:
    return f"{position:d}" if position >= 0 else f"({extent} - {-position:d})"


def _in_range_sql(positions: Sequence[int], extent: str) -> str:
    min_extent = max((p + 1 if p >= 0 else -p for p in positions), default=0)
    return f"{extent} >= {min_extent:d}"


def _slice_bounds(selector: slice, extent: str) -> tuple[str, str, int]:
    step = 1 if selector.step is None else selector.step
    if step < 1:
        raise ValueError("a range must have a positive step")
    start = f"greatest({_position(selector.start or 0, extent)}, 0)"
    stop = _position(2**63 - 1 if selector.stop is None else selector.stop, extent)
    return start, stop, step


def _has_negative_index(selector: int | slice) -> bool:
    bounds = (
        [selector.start, selector.stop] if isinstance(selector, slice) else [selector]
    )
    return any(bound is not None and bound < 0 for bound in bounds)


def _replace_at(items: Sequence[str], index: int, item: str) -> list[str]:
    return [*items[:index], item, *items[index + 1 :]]
