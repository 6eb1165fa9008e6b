"""Array reductions along one axis or over all axes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from cellframe.functions.numeric import is_finite, minimum
from cellframe.operators.creation import full
from cellframe.operators.frames import union_all
from cellframe.tensor import Tensor

REDUCTIONS = {"sum": F.sum, "min": minimum, "max": F.max}


def summarize(tensor: Tensor, axis: int | None = None) -> Tensor:
    """Reduce one axis, or all axes, to a struct of ``sum``, ``min`` and ``max``.

    Missing cells are ignored, and NaN propagates to all three results.
    """
    output_axes = (
        []
        if axis is None
        else [k for k in range(tensor.ndim) if k != tensor.axis(axis)]
    )
    indices = [tensor.indices[k] for k in output_axes]
    extents = [tensor.extents[k] for k in output_axes]
    v = col("v").cast("bigint") if tensor.dtype == "bool" else col("v")
    aggregates = struct(
        *(agg_func(v).alias(name) for name, agg_func in REDUCTIONS.items())
    )
    rows = tensor.by_blocks().groupBy(*tensor.keys, *indices).agg(aggregates.alias("v"))
    return replace(tensor, rows=rows, has_copies=False).reindex(indices, extents)


def reduce(tensor: Tensor, function: str, axis: int | None = None) -> Tensor:
    """Compute the ``sum``, ``min`` or ``max`` along one axis, or over all axes.

    The sum of an array without cells, or along an axis of length 0, is 0.
    """
    if function not in REDUCTIONS:
        raise ValueError(
            f"unknown reduction {function!r}; choose from {', '.join(REDUCTIONS)}"
        )
    reduced = summarize(tensor, axis).map(lambda aggregates: aggregates[function])
    if function != "sum":
        return reduced
    is_empty = (
        "true" if reduced.ndim == 0 else f"{tensor.extents[tensor.axis(axis)]} = 0"
    )
    shapes = summarize(
        replace(tensor, shapes=tensor.shapes.where(is_empty)), axis
    ).shapes
    zeros = full(shapes, tensor.keys, lit(0).cast(reduced.rows.schema["v"].dataType))
    grouped = union_all([reduced.cells, zeros.cells]).groupBy(
        *reduced.keys, *reduced.indices
    )
    return replace(reduced, rows=grouped.agg(F.sum("v").alias("v")))


def describe(tensor: Tensor) -> DataFrame:
    """Return each array's ``ndim, dtype``, extents, and ``size, cells, non_finite, dense``."""
    is_non_finite = (
        ~is_finite(col("v")) if tensor.dtype.startswith("float") else lit(False)
    )
    stats = (
        union_all([tensor.by_blocks(), tensor.shapes])
        .groupBy(*tensor.keys)
        .agg(
            lit(tensor.ndim).cast("bigint").alias("ndim"),
            lit(tensor.dtype).alias("dtype"),
            *(F.max(extent).alias(extent) for extent in tensor.extents),
            expr(f"max({tensor.size}) AS size"),
            count("v").alias("cells"),
            count_if(is_non_finite).alias("non_finite"),
        )
    )
    return stats.withColumn("dense", expr("cells = size"))
