"""Normalize cells using per-array or per-axis aggregates. All values must be finite."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, struct

from cellframe.operators.frames import evaluate_once, collect_distinct, union_all
from cellframe.operators.skew import MeasuredLookup, with_group_aggregates
from cellframe.sources.storage import checkpoint, checkpoint_and_measure
from cellframe.tensor import Tensor, alias_as_bigint

MAX_CHUNK_LENGTH = 4096


def rescale(tensor: Tensor) -> Tensor:
    """Min-max scale each array to [0, 1]. If its range is zero or overflows, all values become 0."""
    # Duplicates do not affect the min or max, so aggregate without deduplicating first.
    observed_extents = alias_as_bigint(
        [f"max({i}) + 1" for i in tensor.indices], tensor.extents
    )
    ranges = tensor.rows.groupBy(*tensor.keys).agg(
        *observed_extents, F.min("v").alias("_low"), expr("max(v) - min(v) AS _span")
    )
    ranges, _, size = MeasuredLookup.of(ranges)
    scaled = expr("if(_span > 0 AND _span < double('inf'), (v - _low) / _span, 0) AS v")
    rows = tensor.join_cells(ranges, size).select(*tensor.keys, *tensor.indices, scaled)
    return replace(tensor, rows=rows, has_copies=False)


def standardize(
    tensor: Tensor, axis: int, chunk_length: int = MAX_CHUNK_LENGTH
) -> Tensor:
    """Compute z-scores along an axis. Slices with a constant value become 0.

    Values are min-max scaled to [0, 1] before computing the mean and variance. This leaves the
    z-scores unchanged, but avoids precision loss when the offset is large relative to the spread
    and prevents overflow when squaring.
    """
    return (
        ChunkedLines.of(tensor, axis, chunk_length)
        .reduced(_low=("min", "array_min(v) / 2"), _high=("max", "array_max(v) / 2"))
        .mapped("if(_high > _low, (x / 2 - _low) / (_high - _low), 0)")
        .reduced(_sum=_sum_aggregate("x"), _count=("sum", "size(v)"))
        .mapped("x - _sum / _count")
        .reduced(_squares=_sum_aggregate("x * x"))
        .to_tensor("if(_squares > 0, x / sqrt(_squares / _count), 0)")
    )


def softmax(tensor: Tensor, axis: int, chunk_length: int = MAX_CHUNK_LENGTH) -> Tensor:
    """Compute a numerically stable softmax along an axis."""
    return (
        ChunkedLines.of(tensor, axis, chunk_length)
        .reduced(_top=("max", "array_max(v)"))
        .mapped("exp(x - _top)")
        .reduced(_sum=_sum_aggregate("x"))
        .to_tensor("x / _sum")
    )


@dataclass(frozen=True)
class ChunkedLines:
    """A tensor's 1-D slices (lines) along one axis, split into bounded-length chunks ``v``.

    Most lines fit in a single chunk and are stored in ``short``. After one shuffle, which also
    deduplicates cells, any number of reductions can be computed on them within the row. Only the
    multi-chunk lines in ``long`` need an aggregation and a join.
    """

    tensor: Tensor
    index: str
    line: list[str]
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(cls, tensor: Tensor, axis: int, chunk_length: int) -> ChunkedLines:
        """Group the tensor's cells into chunks along ``axis``."""
        index = tensor.indices[tensor.axis(axis)]
        line_keys = [*tensor.keys, *(i for i in tensor.indices if i != index)]
        chunk_id = expr(f"{index} div {chunk_length} AS _run")
        chunks = collect_distinct(
            tensor.rows, [*line_keys, chunk_id], struct(index, "v"), "_entries"
        )
        chunks = chunks.select(*line_keys, "_run", f"_entries.{index}", "_entries.v")

        later_chunk_cells = tensor.rows.where(f"{index} >= {chunk_length}")
        first_chunk_flags = later_chunk_cells.select(
            *line_keys, expr("0L AS _run"), expr("true AS _continues")
        )
        long_lines, (num_long_lines,) = checkpoint_and_measure(
            first_chunk_flags.distinct(), "count(*)"
        )
        if not num_long_lines:
            return cls(tensor, index, line_keys, chunks, None)
        chunks = checkpoint(chunks.join(long_lines, [*line_keys, "_run"], "left"))
        is_short = expr("_run = 0 AND _continues IS NULL")
        return cls(
            tensor, index, line_keys, chunks.where(is_short), chunks.where(~is_short)
        )

    def reduced(self, **reductions: tuple[str, str]) -> ChunkedLines:
        """Add per-line aggregate columns, each given as ``(merge function name, per-chunk SQL)``."""
        short_df = evaluate_once(
            self.short, **{name: expr(sql) for name, (_, sql) in reductions.items()}
        )
        if self.long is None:
            return replace(self, short=short_df)
        aggregates = {
            name: expr(f"{merge_fn}({sql})")
            for name, (merge_fn, sql) in reductions.items()
        }
        long_df = with_group_aggregates(
            self.long, self.line, "_run", aggregates, width=1
        )
        return replace(self, short=short_df, long=long_df)

    def mapped(self, value_sql: str) -> ChunkedLines:
        """Transform each value with a SQL expression over the value ``x`` and its line's aggregates."""
        transformed = expr(f"transform(v, x -> {value_sql})")
        long_df = None if self.long is None else self.long.withColumn("v", transformed)
        return replace(
            self, short=self.short.withColumn("v", transformed), long=long_df
        )

    def to_tensor(self, value_sql: str) -> Tensor:
        """Explode the chunks to one row per cell and apply ``value_sql`` as in :meth:`mapped`."""
        chunks = union_all([df for df in (self.short, self.long) if df is not None])
        other_cols = [name for name in chunks.columns if name not in (self.index, "v")]
        cells = chunks.select(
            *other_cols, inline(arrays_zip(self.index, "v")).alias(self.index, "x")
        )
        rows = cells.select(*self.line, self.index, expr(value_sql).alias("v"))
        return replace(self.tensor, rows=rows, has_copies=False)


def _sum_aggregate(term_sql: str) -> tuple[str, str]:
    return "sum", f"aggregate(v, 0D, (total, x) -> total + {term_sql})"
