"""Ordered running aggregates that avoid sorting an entire key in one task.

A window partitioned by key would send a hot key, say a third of all rows, to a single task.
Instead, a bounded sample selects split points that divide large keys into segments. Each segment
is windowed independently, then combined with the aggregates of the preceding segments, which come
from a table with at most two rows per split point. The sample only affects load balancing: any
set of split points gives the same result.

The ``order`` columns must uniquely identify a row within its key.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    from_json,
    get,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cellframe.operators.frames import evaluate_once
from cellframe.session import get_target_parallelism

# Sample one row in DRAW_EVERY, or fewer if that would exceed the limits. A key is split after
# every DRAWS_PER_SEGMENT of its sampled rows, giving segments of about 8,000 rows on small data
# and an eighth of a task's share on large data.
DRAW_EVERY = 1024
DRAWS_PER_SEGMENT = 8
DRAWS_PER_TASK = 64
MAX_DRAWS = 2**19
# Number of tasks that send their top-k samples to the single task that selects the split points.
SAMPLE_TASKS = 64

EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SplitPoints(NamedTuple):
    """A sorted array literal of ``(keys..., order...)`` points, and each key column's values."""

    points: Column
    length: int
    key_values: list[list]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    Each entry in ``sums`` becomes a cumulative sum that treats NULL as 0. Each entry in ``latest``
    is forward-filled from its last non-NULL value.
    """
    sums = {name: coalesce(amount, lit(0)) for name, amount in (sums or {}).items()}
    latest = dict(latest or {})
    splits = sample_split_points(df, keys, order)
    if not splits.length:
        return df.withColumns(
            _running_window_columns(sums, latest, keys, order, Window.currentRow)
        )

    segment_keys = [*keys, "_segment"]
    windowed = _with_segment(df, keys, order, splits).withColumns(
        _running_window_columns(sums, latest, segment_keys, order, Window.currentRow)
    )
    preceding = _preceding_segment_aggregates(
        _filter_split_key_rows(df, keys, order, splits), keys, order, sums, latest
    )
    combined_cols = {
        name: col(name) + coalesce(f"_earlier.{name}", lit(0)) for name in sums
    }
    combined_cols |= {name: coalesce(name, f"_earlier.{name}") for name in latest}
    return (
        windowed.join(broadcast(preceding), struct(*segment_keys) == col("_of"), "left")
        .withColumns(combined_cols)
        .drop("_segment", "_of", "_earlier")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each key."""
    return with_running_aggregates(df, keys, order, sums={name: lit(1)}).withColumn(
        name, col(name) - 1
    )


def take_until_first_error(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], error_col: str = "error"
) -> DataFrame:
    """Keep each key's rows up to and including the first with an error, numbered in ``step``."""
    error_flag = col(error_col).isNotNull().cast("int")
    counted = with_running_aggregates(
        df, keys, order, sums={"step": lit(1), "_failures": error_flag}
    )
    truncated = counted.where(col("_failures") == error_flag).drop("_failures")
    return truncated.withColumn("step", col("step") - 1)


def collect_ordered_list(value: Column, order: Sequence[str]) -> Column:
    """Collect a group of bounded size into an ordered list, preserving duplicates and NULLs."""
    return sort_array(collect_list(struct(*order, value.alias("_item"))))["_item"]


def collect_pages(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    page_size: int,
) -> DataFrame:
    """Paginate each key's ordered values by ``page_size``, returning ``keys, page, items``."""
    numbered = with_row_number(df, keys, order, "_place")
    page = expr(f"_place div {page_size:d}").alias("page")
    return numbered.groupBy(*keys, page).agg(
        collect_ordered_list(value, ["_place"]).alias("items")
    )


def concat_pages(
    pages: DataFrame, keys: Sequence[str], column: str = "items"
) -> DataFrame:
    """Concatenate each key's pages into a single list, which must fit in one row."""
    all_items = flatten(collect_ordered_list(col(column), ["page"]))
    return pages.groupBy(*keys).agg(all_items.alias(column))


def sample_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints:
    """Sample split points for keys with many rows. This triggers one small job.

    Returns at most ``MAX_DRAWS / DRAWS_PER_SEGMENT`` points, regardless of the size of ``df``.
    """
    points = df.select(*keys, *order)
    row_hash = xxhash64(*keys, *order)
    max_samples = min(
        MAX_DRAWS, DRAWS_PER_TASK * get_target_parallelism(df.sparkSession)
    )
    # Sparse sampling leaves small keys unsplit. Without keys, only the splits provide parallelism.
    sample_interval = DRAW_EVERY if keys else max(1, df.count() // max_samples)
    candidates = points.where(pmod(row_hash, lit(sample_interval)) == 0).distinct()
    sample = candidates.coalesce(SAMPLE_TASKS).orderBy(row_hash).limit(max_samples)

    key_window = Window.partitionBy(*keys or [spark_partition_id()]).orderBy(*order)
    ranked = sample.withColumn("_rank", row_number().over(key_window))
    json_agg = to_json(sort_array(collect_list(struct(*keys, *order))), EXACT_TIMES)
    points_json, length, *key_values = (
        ranked.where(f"_rank % {DRAWS_PER_SEGMENT} = 0")
        .agg(json_agg, count("*"), *map(collect_set, keys))
        .first()
    )
    return SplitPoints(
        from_json(lit(points_json), ArrayType(points.schema), EXACT_TIMES),
        length,
        key_values,
    )


def _with_segment(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], splits: SplitPoints
) -> DataFrame:
    """Add ``_segment``, the number of split points before each row, by unrolled binary search."""
    sort_key = struct(*keys, *order)
    lower_bound = col("_found")
    df = df.withColumn("_found", lit(0))
    for power in reversed(range(splits.length.bit_length())):
        step = 2**power
        is_after_split = get(splits.points, lower_bound + (step - 1)) < sort_key
        df = df.withColumn(
            "_found", when(is_after_split, lower_bound + step).otherwise(lower_bound)
        )
    # Each step references the previous one three times, so they must never be inlined in a filter.
    return evaluate_once(df, _segment=lower_bound).drop("_found")


def _filter_split_key_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], splits: SplitPoints
) -> DataFrame:
    """Return the rows whose key continues in an adjacent segment, with ``_segment`` added."""
    if not keys:
        return _with_segment(df, keys, order, splits)
    # These filters are pushed down to the scan. The final one is exact, bounding the segment count.
    for key, values in zip(keys, splits.key_values):
        df = df.where(col(key).isin(values) | isnull(key))
    prev_key, next_key = (
        struct(*(get(splits.points, col("_segment") + offset)[key] for key in keys))
        for offset in (-1, 0)
    )
    row_key = struct(*keys)
    return _with_segment(df, keys, order, splits).where(
        (row_key == prev_key) | (row_key == next_key)
    )


def _preceding_segment_aggregates(
    segmented: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """For each segment (``_of``), aggregate the preceding segments of its key into ``_earlier``."""
    sort_key = struct(*order)
    segment_aggs = segmented.groupBy(*keys, "_segment").agg(
        *(F.sum(amount).alias(name) for name, amount in sums.items()),
        *(
            max_by(v, when(v.isNotNull(), sort_key)).alias(name)
            for name, v in latest.items()
        ),
    )
    sums, latest = ({name: col(name) for name in columns} for columns in (sums, latest))
    preceding_cols = _running_window_columns(
        sums, latest, keys, ["_segment"], last_row=-1
    )
    return segment_aggs.select(
        struct(*keys, "_segment").alias("_of"),
        struct(*(column.alias(name) for name, column in preceding_cols.items())).alias(
            "_earlier"
        ),
    )


def _running_window_columns(
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
    partition_by: Sequence[str],
    order: Sequence[str],
    last_row: int,
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order)
    frame = window.rowsBetween(Window.unboundedPreceding, last_row)
    columns = {name: F.sum(amount).over(frame) for name, amount in sums.items()}
    return columns | {
        name: last(value, True).over(frame) for name, value in latest.items()
    }
