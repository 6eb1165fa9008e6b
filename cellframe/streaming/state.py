"""Stateful streaming operations whose results are independent of event arrival order."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from cellframe.operators.frames import union_all
from cellframe.operators.ordered import with_row_number
from cellframe.operators.skew import MeasuredLookup
from cellframe.sources.storage import checkpoint
from cellframe.streaming.store import KeyedTable


def totals(
    events_df: DataFrame,
    dedup_keys: Sequence[str],
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate events and aggregate them by key, regardless of how late duplicates arrive.

    This keeps one small state entry per event, evenly partitioned by ``dedup_keys``. Spark would
    shuffle all duplicates of an event to the same task, so they are deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(dedup_keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(
                list(dedup_keys), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_rows["row_min"].to_numpy())

    deduplicated_df = events_df.mapInArrow(
        deduplicate_batches, events_df.schema
    ).dropDuplicates(list(dedup_keys))
    return deduplicated_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )


class NumberedListStore:
    """Persistent ordered lists with 0-based row numbers within each group.

    The ``order_cols`` must be non-null and uniquely identify a row. The ``rows`` table holds the
    records and ``sizes`` holds the row count of each group. Both are bucketed by group, so a batch
    reads only the buckets of its own groups, and only the rows at or after its earliest record.
    """

    def __init__(
        self,
        incoming_df: DataFrame,
        path: str,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        row_number_col: str,
    ):
        self.group = list(group_cols)
        self.order = order_cols
        self.number = row_number_col
        spark = incoming_df.sparkSession
        zero = expr("0L")
        rows_df = incoming_df.withColumn(row_number_col, zero)
        sizes_df = incoming_df.select(*group_cols, zero.alias("size"))
        self.rows = KeyedTable(
            spark,
            path,
            rows_df.schema,
            order_cols,
            bucket_by=group_cols,
            sort_by=order_cols,
        )
        self.sizes = KeyedTable(
            spark, f"{path}_sizes", sizes_df.schema, group_cols, bucket_by=group_cols
        )

    def insert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert a micro-batch, writing only new or renumbered rows."""
        batch_df = checkpoint(batch_df.distinct())
        row_number = col(self.number)
        if self.rows.is_empty(before=batch_id):
            numbered_df = with_row_number(batch_df, self.group, self.order, self.number)
            numbered_df = changed_df = checkpoint(numbered_df)
        else:
            numbered_df = checkpoint(self._renumbered_tails(batch_df, batch_id))
            changed_df = numbered_df.where(~row_number.eqNullSafe(col("_old")))
        self.rows.upsert(changed_df, batch_id)
        sizes_df = numbered_df.groupBy(*self.group).agg(
            F.max(row_number + 1).alias("size")
        )
        self.sizes.upsert(sizes_df, batch_id)

    def _renumbered_tails(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Renumber each group from its earliest incoming row on, keeping old numbers in ``_old``."""
        group_cols = self.group
        order_cols = self.order
        row_number_col = self.number
        lower_bound = F.min(order_cols[0]).cast("string")
        buckets, lower_bound = batch_df.agg(
            collect_set(self.rows.bucket()), lower_bound
        ).first()
        in_affected_bucket = col("_bucket").isin(buckets)
        recent_df = self.rows.versions(batch_id).where(
            in_affected_bucket & (col(order_cols[0]) >= lower_bound)
        )
        earliest_lookup = MeasuredLookup.of(
            batch_df.groupBy(*group_cols).agg(F.min(struct(*order_cols)).alias("_from"))
        )
        stored_df = earliest_lookup.joined_to(recent_df, group_cols, order_cols).where(
            struct(*order_cols) >= col("_from")
        )

        # Row numbers never decrease, so the maximum across stored versions is the current one.
        grouped_versions = union_all([stored_df, batch_df]).groupBy(*batch_df.columns)
        tails_df = checkpoint(grouped_versions.agg(F.max(row_number_col).alias("_old")))
        # A tail starts at its lowest stored row number, or at the group size if all its rows are new.
        sizes_df = earliest_lookup.joined_to(
            self.sizes.read(batch_id, in_affected_bucket), group_cols, group_cols
        )
        grouped_bounds = union_all(
            [tails_df, sizes_df.withColumnRenamed("size", "_old")]
        ).groupBy(*group_cols)
        offset_lookup = MeasuredLookup.of(
            grouped_bounds.agg(expr("coalesce(min(_old), 0) AS _start"))
        )
        numbered_df = offset_lookup.joined_to(
            with_row_number(tails_df, group_cols, order_cols, row_number_col),
            group_cols,
            order_cols,
        )
        return numbered_df.withColumn(
            row_number_col, col(row_number_col) + col("_start")
        )
