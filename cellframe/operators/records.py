"""Transformations for record tables and the event logs that update them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from cellframe.operators.ordered import with_row_number
from cellframe.operators.skew import (
    MeasuredLookup,
    join_broadcast_or_salted,
    join_salted,
)


def with_defaults(
    df: DataFrame, required: Sequence[str], defaults: Mapping[str, Column]
) -> DataFrame:
    """Check that the required columns exist, and apply defaults to missing columns and NULLs."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    return df.withColumns(
        {
            name: coalesce(name, default) if name in df.columns else default
            for name, default in defaults.items()
        }
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update columns in the rows that meet ``condition``, evaluated on the original values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(df[name])
            for name, value in values.items()
        }
    )


def with_event_totals(
    entities: DataFrame, events: DataFrame, key: str, amount: Column, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over each entity's events, or 0 if it has none.

    Events are aggregated before the join, so a hot key contributes only one row to it.
    """
    totals = events.groupBy(key).agg(F.sum(amount).alias(name))
    return entities.join(totals, key, "left").fillna({name: 0})


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, this pre-aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def aggregate_final_state(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], new_state: Column
) -> DataFrame:
    """Return each key's last non-NULL ``new_state`` as ``state``, and its sort key as ``since``.

    This is a plain aggregate that is unaffected by duplicates, so it works in batch and streaming.
    """
    sort_key = when(new_state.isNotNull(), struct(*order))
    return events.groupBy(*keys).agg(
        max_by(new_state, sort_key).alias("state"), F.max(sort_key).alias("since")
    )


def match_records(
    records: DataFrame,
    record_id: str,
    reference: DataFrame,
    reference_id: str,
    on: Sequence[str],
) -> DataFrame:
    """Add the count (``matches``) and minimum ID (``first_id``) of matching reference rows.

    Rows match on null-safe equality of all the ``on`` columns. ``reference`` is aggregated to one
    row per join key first, so duplicate keys never cause a many-to-many join.
    """
    join_key = struct(*on).alias("_fields")
    match_stats = reference.groupBy(join_key).agg(
        count("*").alias("matches"), F.min(reference_id).alias("first_id")
    )
    matched = join_salted(
        records.select("*", join_key), match_stats, ["_fields"], [record_id], "left"
    )
    return matched.drop("_fields").fillna({"matches": 0})


def count_records(df: DataFrame, group_by: Column) -> DataFrame:
    """Return the row count per group as ``records`` and the overall count as ``total_records``."""
    total = df.agg(count("*")).scalar()
    return (
        df.groupBy(group_by)
        .agg(count("*").alias("records"))
        .withColumn("total_records", total)
    )


def with_lookup_value(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add ``name``, the value for ``key`` in a key-value table with unique keys, or NULL."""
    keyed = df.withColumn("_looked_up", key)
    joined = join_broadcast_or_salted(
        keyed, lookup.toDF("_looked_up", name), ["_looked_up"], df.columns, "left"
    )
    return joined.drop("_looked_up")


def convert_currency(
    df: DataFrame, column: str, prices: Mapping[str, float] | DataFrame
) -> DataFrame:
    """Expand each row to one per ``currency``, with ``amount`` as ``column`` divided by its price.

    ``prices`` is a mapping, or a DataFrame with two columns: the currency and its price.
    """
    if isinstance(prices, Mapping):
        stack_args = [
            c for name, price in prices.items() for c in (lit(name), df[column] / price)
        ]
        return df.select(
            "*", stack(lit(len(prices)), *stack_args).alias("currency", "amount")
        )
    distinct_prices = prices.toDF("currency", "_price").distinct()
    rates = MeasuredLookup.of(
        with_row_number(distinct_prices, [], distinct_prices.columns, "_rate")
    )
    exploded = df.withColumn("_rate", expr(f"explode(sequence(0L, {rates.rows - 1}))"))
    joined = rates.joined_to(exploded, ["_rate"], df.columns)
    return joined.withColumn("amount", col(column) / col("_price")).drop(
        "_rate", "_price"
    )
