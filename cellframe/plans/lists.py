"""Jobs that run checked lookups and reciprocals on list entries, reporting errors by type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    posexplode,
    transform,
)

from cellframe.functions import checked
from cellframe.operators.frames import evaluate_once
from cellframe.operators.quality import ErrorMode, apply_error_mode
from cellframe.sources.tables import read_table


def checked_lookup(
    spark: SparkSession, tables_dir: str, *, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Look up the entry at each listed position, continuing past invalid positions by default."""
    steps = _explode_scan_steps(
        read_table(spark, tables_dir, "value_lists"), col("positions")
    )
    outcome = checked.checked_lookup(steps.entries, steps.pos)
    return apply_error_mode(
        steps.select("list_id", "step", "pos", *outcome.columns("entry")), mode
    )


def safe_reciprocal(
    spark: SparkSession, tables_dir: str, *, mode: ErrorMode | str = ErrorMode.FLAG
) -> DataFrame:
    """Compute each entry's reciprocal, continuing past zeros and non-numeric text by default."""
    lists = read_table(spark, tables_dir, "value_lists")
    entries = lists.select("list_id", posexplode("entries").alias("pos", "entry"))
    outcome = checked.safe_reciprocal(col("number"))
    reciprocals = entries.withColumn(
        "number", checked.parse_decimal(entries.entry)
    ).select(
        "list_id", entries.pos.cast("bigint"), "entry", *outcome.columns("reciprocal")
    )
    return apply_error_mode(reciprocals, mode)


def reciprocal_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reciprocal at each listed position, stopping each list at its first error.

    The positions are truncated within each list's row, so no shuffle or sort is needed.
    """

    def reciprocal_at(position: Column) -> checked.Outcome:
        return checked.checked_lookup(col("numbers"), position).then(
            checked.safe_reciprocal
        )

    lists = read_table(spark, tables_dir, "value_lists")
    parsed = evaluate_once(lists, numbers=transform("entries", checked.parse_decimal))
    error_flags = transform(
        "positions", lambda position: reciprocal_at(position).error.isNotNull()
    )
    first_error_pos = array_position(array_append(error_flags, True), True)
    steps = _explode_scan_steps(parsed, F.slice("positions", 1, first_error_pos))
    return steps.select(
        "list_id", "step", "pos", *reciprocal_at(steps.pos).columns("reciprocal")
    )


def _explode_scan_steps(lists: DataFrame, positions: Column) -> DataFrame:
    # Exploding a plain column lets the generator use codegen, which avoids copying the list per row.
    with_positions = evaluate_once(lists, route=positions)
    steps = with_positions.select("*", posexplode("route").alias("step", "pos"))
    return steps.withColumn("step", steps.step.cast("bigint"))
