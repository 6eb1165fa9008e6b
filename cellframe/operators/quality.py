"""Data quality checks. Each adds an ``error`` column, handled according to :class:`ErrorMode`."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    first,
    lit,
    lower,
    map_from_arrays,
    raise_error,
    struct,
    to_json,
    try_element_at,
    when,
)

from cellframe.functions.numeric import is_finite
from cellframe.functions.text import fill_template
from cellframe.operators.records import with_lookup_value

NEGATIVE = "negative"


class ErrorMode(StrEnum):
    """How to handle rows that fail validation."""

    FLAG = "flag"
    DROP = "drop"
    FAIL = "fail"


def apply_error_mode(checked_df: DataFrame, mode: ErrorMode | str) -> DataFrame:
    """Keep invalid rows, drop them, or fail the job on the first one, depending on ``mode``."""
    match ErrorMode(mode):
        case ErrorMode.FLAG:
            return checked_df
        case ErrorMode.DROP:
            return checked_df.where("error IS NULL")
        case ErrorMode.FAIL:
            return fail_where(checked_df, col("error").isNotNull())


def fail_where(checked_df: DataFrame, condition: Column) -> DataFrame:
    """Fail the job if a row meets ``condition``, reporting its error and contents.

    This uses a filter because a column would be pruned from a query that does not select it.
    """
    message = concat_ws(
        ": ", "error", to_json(struct(*checked_df.drop("error").columns))
    )
    return checked_df.where(when(condition, raise_error(message)).otherwise(True))


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``error`` column."""
    return checked_df.where("error IS NULL").drop("error")


def refused(checked_df: DataFrame) -> DataFrame:
    """Return the invalid rows, with ``error`` renamed to ``reason`` for a quarantine table."""
    return checked_df.where("error IS NOT NULL").withColumnRenamed("error", "reason")


def validate_domain(
    df: DataFrame, column: str, allowed: Sequence | DataFrame
) -> DataFrame:
    """Check that a column exactly matches one of the allowed values. NULL is always invalid.

    ``allowed`` is a list, or a single-column DataFrame of any size.
    """
    if isinstance(allowed, DataFrame):
        lookup = allowed.distinct().select("*", lit(True))
        df = with_lookup_value(df, col(column), lookup, "_valid")
        allowed_text = "the allowed values"
    else:
        df = df.withColumn("_valid", col(column).isin(list(allowed)))
        allowed_text = ", ".join(map(str, allowed))
    message = fill_template(
        "{column} must be one of {allowed}; given: {given}",
        column=lit(column),
        allowed=lit(allowed_text),
        given=col(column),
    )
    return df.withColumn("error", when(col("_valid"), None).otherwise(message)).drop(
        "_valid"
    )


def validate_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Check that an amount is non-NULL, finite and non-negative."""
    amount = col(column)
    error = (
        when(amount.isNull(), "missing")
        .when(amount < 0, NEGATIVE)
        .when(~is_finite(amount), "not_finite")
    )
    return df.withColumn("error", error)


def lookup_label(
    df: DataFrame,
    column: str,
    labels: Mapping[str, str] | DataFrame,
    name: str,
    unmatched_error: str,
) -> DataFrame:
    """Add the label for ``column`` as ``name``, using a case-insensitive lookup.

    ``labels`` is a mapping, or a DataFrame of any size with two columns: the word and its label.
    Unmatched words get the error ``unmatched_error``. A word with several rows in that DataFrame
    is ambiguous and is treated as unmatched.
    """
    if isinstance(labels, DataFrame):
        by_word = labels.toDF("word", "label").groupBy(lower("word"))
        label_counts = by_word.agg(first("label"), count("*").alias("rows"))
        labelled = with_lookup_value(
            df, lower(column), label_counts.where("rows = 1").drop("rows"), name
        )
    else:
        words = [word.lower() for word in labels]
        label_map = map_from_arrays(lit(words), lit(list(labels.values())))
        labelled = df.withColumn(name, try_element_at(label_map, lower(column)))
    return labelled.withColumn("error", when(col(name).isNull(), unmatched_error))
