"""Column expressions and projections shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    transform,
    translate,
    xxhash64,
)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. NULL text becomes empty."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace NULL with an empty string."""
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with duplicate or NULL ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(null_to_empty("text")).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]
