"""String splitting and template formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

MISSING_TEXT = "None"


def first_token(text: Column) -> Column:
    """Return the text before the first space, which is empty if the text starts with a space."""
    return substring_index(text, " ", 1)


def fill_template(template: str, **fields: Column) -> Column:
    """Substitute columns for the ``{name}`` placeholders. NULL fields are rendered as ``None``."""
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        if format_spec or conversion:
            raise ValueError(f"field {name!r} has a format; format its column instead")
        parts.append(lit(literal))
        if name is not None:
            parts.append(coalesce(fields[name].cast("string"), lit(MISSING_TEXT)))
    return concat(*parts)


def format_nullable(value: Column, template: str, null_text: str) -> Column:
    """Fill ``{value}`` in ``template``, or return ``null_text`` if the value is NULL."""
    return when(value.isNull(), null_text).otherwise(
        fill_template(template, value=value)
    )
