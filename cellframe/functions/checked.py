"""Checked operations that report per-row errors instead of failing the job."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, get, lit, pmod, try_divide, when

TYPE_ERROR = "TypeError"
INDEX_ERROR = "IndexError"
ZERO_DIVISION_ERROR = "ZeroDivisionError"

# Matches a plain decimal number. Uses ``\z`` because ``$`` would allow a trailing newline.
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


class Outcome(NamedTuple):
    """A result value and an error name. The value is NULL whenever the error is set."""

    value: Column
    error: Column

    def columns(self, name: str) -> tuple[Column, Column]:
        """Return the value and error columns, aliased as ``name`` and ``error``."""
        return self.value.alias(name), self.error.alias("error")

    def then(self, func: Callable[[Column], "Outcome"]) -> "Outcome":
        """Chain another checked operation on the value, propagating the first error."""
        next_outcome = func(self.value)
        error = coalesce(self.error, next_outcome.error)
        return Outcome(when(self.error.isNull(), next_outcome.value), error)


def checked_lookup(items: Column, index: Column) -> Outcome:
    """Return the element at a 0-based index. Negative indices count from the end.

    A NULL array is treated as empty, and a NULL index is a type error.
    """
    length = coalesce(array_size(items), lit(0))
    in_bounds = (index >= -length) & (index < length)
    return Outcome(
        when(in_bounds, get(items, pmod(index, length).cast("int"))),
        when(index.isNull(), TYPE_ERROR).when(~in_bounds, INDEX_ERROR),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Other text yields NULL, even if a cast would accept it."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def safe_reciprocal(number: Column) -> Outcome:
    """Return ``1 / number``, with distinct errors for zero and NULL inputs."""
    return Outcome(
        try_divide(lit(1.0), number),
        when(number.isNull(), TYPE_ERROR).when(number == 0, ZERO_DIVISION_ERROR),
    )
