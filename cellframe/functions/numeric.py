"""Arithmetic with IEEE 754 semantics for the cases where Spark SQL differs.

Spark sorts NaN above every number, treats NaN as equal to itself, and returns NULL for
``log(0)``. Array code expects the IEEE behavior in all three cases.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    cos,
    exp,
    isnan,
    lit,
    pmod,
    raise_error,
    rint,
    sin,
    sqrt,
    typeof,
    when,
)

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
}

# Maps array dtypes to Spark SQL types. Spark's byte type is signed, so uint8 is stored
# as a 16-bit integer.
SPARK_TYPES = {
    "bool": "boolean",
    "uint8": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "string": "string",
}


def is_finite(x: Column) -> Column:
    """Check that ``x`` is neither NaN nor infinite, in a form that allows Parquet pushdown."""
    return (x > -math.inf) & (x < math.inf)


def compare(a: Column, op: str, b: Column | float) -> Column:
    """Compare two values. Every comparison with NaN is false, except ``!=``."""
    if op == "!=":
        return ~compare(a, "==", b)
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    b = lit(b)
    return COMPARISONS[op](a, b) & ~_is_nan(a) & ~_is_nan(b)


def log(x: Column) -> Column:
    """Return the natural logarithm, with negative infinity for zero and NaN for negative inputs."""
    return when(x == 0, -math.inf).when(x < 0, math.nan).otherwise(F.log(x))


UNIVERSAL_FUNCTIONS = {"exp": exp, "sqrt": sqrt, "sin": sin, "cos": cos, "log": log}


def integer_power(x: Column, exponent: int) -> Column:
    """Compute an exact 64-bit integer power. Spark's ``pow`` uses doubles and loses precision."""
    if exponent < 0:
        raise ValueError("integers cannot be raised to a negative power")
    return reduce(operator.mul, [x] * exponent, lit(1).cast("bigint"))


def round_half_even(x: Column, decimals: int = 0) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back.

    ``bround`` rounds the decimal representation instead, which differs for values such as 1.015.
    """
    factor = 10.0 ** abs(decimals)
    return rint(x * factor) / factor if decimals >= 0 else rint(x / factor) * factor


def cast_element(x: Column, dtype: str) -> Column:
    """Cast to ``dtype``. Integer casts truncate toward zero; unrepresentable values become NULL."""
    if dtype not in SPARK_TYPES:
        raise ValueError(
            f"unknown element type {dtype!r}; choose from {', '.join(SPARK_TYPES)}"
        )
    converted = x.try_cast(SPARK_TYPES[dtype])
    if dtype == "uint8":
        return when(converted.between(0, 255), converted)
    if dtype == "int64":
        # Spark clamps the double 2^63 to the maximum bigint instead of treating it as overflow.
        in_range = (typeof(x) == "bigint") | (x.try_cast("double") < 2.0**63)
        return when(in_range, converted)
    return converted


def cast_or_fail(x: Column, dtype: str) -> Column:
    """Cast like :func:`cast_element`, but fail the job on an unrepresentable value."""
    error_message = concat(x.cast("string"), lit(f" does not fit {dtype}"))
    return when(
        x.isNotNull(), coalesce(cast_element(x, dtype), raise_error(error_message))
    )


def mask_to_gray(x: Column) -> Column:
    """Multiply by 255 in unsigned 8-bit arithmetic, so that 0 is black and 1 is white."""
    return pmod(x.cast("bigint") * 255, lit(256)).cast("smallint")


def minimum(x: Column) -> Column:
    """Aggregate to the minimum, propagating NaN as Spark's ``max`` already does."""
    return when(isnan(F.max(x)), F.max(x)).otherwise(F.min(x))


def _is_nan(x: Column) -> Column:
    """Check a column of any type for NaN. The optimizer constant-folds the type check."""
    return typeof(x).isin("float", "double") & isnan(x.try_cast("double"))
