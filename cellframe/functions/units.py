"""Temperature validation and unit conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at, when

from cellframe.functions.numeric import is_finite

# Absolute zero in each supported unit.
ABSOLUTE_ZERO = {"C": -273.15, "F": -459.67, "K": 0.0}


def validate_temperature(value: Column, unit: Column) -> Column:
    """Return ``bad_unit`` or ``bad_value`` for an invalid temperature, or NULL if it is valid.

    A valid temperature has a supported unit and a finite value above absolute zero.
    """
    lower_bounds = map_from_arrays(
        lit(list(ABSOLUTE_ZERO)), lit(list(ABSOLUTE_ZERO.values()))
    )
    lower_bound = try_element_at(lower_bounds, unit)
    return (
        when(lower_bound.isNull(), "bad_unit")
        .when(is_finite(value) & (value > lower_bound), None)
        .otherwise("bad_value")
    )


def to_kelvin(value: Column, unit: Column) -> Column:
    """Convert a temperature to kelvin, or return NULL for an unknown unit."""
    return (
        when(unit == "C", value + 273.15)
        .when(unit == "F", (value - 32) * 5 / 9 + 273.15)
        .when(unit == "K", value)
    )
