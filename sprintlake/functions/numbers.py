"""Ratios, decimal rounding and threshold bucketing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# Tolerance for treating a double just below a half as a rounding tie: an absolute part, in units of the last
# retained decimal place, plus a relative part that covers a few ULPs of floating-point error.
_TIE_ABS_TOLERANCE = 1e-7
_TIE_REL_TOLERANCE = 1e-15


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when either is null or ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_away(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half away from zero, compensating for floating-point error.

    In floating point, 4.5 * 0.7 is 3.1499999999999995, which naive rounding takes down to 3.1. Shifting away
    from zero by an epsilon larger than such errors, but far smaller than any significant digit, gives 3.2.
    """
    scale = 10.0**places
    adjusted = (
        value * (scale * (1 + _TIE_REL_TOLERANCE)) + signum(value) * _TIE_ABS_TOLERANCE
    )
    return rint(adjusted) / scale + 0.0  # Adding zero normalizes -0.0 to 0.0.


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal; 0 when ``total`` is null or 0."""
    return round_half_away(ratio(part, total) * 100, 1)


def format_percent(percentage: Column) -> Column:
    """Format a percentage as a string such as ``60.0%``."""
    return format_string("%.1f%%", percentage)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def band(
    value: Column,
    thresholds: Mapping[object, float],
    default: object,
    inclusive: bool = True,
) -> Column:
    """Return the first label in ``thresholds`` (highest first) whose lower bound ``value`` meets, else ``default``.

    If ``inclusive`` is false, a value equal to a threshold falls into the bucket below.
    """
    result = lit(default)
    for label, threshold in reversed(list(thresholds.items())):
        result = when(
            value >= threshold if inclusive else value > threshold, label
        ).otherwise(result)
    return result
