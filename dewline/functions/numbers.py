"""Missing-value handling, and the two modes used to round published metrics to two decimal places.

Spark's ``round`` and ``bround`` work on a number's decimal string representation and match neither mode: medians of
two-decimal readings produce ties so often that a few percent of all published rows would differ.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, signum, when

# Differences below this are floating-point noise. They depend on summation order, which Spark does not guarantee.
EPSILON = 1e-9


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def denoised(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def round_half_up(value: Column, summed: Column | None = None) -> Column:
    """Round using ``floor(100 x + 0.5) / 100`` in double precision, so 1.005 gives 1.0 and -0.125 gives -0.12.

    For a mean, ``summed`` is the value count. With three or more, a mean within ``EPSILON`` of a tie counts as a tie.
    """
    tolerance = lit(0.0) if summed is None else _tie_tolerance(summed)
    return _floor(value * 100.0 + 0.5 + tolerance) / 100.0


def round_half_even(value: Column, summed: Column | None = None) -> Column:
    """Round the double's exact value to two decimal places, ties to even, matching Python's ``round(x, 2)``.

    So 2.675, which is stored slightly too low, gives 2.67, and 0.125 gives 0.12. See ``round_half_up`` for ``summed``.
    """
    scaled = value * 100.0
    floored = _floor(scaled)
    tie_offset = scaled - floored - 0.5
    # Scaling can round a value onto a tie. A double's high and low parts each scale exactly, which recovers the error.
    high_part = value.cast("float").cast("double")
    scaling_error = (high_part * 100.0 - scaled) + (value - high_part) * 100.0
    is_near_tie = (
        lit(False) if summed is None else F.abs(tie_offset) < _tie_tolerance(summed)
    )
    return (
        when(F.abs(scaled) >= 2.0**52, value)
        .when(is_near_tie, rint(floored + 0.5) / 100.0)
        .when(tie_offset == 0, rint(scaled + signum(scaling_error) * 0.5) / 100.0)
        .otherwise(rint(scaled) / 100.0)
    )


def _tie_tolerance(summed: Column) -> Column:
    return when(summed >= 3, 100 * EPSILON).otherwise(0.0)


def _floor(value: Column) -> Column:
    """Return the floor as a double; Spark's ``floor`` returns a 64-bit integer and saturates."""
    nearest = rint(value)
    return nearest - (nearest > value).cast("double")
