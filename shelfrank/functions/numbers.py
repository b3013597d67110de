"""Arithmetic helpers with well-defined behaviour at zero and at rounding boundaries."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, floor, lit, try_divide, when

# Statistics smaller than this are floating-point noise.
ZERO_TOLERANCE = 1e-9


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Scale ``value`` by ``10**decimals`` and round half up to an integer."""
    return floor(value * 10**decimals + 0.5)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two positive integers and round half up, using only integer arithmetic."""
    return call_function("div", 2 * dividend + divisor, 2 * divisor)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below :data:`ZERO_TOLERANCE` with 0."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def dot(left: Column, right: Column, size: int) -> Column:
    """Return the dot product of two arrays, unrolled so that it compiles to plain arithmetic."""
    return reduce(add, (left[i] * right[i] for i in range(size)))
