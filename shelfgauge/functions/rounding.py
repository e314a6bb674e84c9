"""Rounding helpers. Ratios use integer arithmetic so that ties are detected exactly."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, rint, when


def decimal_literal(value: float) -> Column:
    """Build a decimal literal from a float's string form, avoiding binary representation error."""
    return lit(Decimal(str(value)))


def round_price(price: Column) -> Column:
    """Round an interpolated price to a whole currency unit, with ties to even."""
    return rint(price).cast("int")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half to even. Requires ``denominator > 0``."""
    remainder = pmod(numerator, denominator)
    quotient = call_function("div", numerator - remainder, denominator)
    return quotient + (remainder * 2 + pmod(quotient, 2) > denominator).cast("int")


def divide_half_away(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero. Requires ``denominator > 0``."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return call_function("div", numerator * 2 + rounding_offset, denominator * 2)


def from_scaled_integer(value: Column, scale: int) -> Column:
    """Convert a fixed-point integer to the decimal ``value / 10**scale``."""
    return value.cast("decimal(20,0)") * lit(Decimal(1).scaleb(-scale))


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an integer number of hundredths."""
    return (value * 100).cast("bigint")


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return ``100 * part / total`` for integers, rounded half to even; null if ``total <= 0``."""
    scaled = part.cast("bigint") * 10 ** (scale + 2)
    return from_scaled_integer(
        divide_half_even(scaled, when(total > 0, total.cast("bigint"))), scale
    )


def percent_change(before: Column, after: Column, scale: int) -> Column:
    """Return the percent change from one integer to another, rounded half to even."""
    return percentage(after.cast("bigint") - before, before, scale)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
