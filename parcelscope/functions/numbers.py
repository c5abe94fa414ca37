"""Ratio, percentage and currency helpers that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column
from parcelscope.schema import MONEY_TYPE


def wide(count: ColumnLike) -> Column:
    """Cast to decimal(38,0), since products of counts can overflow 64 bits on large tables."""
    return as_column(count).cast("decimal(38,0)")


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimal_places: int
) -> Column:
    """Divide two non-negative integers, rounding half up; return null if the denominator is 0.

    Integer arithmetic rounds ties correctly: a double cannot represent 1.005 exactly, so it could
    round either way.
    """
    factor = 10**decimal_places
    denominator = wide(denominator)
    return (
        _safe_int_divide(wide(numerator) * (2 * factor) + denominator, denominator * 2)
        / factor
    )


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    return rounded_ratio(wide(part) * 100, whole, 2)


def ratio_order(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Build a sort key for integer ratios, using 26 decimal places to distinguish any two rates."""
    scaled = wide(numerator) * 10**8
    denominator = wide(denominator)
    return F.struct(
        _safe_int_divide(scaled, denominator).alias("head"),
        _safe_int_divide(scaled % denominator * 10**18, denominator).alias("tail"),
    )


def to_cents(amount: ColumnLike) -> Column:
    """Round an exact decimal amount to two decimal places, with ties away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def parse_whole_number(text: ColumnLike, sql_type: str = "int") -> Column:
    """Parse space-trimmed, optionally signed ASCII digits; return null on bad input or overflow."""
    return F.when(
        as_column(text).rlike(r"\A *[+-]?[0-9]+ *\z"), F.trim(text).try_cast(sql_type)
    )


def band_start(value: ColumnLike, width: int) -> Column:
    """Round `value` down to a multiple of `width`; return null for negative values."""
    value = as_column(value)
    return F.when(value >= 0, value - value % width)
