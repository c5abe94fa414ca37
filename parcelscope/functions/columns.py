"""Helpers for arguments that accept a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_to_false(condition: Column) -> Column:
    """Return `condition` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def nulls_last(value: ColumnLike) -> Column:
    """Build a sort key for `min` and `min_by` that orders by `value` with nulls last."""
    value = as_column(value)
    return F.struct(value.isNull().alias("missing"), value.alias("value"))
