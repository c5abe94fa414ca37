"""Mixed-format date parsing and date arithmetic independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column

# Date formats used in ERP exports. Slash-separated dates are month-first.
EXPORT_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "d-MMM-yyyy")

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}

_EPOCH = date(1970, 1, 1)
_MIN_EPOCH_DAY = (date.min - _EPOCH).days
_MAX_EPOCH_DAY = (date.max - _EPOCH).days


def _matches_format(text: ColumnLike, date_format: str) -> Column:
    """Check whether space-trimmed `text` matches `date_format`, without validating the date."""
    pattern = ""
    for token in re.findall(r"y+|M+|d+|.", date_format):
        if token.isalpha() and token not in _FIELD_PATTERNS:
            raise ValueError(
                f"date format {date_format!r} may only use {list(_FIELD_PATTERNS)}"
            )
        pattern += _FIELD_PATTERNS.get(token, re.escape(token))
    return as_column(text).rlike(rf"\A *{pattern} *\z")


def _parse(text: Column, date_format: str) -> Column:
    """Parse text matching `date_format`, using a faster cast if it can be put in ISO order."""
    format_match = re.fullmatch(r"(y+|M+|d+)(\W)(y+|M+|d+)\2(y+|M+|d+)", date_format)
    if not format_match:
        return F.try_to_date(text, date_format)
    first, separator, second, third = format_match.groups()
    fields = {
        first[0]: F.substring_index(text, separator, 1),
        second[0]: F.substring_index(
            F.substring_index(text, separator, 2), separator, -1
        ),
        third[0]: F.substring_index(text, separator, -1),
    }
    if "MMM" in date_format:
        fields["M"] = F.find_in_set(F.lower(fields["M"]), F.lit(_MONTH_NAMES))
    return F.concat_ws("-", fields["y"], fields["M"], fields["d"]).try_cast("date")


def parse_mixed_date(
    text: ColumnLike, formats: Sequence[str] = EXPORT_DATE_FORMATS
) -> Column:
    """Parse `text` with the first format that yields a valid date; return null if none does.

    Failed parses throw costly JVM exceptions, so each format is guarded by a regex check.
    """
    return F.coalesce(
        *[
            F.when(_matches_format(text, fmt), _parse(F.trim(text), fmt))
            for fmt in formats
        ]
    )


def business_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count weekdays (Mon-Fri) from `start` to `end` inclusive; negative if `end` is earlier."""

    def count_weekdays_before(epoch_day: Column) -> Column:
        since_monday = epoch_day + _EPOCH.weekday()
        return 5 * F.floor(since_monday / 7) + F.least(
            F.pmod(since_monday, 7), F.lit(5)
        )

    first, last = F.unix_date(start), F.unix_date(end)
    return (
        F.when(
            first <= last,
            count_weekdays_before(last + 1) - count_weekdays_before(first),
        )
        .when(
            first > last, count_weekdays_before(last) - count_weekdays_before(first + 1)
        )
        .cast("int")
    )


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return F.datediff(end, start)


def on_or_before(date_col: ColumnLike, deadline: ColumnLike) -> Column:
    """Check whether a date or timestamp is on or before `deadline`, ignoring time of day."""
    return as_column(date_col).cast("date") <= as_column(deadline).cast("date")


def promise_date(ship_date: ColumnLike, lead_days: ColumnLike) -> Column:
    """Add `lead_days` calendar days to `ship_date`; return null outside years 1 to 9999."""
    day = F.unix_date(ship_date) + as_column(lead_days).cast("long")
    return F.when(
        day.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY),
        F.date_from_unix_date(day.try_cast("int")),
    )


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return 12 * F.year(date_col) + F.month(date_col)


def week_start(date_col: ColumnLike) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.date_sub(date_col, F.weekday(date_col))


def iso_weekday(date_col: ColumnLike) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return wall-clock seconds from `start` to `end`, rounded down, treating dates as midnight."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return F.floor(elapsed.cast("decimal(18,6)")).cast("long")
