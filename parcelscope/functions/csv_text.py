"""Strict CSV record parsing that rejects malformed input Spark's parser would accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields; return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"),
        F.transform(raw_fields, _unquote),
    )


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of double quotes."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
