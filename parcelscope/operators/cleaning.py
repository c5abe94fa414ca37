"""Clean the raw export (one row per scan) into a typed table with one row per delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike
from parcelscope.functions.dates import business_days, parse_mixed_date
from parcelscope.functions.labels import empty_to_null, standardize_label
from parcelscope.functions.numbers import parse_whole_number
from parcelscope.operators.measures import sum_or_zero
from parcelscope.operators.relational import union_tables, deduplicate, require_columns
from parcelscope.schema import DATE_COLUMNS, EXPORT_COLUMNS, ID_COLUMNS, LABEL_COLUMNS


def _clean_value(name: str) -> Column:
    if name in LABEL_COLUMNS:
        return standardize_label(name)
    if name in DATE_COLUMNS:
        return parse_mixed_date(name)
    if name in ID_COLUMNS:
        return parse_whole_number(name, "bigint")
    if name == "distance_miles":
        return parse_whole_number(name)
    return empty_to_null(name)


def clean_values(raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Clean the string columns of `raw` that are listed in `columns`, without dropping rows.

    Labels are standardized or set to `Unknown`. Dates and numbers that cannot be parsed
    become null.
    """
    string_columns = [
        name for name, dtype in raw.dtypes if dtype == "string" and name in columns
    ]
    return raw.withColumns({name: _clean_value(name) for name in string_columns})


def clean_export(
    raw: DataFrame, order_by: Sequence[ColumnLike] = ("source_seq",)
) -> DataFrame:
    """Deduplicate to the first scan per delivery by `order_by`, then clean its values.

    The first scan is kept even if a later one is more complete, and no delivery is rejected.
    Deduplicating first avoids cleaning discarded rows. A missing or unparseable delivery id fails
    the job, as such scans would be treated as duplicates of each other; quarantine them beforehand.
    """
    require_columns(raw.columns, EXPORT_COLUMNS)
    invalid_id_error = F.raise_error(
        F.concat_ws(": ", F.lit("unreadable delivery_id"), "_given_id")
    )
    parsed = clean_values(
        raw.withColumn("_given_id", F.col("delivery_id")), ["delivery_id"]
    )
    validated = parsed.withColumn(
        "delivery_id", F.coalesce("delivery_id", invalid_id_error)
    )
    first_scans = deduplicate(validated, ["delivery_id"], order_by)
    return clean_values(first_scans.select(*EXPORT_COLUMNS))


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Run `clean_export`, keeping the latest scan of each delivery."""
    return clean_export(raw, [F.desc("source_seq")])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return each scan's raw and cleaned labels and its promised lead time in business days."""
    audit_columns = []
    for prefix, name in zip(("region", "carrier", "status"), LABEL_COLUMNS):
        audit_columns.append(F.col(name).alias(f"{prefix}_raw"))
        audit_columns.append(standardize_label(name).alias(f"{prefix}_clean"))
    return clean_values(raw, ["ship_date", "promised_delivery_date"]).select(
        "source_seq",
        "delivery_id",
        *audit_columns,
        business_days("ship_date", "promised_delivery_date").alias(
            "promised_business_days"
        ),
    )


def reconcile_counts(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Return one row with the raw row count, the clean row count and their difference.

    If `clean` is omitted, its row count is derived by grouping `raw` by delivery id.
    """
    row_count = F.count("*")
    if clean is None:
        counts = raw.groupBy("delivery_id").agg(
            row_count.alias("raw"), F.lit(1).alias("clean")
        )
    else:
        counts = union_tables(
            raw.agg(row_count.alias("raw")), clean.agg(row_count.alias("clean"))
        )
    return counts.agg(
        sum_or_zero("raw").alias("raw_rows"),
        sum_or_zero("clean").alias("clean_rows"),
        (sum_or_zero("raw") - sum_or_zero("clean")).alias("rows_removed"),
    )


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return a cleaning run's row counts: `raw_rows`, `clean_rows` and per-status `status_rows`."""
    status_counts = clean.groupBy("delivery_status").agg(
        F.count("*").alias("row_count")
    )
    items = {
        "raw_rows": raw.agg(F.count("*").alias("row_count")),
        "clean_rows": status_counts.agg(sum_or_zero("row_count").alias("row_count")),
        "status_rows": status_counts,
    }
    labelled = [
        counts.withColumn("item", F.lit(item)) for item, counts in items.items()
    ]
    return union_tables(*labelled).select("item", "delivery_status", "row_count")


def column_differences(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Count mismatched rows per column between two tables joined on a unique `key`.

    The comparison is null-safe. The row for `key` itself counts keys present in only one table.
    """
    columns = expected.columns
    joined = expected.select(key, F.struct(*columns).alias("expected")).join(
        actual.select(key, F.struct(*columns).alias("found")), key, "full"
    )
    mismatch_counts = joined.agg(
        *[
            F.count_if(~F.col("expected")[name].eqNullSafe(F.col("found")[name])).alias(
                name
            )
            for name in columns
        ]
    )
    return mismatch_counts.unpivot([], columns, "column_name", "differing_rows")
