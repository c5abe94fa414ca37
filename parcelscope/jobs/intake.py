"""Batch jobs for upload ingestion, scan validation, cleaning and round-trip verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED
from parcelscope.operators import uploads
from parcelscope.operators.cleaning import (
    clean_export,
    cleaning_summary,
    column_differences,
)
from parcelscope.operators.measures import sum_or_zero
from parcelscope.operators.perturb import generate_dirty_export
from parcelscope.operators.quality import validate_scans
from parcelscope.schema import DELIVERY_SCHEMA, EXPORT_COLUMNS
from parcelscope.session import run_concurrently
from parcelscope.sources.csv_files import (
    read_raw_export,
    read_written_export,
    write_csv,
    write_export,
)
from parcelscope.sources.file_order import read_lines
from parcelscope.sources.tables import publish


class RowCountError(RuntimeError):
    """Raised when a job's output fails row count reconciliation."""


def ingest_uploads(
    spark: SparkSession, source: DataFrame | str, out_dir: str
) -> DataFrame:
    """Route uploaded CSV lines to raw and quarantine tables; return the rows written to both.

    `source` is a directory of CSV files or a DataFrame of their lines. A single pass writes the
    partitions `lines/table=raw` and `lines/table=quarantine`, plus one for headers and empty lines.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    routed = publish(
        uploads.route_lines(uploads.classify_lines(lines)),
        f"{out_dir}/lines",
        ["table"],
    )
    records = routed.filter(F.col("table") != uploads.SKIPPED)
    return records.select("file_name", "line_no", "verdict", *EXPORT_COLUMNS)


def uploads_to_deliveries(
    spark: SparkSession, source: DataFrame | str, out_dir: str
) -> DataFrame:
    """Build and return a clean deliveries table from CSV uploads, with source line lineage.

    Writes `lines` (as in `ingest_uploads`), `deliveries` and a per-file audit table, `ledger`, to
    `out_dir`. Raises `RowCountError` if the audit counts do not reconcile.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    routed = publish(
        uploads.route_lines(uploads.classify_lines(lines)),
        f"{out_dir}/lines",
        ["table"],
    )
    deliveries = publish(
        uploads.deduplicate_deliveries(routed), f"{out_dir}/deliveries"
    )
    file_audit = publish(
        uploads.build_file_audit(routed, deliveries), f"{out_dir}/ledger"
    )

    audited_count = sum(
        map(F.col, ("skipped", "malformed", "bad_id", "repeated", "kept"))
    )
    mismatch_count, expected_rows = (
        file_audit.join(lines.groupBy("file_name").count(), "file_name", "full")
        .agg(F.count_if(~audited_count.eqNullSafe(F.col("count"))), sum_or_zero("kept"))
        .first()
    )
    if mismatch_count or expected_rows != deliveries.count():
        raise RowCountError(
            f"the ledger misses lines of {mismatch_count} files, or rows of the table"
        )
    return deliveries


def validate_export(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate scans against the delivery record rules; return one row per rule violation.

    A single pass writes each original scan and its `broken_rules` to `scans/table=accepted` or
    `scans/table=quarantine`. Either partition can be passed to the cleaning job as an export.
    """
    table = F.when(F.size("broken_rules") == 0, "accepted").otherwise("quarantine")
    routed = publish(
        validate_scans(raw).withColumn("table", table), f"{out_dir}/scans", ["table"]
    )
    accepted, quarantine = (
        routed.filter(F.col("table") == t) for t in ("accepted", "quarantine")
    )
    n_read, n_valid, n_invalid = run_concurrently(
        raw.sparkSession, raw.count, accepted.count, quarantine.count
    )
    if n_valid + n_invalid != n_read:
        raise RowCountError(
            f"read {n_read} scans, but accepted {n_valid} and quarantined {n_invalid}"
        )
    return quarantine.select(
        "source_seq", F.explode("broken_rules").alias("rule"), "delivery_id"
    )


def clean_to_csv(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned rows to `clean` and counts to `summary` as CSV; return the rows read back."""
    write_export(clean_export(raw), f"{out_dir}/clean")
    cleaned = read_written_export(raw.sparkSession, f"{out_dir}/clean", DELIVERY_SCHEMA)
    write_csv(cleaning_summary(raw, cleaned), f"{out_dir}/summary")
    return cleaned


def run_cleaning_round_trip(
    deliveries: DataFrame, out_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write `deliveries` as a dirty export, read it back, clean it and return the result.

    The `differences` output counts mismatched values per column. For clean input, the only
    mismatches are the regions that were blanked.
    """
    write_export(generate_dirty_export(deliveries, seed), f"{out_dir}/export")
    export = read_raw_export(
        deliveries.sparkSession, f"{out_dir}/export", gapless=False
    )
    cleaned = publish(clean_export(export), f"{out_dir}/clean")
    write_csv(
        column_differences(deliveries, cleaned, "delivery_id"), f"{out_dir}/differences"
    )
    return cleaned
