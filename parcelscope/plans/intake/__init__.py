"""Plans that ingest, validate, clean and write exports."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import intake
from parcelscope.operators import cleaning, relational, uploads
from parcelscope.schema import EXPORT_COLUMNS
from parcelscope.sources import csv_files
from parcelscope.sources.tables import load_scans, load_table, publish
from parcelscope.workspace import create_unique_path


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse depot CSV uploads using each file's header and quarantine invalid lines."""
    lines = load_table(spark, data_dir, "export_lines", all_cores=True)
    return intake.ingest_uploads(
        spark, lines, out_dir or create_unique_path(spark, "uploads")
    )


def depot_files_to_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load depot CSV uploads into a clean table, with an audit covering every input line."""
    lines = load_table(spark, data_dir, "export_lines", all_cores=True)
    return intake.uploads_to_deliveries(
        spark, lines, out_dir or create_unique_path(spark, "depots")
    )


def append_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the ERP export with the valid upload lines and publish them as one raw table."""
    lines = load_table(spark, data_dir, "export_lines", all_cores=True)
    uploaded = uploads.get_accepted_rows(uploads.classify_lines(lines))
    out_dir = out_dir or create_unique_path(spark, "all-exports")
    return publish(
        uploads.combine_exports(load_scans(spark, data_dir), uploaded), f"{out_dir}/raw"
    )


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 150 records of the raw export, before any cleaning."""
    return relational.preview(
        load_scans(spark, data_dir).select("source_seq", *EXPORT_COLUMNS)
    )


def write_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw export as CSV files and read it back, preserving raw values and row order."""
    out_dir = out_dir or create_unique_path(spark, "export")
    csv_files.write_export(
        load_scans(spark, data_dir), f"{out_dir}/export", order_by="source_seq"
    )
    stored = csv_files.read_raw_export(spark, f"{out_dir}/export")
    return stored.withColumnRenamed("source_seq", "position")


def validate_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each scan against the delivery record rules and quarantine invalid rows."""
    out_dir = out_dir or create_unique_path(spark, "validation")
    return intake.validate_export(load_scans(spark, data_dir, all_cores=True), out_dir)


def clean_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw export into a clean, typed table with one row per delivery."""
    return intake.clean_to_csv(
        load_scans(spark, data_dir), out_dir or create_unique_path(spark, "clean")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's raw and cleaned labels, with the promised lead time in business days."""
    return cleaning.cleaning_audit(load_scans(spark, data_dir, all_cores=True))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, and the duplicates removed."""
    return cleaning.reconcile_counts(load_scans(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first scan of each delivery, with its raw values unchanged."""
    return relational.deduplicate(
        load_scans(spark, data_dir), ["delivery_id"], ["source_seq"]
    )
