"""Streaming jobs, backfilled from the stored tables in multiple batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.tables import load_scans, load_table
from parcelscope.streaming import intake, monitors
from parcelscope.streaming.inbox import backfill
from parcelscope.workspace import create_unique_path


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded CSV file once on arrival and track per-file counts."""
    job = intake.UploadIngest(
        spark, out_dir or create_unique_path(spark, "upload-stream")
    )
    lines = load_table(spark, data_dir, "export_lines", all_cores=True)
    return backfill(job, lines, F.hash("file_name"))


def stream_clean_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean scans as they arrive and append each delivery to the clean table exactly once."""
    job = intake.CleanDeliveries(
        spark, out_dir or create_unique_path(spark, "clean-stream")
    )
    return backfill(job, load_scans(spark, data_dir), "source_seq")


def stream_latest_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest status per delivery, handling late and out-of-order scans."""
    job = intake.LatestStatus(
        spark, out_dir or create_unique_path(spark, "status-stream")
    )
    return backfill(job, load_scans(spark, data_dir), "source_seq")


def stream_late_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count scans per day, quarantining rather than dropping those over three days late."""
    job = intake.LateScans(spark, out_dir or create_unique_path(spark, "late-stream"))
    return backfill(job, load_scans(spark, data_dir), F.unix_date("export_date"))


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain first-attempt and OTIF rates per ship date and region."""
    job = monitors.DailyKpis(spark, out_dir or create_unique_path(spark, "kpi-stream"))
    return backfill(job, load_scans(spark, data_dir), "source_seq")


def stream_hotspots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the eight worst region-carrier pairs as corrections retract earlier outcomes."""
    job = monitors.LiveHotspots(
        spark, out_dir or create_unique_path(spark, "hotspot-stream")
    )
    return backfill(job, load_scans(spark, data_dir), "source_seq")


def stream_failure_cost(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price failures as they arrive and maintain a running cost per carrier and month."""
    out_dir = out_dir or create_unique_path(spark, "cost-stream")
    job = monitors.RunningFailureCost(
        spark, out_dir, load_table(spark, data_dir, "rate_card")
    )
    return backfill(job, load_scans(spark, data_dir), "source_seq")


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert while a carrier's seven-day failure rate is at least 30%."""
    job = monitors.FailureAlerts(
        spark, out_dir or create_unique_path(spark, "alert-stream")
    )
    return backfill(job, load_scans(spark, data_dir), "source_seq")
