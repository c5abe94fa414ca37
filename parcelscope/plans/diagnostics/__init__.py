"""Core diagnostics and the jobs that save and report them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import reporting
from parcelscope.operators import diagnostics, measures
from parcelscope.operators import lead_times as timing
from parcelscope.operators.relational import union_tables, apply_slicers
from parcelscope.schema import HOTSPOT_COUNT, MIN_ROWS, PAIR_COLUMNS
from parcelscope.sources.tables import load_deliveries, load_scans, load_table
from parcelscope.workspace import create_unique_path

# Exploratory queries that `run_named_sql` runs when the caller provides no statements.
OVERVIEW_STATEMENTS = {
    "period": """
        SELECT count(*) AS deliveries, min(ship_date) AS first_day, max(ship_date) AS last_day
        FROM deliveries
    """,
    "failures_by_region": """
        SELECT region, count(*) AS deliveries, count_if(delivery_status ILIKE 'failed%') AS failures
        FROM deliveries
        GROUP BY ALL
    """,
    "statuses_and_reasons": """
        SELECT delivery_status, failure_reason_code, count(*) AS deliveries
        FROM deliveries
        GROUP BY ALL
    """,
}


def first_attempt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deliveries that arrived on the first attempt, on time or late."""
    return measures.first_attempt_rate(load_deliveries(spark, data_dir))


def otif_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deliveries that arrived on time and in full (OTIF)."""
    return measures.otif_rate(load_deliveries(spark, data_dir))


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery failure rate per region."""
    return measures.failure_rate(load_deliveries(spark, data_dir), ["region"])


def avg_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days from shipment to delivery per region."""
    return measures.avg_lead_time(load_deliveries(spark, data_dir), ["region"])


def failure_hotspots(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    hotspot_count: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Return the region-carrier pairs with the highest failure rates (eight by default)."""
    filtered = apply_slicers(load_deliveries(spark, data_dir), region=regions)
    return diagnostics.failure_hotspots(filtered, PAIR_COLUMNS, min_rows, hotspot_count)


def root_cause_breakdown(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = ()
) -> DataFrame:
    """Count failures per reason code, with each reason's share of the total."""
    filtered = apply_slicers(load_deliveries(spark, data_dir), region=regions)
    return diagnostics.root_cause_breakdown(filtered)


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from shipment to delivery for each delivered parcel."""
    return timing.lead_times(load_deliveries(spark, data_dir))


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of lead times per carrier."""
    return timing.lead_time_stats(load_deliveries(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per status, most frequent first."""
    return diagnostics.status_counts(load_deliveries(spark, data_dir))


def headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight headline metrics without writing any output."""
    return diagnostics.headline(load_deliveries(spark, data_dir))


def format_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored table's headline metrics for display."""
    return diagnostics.format_findings(headline(spark, data_dir))


def run_named_sql(
    spark: SparkSession, data_dir: str, statements: Mapping[str, str] | None = None
) -> DataFrame:
    """Run named SQL statements on the `deliveries` table and return each result row as JSON."""
    results = diagnostics.run_sql(
        load_deliveries(spark, data_dir), statements or OVERVIEW_STATEMENTS
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "result_row"
    )
    return union_tables(
        *[
            result.select(F.lit(name).alias("name"), row_json)
            for name, result in results.items()
        ]
    )


def run_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all diagnostics in one scan, save their results and return the headline metrics."""
    out_dir = out_dir or create_unique_path(spark, "diagnostics")
    return reporting.run_diagnostics(spark, load_deliveries(spark, data_dir), out_dir)


def sliced_diagnostics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] = (),
    carriers: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    hotspot_count: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Publish diagnostics for each saved slicer view and return their headline metrics.

    If `regions` or `carriers` are given, they define a single view (ID 0) that is used instead.
    """
    if regions or carriers:
        selections = [
            F.lit(list(items)).cast("array<string>") for items in (regions, carriers)
        ]
        views = (
            spark.range(1)
            .select("id", *selections)
            .toDF("view_id", "regions", "carriers")
        )
    else:
        views = load_table(spark, data_dir, "slicer_views")
    out_dir = out_dir or create_unique_path(spark, "views")
    deliveries = load_deliveries(spark, data_dir)
    return reporting.publish_sliced_diagnostics(
        deliveries, views, f"{out_dir}/views", min_rows, hotspot_count
    )


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    hotspot_count: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Publish the source table for each report sheet and return a manifest."""
    raw = load_scans(spark, data_dir, all_cores=True)
    filtered = apply_slicers(load_deliveries(spark, data_dir), region=regions)
    out_dir = out_dir or create_unique_path(spark, "report")
    return reporting.publish_report(raw, filtered, out_dir, min_rows, hotspot_count)


def export_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    hotspot_count: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Build and publish the full report from the raw export and return all its metrics."""
    export_path = f"{data_dir}/raw_export.parquet"
    out_dir = out_dir or create_unique_path(spark, "report")
    return reporting.export_to_report(
        spark, export_path, out_dir, "parquet", regions, min_rows, hotspot_count
    )


def export_to_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the formatted findings from the raw export, resuming any interrupted run."""
    out_dir = out_dir or create_unique_path(spark, "findings")
    return reporting.export_to_findings(
        spark, f"{data_dir}/raw_export.parquet", out_dir
    )
