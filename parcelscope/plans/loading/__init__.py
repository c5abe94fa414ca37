"""Incremental loads from the export into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs.loading import MergedDeliveries, MonthlyKpis, IncrementalLoader
from parcelscope.operators import restatements
from parcelscope.sources.tables import load_deliveries, load_scans
from parcelscope.workspace import create_unique_path


def append_new_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new deliveries from the daily export batches and return the load audit log."""
    loader = IncrementalLoader(spark, out_dir or create_unique_path(spark, "pulls"))
    loader.start_from(load_deliveries(spark, data_dir))
    loader.load(load_scans(spark, data_dir), steps=2)
    return loader.ledger()


def upsert_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the stored table, keeping the latest version of each delivery."""
    out_dir = out_dir or create_unique_path(spark, "merge")
    target = MergedDeliveries(spark, f"{out_dir}/merged_deliveries")
    target.start_from(load_deliveries(spark, data_dir))
    target.merge(load_scans(spark, data_dir))
    return target.table()


def refresh_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store KPIs by month, then overwrite only the months affected by the export.

    The underlying deliveries are stored alongside the KPIs, so the next export loaded into the
    same directory is applied incrementally.
    """
    out_dir = out_dir or create_unique_path(spark, "kpis")
    merged_deliveries = MergedDeliveries(spark, f"{out_dir}/counted_deliveries")
    merged_deliveries.start_from(load_deliveries(spark, data_dir))
    kpis = MonthlyKpis(spark, f"{out_dir}/monthly_kpis")
    kpis.start_from(merged_deliveries.table())
    raw = load_scans(spark, data_dir)
    kpis.refresh(merged_deliveries.table(), raw)
    merged_deliveries.merge(raw)
    return kpis.table()


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPIs as of each daily batch, with counts of later restatements."""
    deliveries = load_deliveries(spark, data_dir)
    raw = load_scans(spark, data_dir)
    return restatements.kpi_restatements(deliveries, raw)
