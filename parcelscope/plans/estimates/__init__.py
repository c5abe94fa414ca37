"""Approximate results with quantified error: sketches, samples and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs.training import publish_forecast, train_and_score
from parcelscope.models.dispatch import (
    DEFAULT_CUTOFF,
    FailureReason,
    FailureRisk,
    LeadTime,
)
from parcelscope.operators import sampling, sketches
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.sources.tables import load_deliveries, load_scans, publish
from parcelscope.workspace import create_unique_path


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and failed orders per carrier from stored monthly sketches."""
    monthly_sketches = sketches.monthly_order_sketches(load_deliveries(spark, data_dir))
    out_dir = out_dir or create_unique_path(spark, "sketches")
    return sketches.estimate_orders(
        publish(monthly_sketches, f"{out_dir}/order_sketches")
    )


def approx_export_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-carrier quantiles of scan-to-export lag, which affects dashboard freshness."""
    return sketches.export_lag_quantiles(load_scans(spark, data_dir, all_cores=True))


def approx_frequent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that each account for at least 0.5% of all failures."""
    return sketches.find_frequent_failures(load_deliveries(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample for manual audit, stratified by region and carrier."""
    deliveries = load_deliveries(spark, data_dir)
    return sampling.stratified_sample(
        deliveries.select("delivery_id", *PAIR_COLUMNS, "delivery_status")
    )


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a failure risk model on earlier shipments and score the later ones."""
    out_dir = out_dir or create_unique_path(spark, "failure-risk")
    return train_and_score(
        FailureRisk(cutoff), load_deliveries(spark, data_dir), out_dir
    )


def lead_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to predict lead time in days, with the promised date as the baseline."""
    out_dir = out_dir or create_unique_path(spark, "lead-time")
    return train_and_score(LeadTime(cutoff), load_deliveries(spark, data_dir), out_dir)


def failure_reason_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a classifier to infer the reason for failures with a missing or unrecognised code."""
    out_dir = out_dir or create_unique_path(spark, "failure-reason")
    return train_and_score(
        FailureReason(cutoff), load_deliveries(spark, data_dir), out_dir
    )


def failure_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each region's daily shipments and failures four weeks ahead."""
    out_dir = out_dir or create_unique_path(spark, "forecast")
    return publish_forecast(load_deliveries(spark, data_dir), out_dir, cutoff)
