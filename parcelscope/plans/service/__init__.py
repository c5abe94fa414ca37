"""Service levels by carrier, order, distance and time."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import history, lead_times, service, trends
from parcelscope.sources.tables import load_deliveries, load_scans, load_table


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered, failed and OTIF flags and the lead time for each delivery."""
    return service.classify_delivery_outcomes(load_deliveries(spark, data_dir))


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each status from the reason code and dates, and flag mismatched stored statuses."""
    return service.classify_outcome(load_deliveries(spark, data_dir))


def promise_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promised date with the date implied by the order's agreed lead time."""
    terms = load_table(spark, data_dir, "order_terms")
    return service.promise_date_check(load_deliveries(spark, data_dir), terms)


def otif_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's OTIF misses: failed, late, incomplete, or late and incomplete."""
    return service.otif_loss_breakdown(load_deliveries(spark, data_dir))


def order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OTIF per customer order. An order is OTIF only if all its deliveries are."""
    return service.order_otif(load_deliveries(spark, data_dir))


def distance_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure, OTIF and lead time metrics per carrier and distance band."""
    return service.distance_band_performance(load_deliveries(spark, data_dir))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lead time percentiles per region and carrier to show achievable SLAs."""
    return lead_times.lead_time_percentiles(load_deliveries(spark, data_dir))


def slow_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose lead time is a high outlier for their carrier."""
    return lead_times.slow_deliveries(load_deliveries(spark, data_dir))


def weekly_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly first-attempt and OTIF rates per carrier."""
    return trends.weekly_carrier_trend(load_deliveries(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 28-day failure rate per region, carrier and ship date."""
    return trends.rolling_failure_rate(load_deliveries(spark, data_dir))


def failure_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month failure rate change into carrier mix and rate effects."""
    return trends.failure_change_drivers(load_deliveries(spark, data_dir))


def in_transit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-transit and overdue parcels per carrier at the end of each ship date."""
    return trends.in_transit_backlog(load_deliveries(spark, data_dir))


def time_to_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's time to redeliver failed parcels, treating open ones as censored."""
    return history.time_to_redelivery(load_scans(spark, data_dir))
