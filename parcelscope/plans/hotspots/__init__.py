"""Failure hotspot analysis and remediation options."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.models import effects, reallocation, segments, shrinkage
from parcelscope.operators import hotspots, patterns
from parcelscope.operators.diagnostics import failure_hotspots
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.sources.csv_files import write_csv
from parcelscope.sources.tables import load_deliveries
from parcelscope.workspace import create_unique_path


def hotspot_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region-carrier pair's failure rate and its lift over the overall rate."""
    return hotspots.hotspot_lift(load_deliveries(spark, data_dir))


def severity_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalise the hotspot failure rates for use in a colour scale."""
    hotspot_rates = failure_hotspots(load_deliveries(spark, data_dir)).select(
        *PAIR_COLUMNS, "failure_rate_pct"
    )
    return hotspots.severity_scale(hotspot_rates)


def hotspot_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotspot's failure reasons with the overall distribution."""
    return hotspots.hotspot_root_causes(load_deliveries(spark, data_dir))


def worst_carrier_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst carriers per region, with the region's overall failure rate."""
    return hotspots.worst_carrier_by_region(load_deliveries(spark, data_dir))


def hotspot_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a failure rate confidence interval per pair to distinguish hotspots from noise."""
    return hotspots.hotspot_confidence(load_deliveries(spark, data_dir))


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of high-failure months per pair to separate chronic and transient hotspots."""
    return hotspots.hotspot_persistence(load_deliveries(spark, data_dir))


def shrunk_hotspot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink failure rates toward the overall rate to reduce noise for low-volume pairs."""
    return shrinkage.shrunk_hotspot_rates(load_deliveries(spark, data_dir))


def carrier_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that fail more often than their carrier and region effects predict."""
    return effects.carrier_region_effects(load_deliveries(spark, data_dir))


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all combinations of up to three shipment attributes with high failure rate lift."""
    return patterns.failure_patterns(load_deliveries(spark, data_dir))


def hotspot_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down path to the segment where each main failure reason is concentrated."""
    return patterns.hotspot_drilldown(load_deliveries(spark, data_dir))


def failure_profile_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster region-carrier pairs by failure profile so remediation can target each segment."""
    profiles = segments.failure_profiles(load_deliveries(spark, data_dir))
    segmented = segments.segment_profiles(profiles)
    out_dir = out_dir or create_unique_path(spark, "segments")
    write_csv(segments.describe_segments(segmented), f"{out_dir}/segments")
    return segmented


def carrier_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failures avoided if each carrier matched the best one in the same region."""
    return hotspots.carrier_switch_savings(load_deliveries(spark, data_dir))


def carrier_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each region's volume across carriers to minimise expected failures."""
    return reallocation.carrier_reallocation(load_deliveries(spark, data_dir))
