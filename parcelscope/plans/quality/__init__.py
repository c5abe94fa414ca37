"""Data quality issues in the export and their impact."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import history, quality, spelling
from parcelscope.sources.tables import load_deliveries, load_scans


def export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and dirty values per daily batch and column to detect source degradation."""
    return quality.export_quality_profile(load_scans(spark, data_dir))


def dirt_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down label quality issues by type and dates by format."""
    return quality.dirt_breakdown(load_scans(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish redundant duplicate scans from duplicates with conflicting values."""
    return quality.duplicate_conflicts(load_scans(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of region, carrier and status, with its clean label and frequency."""
    return quality.label_variants(load_scans(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how label standardisation and deduplication affect the headline rates."""
    return quality.cleaning_impact(load_scans(spark, data_dir))


def carrier_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt carriers in the export to the closest match in the stored table."""
    raw = load_scans(spark, data_dir)
    deliveries = load_deliveries(spark, data_dir)
    return spelling.repair_carrier_typos(raw, deliveries)


def carrier_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster carrier spellings linked by single typos, without a list of canonical names."""
    return spelling.cluster_carrier_spellings(load_scans(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each delivery's status history with validity intervals."""
    return history.status_history(load_scans(spark, data_dir))
