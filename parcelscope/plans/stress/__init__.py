"""Inject data quality issues into the stored table to test cleaning jobs at full scale."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import intake
from parcelscope.operators import perturb
from parcelscope.schema import DATE_COLUMNS, LABEL_COLUMNS
from parcelscope.sources.csv_files import write_export
from parcelscope.sources.tables import load_deliveries
from parcelscope.workspace import create_unique_path, stage

_KEY = ("delivery_id",)


def dirty_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deliveries as a dirty export with all four kinds of data quality issue."""
    dirty_df = stage(
        perturb.generate_dirty_export(load_deliveries(spark, data_dir, all_cores=True))
    )
    out_dir = out_dir or create_unique_path(spark, "dirty")
    write_export(dirty_df, f"{out_dir}/export")
    return dirty_df


def cleaning_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Perturb and then clean deliveries to verify that cleaning reverses the injected issues."""
    deliveries = load_deliveries(spark, data_dir, all_cores=True)
    return intake.run_cleaning_round_trip(
        deliveries, out_dir or create_unique_path(spark, "round-trip")
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with 2% of rows duplicated, to test deduplication in isolation."""
    return perturb.inject_duplicates(load_deliveries(spark, data_dir), _KEY)


def scramble_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with mixed-format date strings, to test date parsing in isolation."""
    return perturb.scramble_dates(load_deliveries(spark, data_dir), DATE_COLUMNS, _KEY)


def scramble_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with 15% of labels recased or padded, to test label cleaning alone."""
    return perturb.scramble_labels(
        load_deliveries(spark, data_dir), LABEL_COLUMNS, _KEY
    )


def blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with 1% of regions set to null, to test null handling in isolation."""
    return perturb.inject_nulls(load_deliveries(spark, data_dir), "region", _KEY)
