"""Plans that build the dashboard's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_start
from parcelscope.functions.outcomes import is_marked_late
from parcelscope.operators import dashboard, measures, relational
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.sources.csv_files import publish_bi_extract
from parcelscope.sources.tables import load_deliveries, load_table, publish
from parcelscope.workspace import create_unique_path

LONG_HAUL_MILES = 300


def bi_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the CSV extract for import into a BI tool and read it back."""
    out_dir = out_dir or create_unique_path(spark, "extract")
    deliveries = load_deliveries(spark, data_dir, all_cores=True)
    return publish_bi_extract(deliveries, f"{out_dir}/extract")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the data for every visual, both unfiltered and for each region slicer value."""
    visuals = dashboard.dashboard_visuals(load_deliveries(spark, data_dir))
    out_dir = out_dir or create_unique_path(spark, "dashboard")
    return publish(visuals, f"{out_dir}/visuals")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, first-attempt rate, OTIF, lead time and worst hotspot cards."""
    return dashboard.kpi_cards(load_deliveries(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lead time and total volume per carrier."""
    return dashboard.carrier_scorecard(load_deliveries(spark, data_dir))


def failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full region-by-carrier matrix of failure rates."""
    return dashboard.failure_matrix(load_deliveries(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures for each saved slicer view."""
    views = load_table(spark, data_dir, "slicer_views")
    return dashboard.sliced_measures(load_deliveries(spark, data_dir), views)


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's measures and mean distance under all groupings of region, carrier, month."""
    deliveries = load_deliveries(spark, data_dir).withColumn(
        "ship_month", month_start("ship_date")
    )
    distance_measure = {"avg_distance_miles": measures.Measure.mean("distance_miles")}
    cube = measures.build_measure_cube(
        deliveries,
        measures.dashboard_measures() | distance_measure,
        [*PAIR_COLUMNS, "ship_month"],
    )
    return cube.withColumnRenamed("by_ship_month", "by_month")


def conditional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete but late long-haul deliveries and sum their miles per region and carrier."""
    conditions = [
        is_marked_late(),
        F.col("order_complete") == "Y",
        F.col("distance_miles") >= LONG_HAUL_MILES,
    ]
    totals = relational.conditional_totals(
        load_deliveries(spark, data_dir), "distance_miles", conditions, PAIR_COLUMNS
    )
    return totals.withColumnRenamed("matching_total", "matching_miles")
