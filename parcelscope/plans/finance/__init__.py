"""Delivery failure costs and remediation ROI."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelscope.models import bootstrap
from parcelscope.operators import finance
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.sources.tables import load_deliveries, load_table, publish
from parcelscope.workspace import create_unique_path


def _load_deliveries_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_deliveries(spark, data_dir), load_table(spark, data_dir, "rate_card")


def failure_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of failed deliveries per region and carrier, priced by failure reason."""
    return finance.failure_cost(
        *_load_deliveries_and_rates(spark, data_dir), PAIR_COLUMNS
    )


def failure_cost_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank region, carrier and reason combinations by failure cost for Pareto analysis."""
    return finance.failure_cost_pareto(*_load_deliveries_and_rates(spark, data_dir))


def failure_cost_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each region's failure cost per delivery."""
    return bootstrap.failure_cost_intervals(
        *_load_deliveries_and_rates(spark, data_dir)
    )


def scenario_roi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and publish the failure cost and remediation ROI per carrier and scenario."""
    scenarios = load_table(spark, data_dir, "scenarios")
    roi = finance.scenario_roi(
        *_load_deliveries_and_rates(spark, data_dir), scenarios, ["carrier"]
    )
    out_dir = out_dir or create_unique_path(spark, "scenarios")
    return publish(roi, f"{out_dir}/scenario_roi")


def annual_roi(
    spark: SparkSession,
    data_dir: str,
    parcels_per_year: int | None = None,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Compute the annual addressable failure cost and the remediation ROI per scenario."""
    inputs = *_load_deliveries_and_rates(spark, data_dir), load_table(
        spark, data_dir, "scenarios"
    )
    return finance.annual_roi(*inputs, parcels_per_year, period)


def market_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each market's annual failure cost and remediation ROI from the observed rates."""
    tables = [
        load_table(spark, data_dir, name) for name in ("scenarios", "market_volumes")
    ]
    return finance.market_roi(*_load_deliveries_and_rates(spark, data_dir), *tables)


def roi_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remediation ROI per region over a grid of adoption and effectiveness values."""
    grid = finance.sensitivity_grid(load_table(spark, data_dir, "scenarios"))
    return finance.roi_sensitivity(
        *_load_deliveries_and_rates(spark, data_dir), grid, ["region"]
    )


def fix_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region-carrier pairs where remediation covers its cost, in rollout order."""
    scenarios = load_table(spark, data_dir, "scenarios")
    return finance.fix_targeting(
        *_load_deliveries_and_rates(spark, data_dir), scenarios
    )
