"""Fit multiplicative carrier and region effects on failures by iterative proportional fitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import safe_ratio
from parcelscope.operators.joins import join_null_safe, join_summary
from parcelscope.operators.measures import failure_counts
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.session import get_partition_count
from parcelscope.workspace import materialize_aggregate

_PASSES_PER_CHECKPOINT = 5


def _fraction(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _rescale_to_margin(*margin_columns: str) -> Column:
    """Rescale `fitted` to sum to the `observed` failures within each `margin_columns` group."""
    window = Window.partitionBy(*margin_columns)
    return F.col("fitted") * _fraction(
        F.sum("observed").over(window), F.sum("fitted").over(window)
    )


def _fit_single_partition(pools: DataFrame, passes: int) -> DataFrame:
    """Run the fitting iterations on a table known to fit in a single partition."""
    carrier_scaled = _rescale_to_margin("local", "pool")
    region_scaled = _rescale_to_margin("region")
    for iteration in range(1, passes + 1):
        pools = pools.withColumn("fitted", carrier_scaled).withColumn(
            "fitted", region_scaled
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            pools = materialize_aggregate(pools)
    return pools


def _scale_by_region(
    pools: DataFrame, estimates: DataFrame, factor: Column
) -> DataFrame:
    """Multiply `fitted` in `pools` by `factor`, a per-region aggregate over `estimates`."""
    joined = join_summary(
        pools, estimates.groupBy("region").agg(factor.alias("factor")), ["region"]
    )
    return joined.withColumn("fitted", F.col("fitted") * F.col("factor"))


def _fit_distributed(pools: DataFrame, passes: int) -> DataFrame:
    """Run the fitting iterations on a larger table without repartitioning it by region.

    Carrier factors are derived from region factors, so each iteration stores one value per region.
    """
    carrier_scaled = _rescale_to_margin("local", "pool")
    correction = _fraction(F.sum("observed"), F.sum("fitted"))
    estimates = pools.withColumns({"factor": F.lit(1.0), "fitted": carrier_scaled})
    for _ in range(passes - 1):
        scaled = _scale_by_region(pools, estimates, F.max("factor") * correction)
        estimates = scaled.withColumn("fitted", carrier_scaled)
    return _scale_by_region(estimates.drop("factor"), estimates, correction).drop(
        "factor"
    )


def carrier_region_effects(deliveries: DataFrame, passes: int = 25) -> DataFrame:
    """Return each pair's observed failures and those expected from its carrier and region effects.

    An `excess_ratio` well above 1 indicates an interaction effect: the pair fails more often than
    the carrier's and the region's overall performance would predict.

    Deliveries are scanned once. Carriers seen in a single region, including typos and free-text
    values whose cardinality grows with the data, are always rescaled alike. They are pooled into
    one row per region during fitting, and their exact shares are restored afterwards.
    """
    is_single_region = F.col("local")
    counts = materialize_aggregate(failure_counts(deliveries, PAIR_COLUMNS))
    pairs = counts.withColumn(
        "local", F.count("*").over(Window.partitionBy("carrier")) == 1
    ).withColumn(
        "pool", F.when(is_single_region, F.col("region")).otherwise(F.col("carrier"))
    )
    pool_keys = ["region", "local", "pool"]
    pools = materialize_aggregate(
        pairs.groupBy(*pool_keys).agg(
            F.sum("failures").alias("observed"),
            F.sum("total_deliveries").cast("double").alias("fitted"),
        )
    )
    fit = (
        _fit_distributed
        if passes and get_partition_count(pools) != 1
        else _fit_single_partition
    )

    pool_share = F.when(
        is_single_region, _fraction(F.col("failures"), F.col("observed"))
    ).otherwise(1.0)
    expected = F.col("fitted") * pool_share
    return join_null_safe(pairs, fit(pools, passes), pool_keys).select(
        *counts.columns,
        expected.alias("expected_failures"),
        safe_ratio("failures", expected).alias("excess_ratio"),
    )
