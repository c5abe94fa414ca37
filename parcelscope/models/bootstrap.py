"""Bootstrap confidence intervals for failure cost per delivery, which ROI estimates depend on."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED, random_bits
from parcelscope.operators.finance import price_failures

_INTERVAL_SCHEMA = "region string, total_deliveries bigint, mean_cost double, cost_low double, cost_high double"


def _cost_histogram(deliveries: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Count deliveries (`rows`) by region and cost (`cents`)."""
    cost_cents = (100 * F.coalesce("cost_per_failure", F.lit(0))).cast("long")
    successes = F.col("total_deliveries") - F.col("failures")
    cost_counts = F.stack(
        F.lit(2), cost_cents, F.col("failures"), F.lit(0).cast("long"), successes
    )
    return (
        price_failures(deliveries, rate_card, ["region"])
        .select("region", cost_counts.alias("cents", "rows"))
        .where(F.col("rows") > 0)
        .groupBy("region", "cents")
        .agg(F.sum("rows").alias("rows"))
    )


def failure_cost_intervals(
    deliveries: DataFrame,
    rate_card: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each region's mean cost per delivery with a percentile bootstrap interval.

    Resampling rows with replacement is equivalent to one multinomial draw over the distinct costs.
    Each region therefore reduces to one row per rate card price, regardless of its volume.
    """

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("cents")
        counts = histogram["rows"].to_numpy()
        costs = histogram["cents"].to_numpy() / 100
        sample_size = counts.sum()
        rng = np.random.default_rng(int(histogram["seed"].iloc[0]) % 2**64)
        means = (
            rng.multinomial(sample_size, counts / sample_size, n_resamples)
            @ costs
            / sample_size
        )
        low, high = np.quantile(
            means, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        )
        return pd.DataFrame(
            [
                (
                    histogram["region"].iloc[0],
                    sample_size,
                    counts @ costs / sample_size,
                    low,
                    high,
                )
            ]
        )

    return (
        _cost_histogram(deliveries, rate_card)
        .withColumn("seed", random_bits(["region"], seed, "bootstrap"))
        .groupBy("region")
        .applyInPandas(compute_interval, _INTERVAL_SCHEMA)
    )
