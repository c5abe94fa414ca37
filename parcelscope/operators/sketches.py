"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_start, seconds_between
from parcelscope.functions.labels import standardize_label
from parcelscope.functions.outcomes import is_failed
from parcelscope.operators.joins import with_totals
from parcelscope.workspace import materialize

# 2^14 registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14

# The maximum relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def monthly_order_sketches(deliveries: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all orders and failed orders per carrier and ship month.

    Unlike distinct counts, sketches can be merged into any longer period.
    """
    failed_order_id = F.when(is_failed(), F.col("order_id"))
    return deliveries.groupBy(
        "carrier", month_start("ship_date").alias("ship_month")
    ).agg(
        F.count("*").alias("total_deliveries"),
        F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg(failed_order_id, _SKETCH_BITS).alias("failed_orders"),
    )


def estimate_orders(sketches: DataFrame) -> DataFrame:
    """Estimate each carrier's monthly and overall order counts from `monthly_order_sketches`."""

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name))

    counts = {
        "total_deliveries": F.sum("total_deliveries"),
        "order_count": estimate_distinct("orders"),
        "failed_order_count": estimate_distinct("failed_orders"),
    }
    return (
        sketches.groupingSets(
            [["carrier", "ship_month"], ["carrier"]], "carrier", "ship_month"
        )
        .agg(
            (F.grouping("ship_month") == 1).alias("all_months"),
            *[count.alias(name) for name, count in counts.items()],
        )
        .select("carrier", "all_months", "ship_month", *counts)
    )


def export_lag_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the lag in seconds from scan to export date, per standardized carrier."""
    lags = raw.select(
        standardize_label("carrier").alias("carrier"),
        seconds_between("scanned_at", "export_date").alias("lag"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summary = lags.groupBy("carrier").agg(
        F.count("*").alias("scans"),
        F.percentile_approx("lag", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
        F.max("lag").alias("max_seconds"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
    return summary.select("carrier", "scans", *quantiles, "max_seconds")


def find_frequent_failures(
    deliveries: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find orders that each account for at least 1 / `inverse_support` of failures with an order ID.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    computes exact counts for those candidates only, so other order IDs are never shuffled.
    """
    failed_df = deliveries.filter(is_failed() & F.col("order_id").isNotNull()).select(
        "order_id"
    )
    candidates = failed_df.freqItems(
        ["order_id"], support=0.5 / inverse_support
    ).select(F.explode("order_id_freqItems").alias("suspect"))
    counts = materialize(
        failed_df.join(
            F.broadcast(candidates), F.col("order_id") == F.col("suspect"), "left"
        )
        .groupBy(F.col("suspect").alias("order_id"))
        .agg(F.count("*").alias("estimated_failures"))
    )
    is_frequent = F.col("estimated_failures") * inverse_support >= F.col("all_failures")
    totals_df = with_totals(counts, {"all_failures": F.sum("estimated_failures")})
    return totals_df.filter(F.col("order_id").isNotNull() & is_frequent)
