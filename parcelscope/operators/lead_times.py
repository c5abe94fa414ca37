"""Lead time statistics for delivered parcels, measured from shipping to arrival.

Lead times are whole days, so each group is reduced to a small histogram before the shuffle. Exact
statistics are then computed from the histogram, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import safe_ratio, wide
from parcelscope.functions.outcomes import is_delivered, lead_time_days
from parcelscope.operators.joins import join_summary
from parcelscope.operators.measures import (
    is_preaggregated,
    aggregate_counts,
    sum_or_zero,
)
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS

LEAD_TIME_COLUMN = "lead_time_days"


def lead_times(deliveries: DataFrame) -> DataFrame:
    """Return each delivered parcel's lead time: negative if dates are reversed, null if missing."""
    return deliveries.filter(is_delivered()).select(
        "delivery_id", "carrier", lead_time_days().alias(LEAD_TIME_COLUMN)
    )


def count_by_lead_time(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate counts by group and lead time, from deliveries or finer-grained lead time counts."""
    return aggregate_counts(
        df,
        [
            *by,
            (
                LEAD_TIME_COLUMN
                if is_preaggregated(df)
                else lead_time_days().alias(LEAD_TIME_COLUMN)
            ),
        ],
    )


def _rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half to even to two decimal places.

    The chosen decimal precisions give the quotient 16 exact decimal places.
    """
    mean = F.try_divide(total.cast("decimal(22,0)"), count.cast("decimal(15,0)"))
    return F.bround(mean, 2).cast("double")


def _rounded_sqrt(numerator: Column, denominator: Column) -> Column:
    """Return the square root of a ratio of integers, rounded half to even to two decimal places.

    Floating point finds the two candidates; squaring their midpoint decides between them exactly.
    """
    lower = F.floor(100 * F.sqrt(safe_ratio(numerator, denominator)))
    midpoint_diff = (
        200**2 * numerator - wide(2 * lower + 1) * (2 * lower + 1) * denominator
    )
    increment = (
        F.when(midpoint_diff > 0, 1).when(midpoint_diff < 0, 0).otherwise(lower % 2)
    )
    return (lower + increment) / 100


def lead_time_stats(df: DataFrame, by: Sequence[str] = ("carrier",)) -> DataFrame:
    """Compute the mean, sample standard deviation and count of delivered parcels' lead times.

    Null lead times are ignored. A group whose delivered parcels all lack a date is kept with a
    count of 0.
    """
    lead_time = F.col(LEAD_TIME_COLUMN)
    delivered_count = F.col("delivered")
    moments = (
        count_by_lead_time(df, by)
        .filter(delivered_count > 0)
        .groupBy(*by)
        .agg(
            sum_or_zero(F.when(lead_time.isNotNull(), delivered_count)).alias(
                "n_deliveries"
            ),
            F.sum(wide(delivered_count) * lead_time).alias("days"),
            F.sum(wide(delivered_count) * lead_time * lead_time).alias("squares"),
        )
    )
    n = wide("n_deliveries")
    sum_days = F.col("days")
    sum_sq = F.col("squares")
    return moments.select(
        *by,
        _rounded_mean(sum_days, n).alias("avg_lead_time_days"),
        _rounded_sqrt(n * sum_sq - sum_days * sum_days, n * (n - 1)).alias(
            "stdev_lead_time_days"
        ),
        "n_deliveries",
    )


def lead_time_percentiles(
    df: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Compute exact lead time percentiles per group using the nearest-rank method."""
    group_window = Window.partitionBy(*by)
    histogram = (
        count_by_lead_time(df, by)
        .filter(F.col(LEAD_TIME_COLUMN).isNotNull())
        .withColumn(
            "so_far", F.sum("delivered").over(group_window.orderBy(LEAD_TIME_COLUMN))
        )
        .withColumn("parcels", F.sum("delivered").over(group_window))
    )

    def build_percentile_expr(percentile: int) -> Column:
        meets_rank = 100 * F.col("so_far") >= percentile * F.col("parcels")
        return F.min(F.when(meets_rank, F.col(LEAD_TIME_COLUMN))).alias(
            f"p{percentile}_days"
        )

    return histogram.groupBy(*by).agg(
        F.sum("delivered").alias("n_deliveries"),
        *map(build_percentile_expr, percentiles),
        F.max(LEAD_TIME_COLUMN).alias("max_days"),
    )


def slow_deliveries(
    deliveries: DataFrame, iqr_multiplier: int = 3, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return parcels whose lead time exceeds their carrier's outlier threshold.

    The threshold is the upper Tukey fence, `Q3 + iqr_multiplier * IQR`. Carriers with fewer than
    `min_rows` non-null lead times are excluded.
    """
    q1, q3 = F.col("p25_days"), F.col("p75_days")
    thresholds = (
        lead_time_percentiles(deliveries, ["carrier"], (25, 75))
        .filter(F.col("n_deliveries") >= min_rows)
        .select("carrier", (q3 + iqr_multiplier * (q3 - q1)).alias("fence_days"))
    )
    with_thresholds = join_summary(lead_times(deliveries), thresholds, ["carrier"])
    return with_thresholds.filter(F.col(LEAD_TIME_COLUMN) > F.col("fence_days"))
