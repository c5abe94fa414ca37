"""Delivery performance trends over time.

Deliveries are pre-aggregated by period, so each window partition holds at most one row per
calendar day, even when the data is heavily skewed toward one carrier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_index, month_start, week_start
from parcelscope.functions.numbers import percent, safe_ratio
from parcelscope.functions.outcomes import is_delivered
from parcelscope.operators.hotspots import monthly_failure_counts
from parcelscope.operators.measures import (
    failure_counts,
    first_attempt_pct,
    otif_pct,
    aggregate_counts,
)
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS
from parcelscope.workspace import materialize


def _drop_null_ship_dates(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.col("ship_date").isNotNull())


def monthly_kpis(deliveries: DataFrame) -> DataFrame:
    """Aggregate counts by ship month, region and carrier. Null ship dates go in a null month."""
    return aggregate_counts(
        deliveries, [month_start("ship_date").alias("ship_month"), *PAIR_COLUMNS]
    )


def weekly_carrier_trend(deliveries: DataFrame) -> DataFrame:
    """Compute rates per carrier and week (starting Monday), with the week-over-week OTIF change."""
    weekly = aggregate_counts(
        _drop_null_ship_dates(deliveries),
        ["carrier", week_start("ship_date").alias("week_start")],
    )
    rates = weekly.select(
        "carrier", "week_start", "total_deliveries", first_attempt_pct(), otif_pct()
    )
    carrier_window = Window.partitionBy("carrier").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(carrier_window)) == 7
    )
    otif_change = F.round(F.col("otif_pct") - F.lag("otif_pct").over(carrier_window), 2)
    return rates.withColumn("otif_change", F.when(is_consecutive, otif_change))


def rolling_failure_rate(
    deliveries: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    days: int = 28,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Compute the failure rate over the trailing `days` calendar days per group and ship date.

    The rate is null when the window contains fewer than `min_rows` deliveries.
    """
    trailing_window = Window.partitionBy(*by).orderBy("day").rangeBetween(1 - days, 0)
    daily = failure_counts(_drop_null_ship_dates(deliveries), [*by, "ship_date"])
    rolling_counts = daily.withColumn("day", F.unix_date("ship_date")).select(
        *by,
        "ship_date",
        F.col("total_deliveries").alias("day_deliveries"),
        F.sum("total_deliveries").over(trailing_window).alias("window_deliveries"),
        F.sum("failures").over(trailing_window).alias("window_failures"),
    )
    rate = percent("window_failures", "window_deliveries")
    return rolling_counts.withColumn(
        "failure_rate_pct", F.when(F.col("window_deliveries") >= min_rows, rate)
    )


def failure_change_drivers(
    deliveries: DataFrame, by: Sequence[str] = ("carrier",)
) -> DataFrame:
    """Decompose the month-over-month failure rate change into mix and rate effects per group.

    `mix_effect` measures volume shifts between groups and `rate_effect` measures changes in a
    group's own rate (Kitagawa decomposition). Each month's effects sum to its total change.
    """
    monthly = monthly_failure_counts(deliveries, by)
    months = monthly.select("ship_month").distinct()
    comparable_months = months.intersect(months.select(F.add_months("ship_month", 1)))

    def value_at_lag(lag: int, value: Column) -> Column:
        return F.max(F.when(F.col("lag") == lag, value))

    weight = safe_ratio("total_deliveries", "all_deliveries")
    rate = safe_ratio("failures", "total_deliveries")
    old_weight, new_weight = (
        F.coalesce(value_at_lag(lag, weight), F.lit(0.0)) for lag in (1, 0)
    )
    old_rate = F.coalesce(value_at_lag(1, rate), value_at_lag(0, rate))
    new_rate = F.coalesce(value_at_lag(0, rate), value_at_lag(1, rate))
    return (
        monthly.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("ship_month", F.col("lag")).alias("ship_month"), *by)
        .agg(
            ((new_weight - old_weight) * (old_rate + new_rate) / 2).alias("mix_effect"),
            ((new_rate - old_rate) * (old_weight + new_weight) / 2).alias(
                "rate_effect"
            ),
        )
        .join(comparable_months, "ship_month", "left_semi")
    )


def _compute_backlog_deltas(deliveries: DataFrame) -> DataFrame:
    """Compute the net change in in-transit and overdue parcel counts per carrier and day."""
    ship_date = F.col("ship_date")
    delivery_date = F.col("actual_delivery_date")
    promised_date = F.col("promised_delivery_date")
    overdue_from = F.when(
        promised_date < delivery_date, F.greatest(ship_date, promised_date)
    )

    def build_event(day: Column, in_transit: int, overdue: Column) -> Column:
        return F.struct(
            day.alias("day"), F.lit(in_transit).alias("moved"), overdue.alias("due")
        )

    events = F.array(
        build_event(ship_date, 1, F.lit(0)),
        build_event(overdue_from, 0, F.lit(1)),
        build_event(delivery_date, -1, -overdue_from.isNotNull().cast("int")),
    )
    return (
        deliveries.filter(is_delivered() & (ship_date < delivery_date))
        .select("carrier", F.inline(events))
        .filter(F.col("day").isNotNull())
        .groupBy("carrier", "day")
        .agg(F.sum("moved").alias("moved"), F.sum("due").alias("due"))
    )


def in_transit_backlog(deliveries: DataFrame) -> DataFrame:
    """Count in-transit and overdue parcels per carrier at the end of each ship date.

    To avoid exploding each parcel into daily rows, running sums of departures and arrivals define
    intervals of constant backlog, which are equi-joined to the ship dates on month. The dates are
    safe to broadcast because there is at most one row per calendar day.
    """
    days = materialize(
        _drop_null_ship_dates(deliveries).select("ship_date").distinct()
    ).toDF("report_date")
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    intervals = _compute_backlog_deltas(deliveries).select(
        "carrier",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(carrier_window), 1).alias("last_day"),
        F.sum("moved").over(carrier_window).alias("in_transit"),
        F.sum("due").over(carrier_window).alias("overdue"),
    )
    months = F.sequence(month_index("first_day"), month_index("last_day"))
    return (
        intervals.withColumn(
            "last_day", F.least("last_day", days.agg(F.max("report_date")).scalar())
        )
        .filter((F.col("in_transit") > 0) & (F.col("first_day") <= F.col("last_day")))
        .withColumn("month", F.explode(months))
        .join(
            F.broadcast(days.withColumn("month", month_index("report_date"))), "month"
        )
        .filter(F.col("report_date").between(F.col("first_day"), F.col("last_day")))
        .select("carrier", "report_date", "in_transit", "overdue")
    )
