"""Service-level checks for delivery statuses, promised dates and on-time in-full (OTIF) rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import null_to_false
from parcelscope.functions.dates import days_between, promise_date
from parcelscope.functions.numbers import band_start, percent
from parcelscope.functions.outcomes import (
    arrived_late,
    is_delivered,
    is_failed,
    is_marked_late,
    is_otif,
    lead_time_days,
)
from parcelscope.operators.measures import Measure, evaluate_measures
from parcelscope.operators.relational import lookup
from parcelscope.schema import (
    DELIVERED,
    DELIVERED_LATE,
    REASON_COLUMN,
    STATUS_BY_REASON,
)

# Lead time for orders with no agreed terms.
DEFAULT_LEAD_DAYS = 3


def classify_delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's outcome flags and lead time, for tracing a KPI back to its rows."""
    return deliveries.select(
        "delivery_id",
        is_delivered().alias("is_delivered"),
        is_failed().alias("is_failed"),
        is_otif().alias("is_otif"),
        lead_time_days().alias("lead_time_days"),
    )


def classify_outcome(deliveries: DataFrame) -> DataFrame:
    """Derive each status from the reason code and dates, and compare it with the stored status.

    A standard reason code maps to its failure status. Otherwise, an arrival after the promised
    date is late and any other arrival is delivered. With no arrival date, the result is null.
    """
    derived_status = F.coalesce(
        *[
            F.when(F.col(REASON_COLUMN) == code, status)
            for code, status in STATUS_BY_REASON.items()
        ],
        F.when(arrived_late(), DELIVERED_LATE),
        F.when(F.col("actual_delivery_date").isNotNull(), DELIVERED),
    )
    return deliveries.select(
        "delivery_id",
        "delivery_status",
        derived_status.alias("derived_status"),
        derived_status.eqNullSafe(F.col("delivery_status")).alias("agrees"),
    )


def promise_date_check(
    deliveries: DataFrame,
    order_terms: DataFrame,
    default_lead_days: int = DEFAULT_LEAD_DAYS,
) -> DataFrame:
    """Recompute each promised date from the order's first agreed lead time.

    `gap_days` is positive when the promised date is later than the date implied by the terms.
    """
    promised_dates = deliveries.select(
        "delivery_id", "order_id", "ship_date", "promised_delivery_date"
    )
    enriched_df = lookup(
        promised_dates,
        order_terms,
        ["order_id"],
        "entry_id",
        {"lead_days": default_lead_days},
    )
    expected_date = promise_date("ship_date", "lead_days")
    return enriched_df.select(
        "delivery_id",
        "matched",
        "lead_days",
        expected_date.alias("expected_promise_date"),
        days_between(expected_date, "promised_delivery_date").alias("gap_days"),
    )


def otif_loss_breakdown(deliveries: DataFrame) -> DataFrame:
    """Count each carrier's deliveries by mutually exclusive outcome: OTIF or the type of miss."""
    is_late = is_marked_late() | arrived_late()
    is_incomplete = null_to_false(F.col("order_complete") == "N")
    outcome = (
        F.when(is_otif(), "otif")
        .when(is_failed(), "failed")
        .when(~is_delivered(), "other")
        .when(is_late & is_incomplete, "late_and_incomplete")
        .when(is_late, "late")
        .when(is_incomplete, "incomplete")
        .otherwise("other")
    )
    counts = deliveries.groupBy("carrier", outcome.alias("outcome")).agg(
        F.count("*").alias("delivery_count")
    )
    carrier_total = F.sum("delivery_count").over(Window.partitionBy("carrier"))
    return counts.withColumn("pct_of_carrier", percent("delivery_count", carrier_total))


def order_otif(deliveries: DataFrame) -> DataFrame:
    """Compute order-level OTIF. An order is OTIF only if all of its deliveries are."""
    return (
        deliveries.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("total_deliveries"),
            F.count_if(is_failed()).alias("failures"),
            F.count_if(is_otif()).alias("otif"),
            (F.count_if(is_otif()) == F.count("*")).alias("order_is_otif"),
            F.count_distinct("carrier").alias("carrier_count"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("actual_delivery_date").alias("last_actual_date"),
        )
    )


def distance_band_performance(
    deliveries: DataFrame, by: Sequence[str] = ("carrier",), band_miles: int = 100
) -> DataFrame:
    """Compute failure rate, OTIF and lead time by distance band. Invalid distances get a null band."""
    measures = {
        "total_deliveries": F.count("*"),
        "failure_rate_pct": percent(F.count_if(is_failed()), F.count("*")),
        "otif_pct": percent(F.count_if(is_otif()), F.count("*")),
        "avg_lead_time_days": Measure.mean(lead_time_days()),
    }
    band = band_start("distance_miles", band_miles).alias("band_start")
    return evaluate_measures(deliveries, measures, [*by, band])
