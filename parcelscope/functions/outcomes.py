"""Delivery outcome definitions: delivered, failed, late and OTIF (on time and in full).

All reports share these definitions. Predicates never return null: they evaluate to false when a
required value is missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import null_to_false
from parcelscope.functions.dates import days_between, on_or_before
from parcelscope.schema import (
    DELIVERED,
    DELIVERED_LATE,
    DELIVERED_STATUSES,
    REASON_COLUMN,
)


def is_delivered() -> Column:
    """Check for a first-attempt delivery, on time or late. The status must match exactly."""
    status = F.col("delivery_status")
    return status.isNotNull() & status.isin(*DELIVERED_STATUSES)


def is_failed() -> Column:
    """Check whether the status starts with `Failed`, ignoring ASCII case."""
    return null_to_false(F.col("delivery_status").rlike(r"\A(?i)failed"))


def failed_because(reason_code: str) -> Column:
    """Check whether the delivery failed with exactly this reason code."""
    return null_to_false(F.col(REASON_COLUMN) == reason_code) & is_failed()


def is_on_time_in_full() -> Column:
    """Check whether the order was complete and arrived by the promised date, ignoring status."""
    complete = F.col("order_complete") == "Y"
    return null_to_false(
        complete & on_or_before("actual_delivery_date", "promised_delivery_date")
    )


def is_otif(on_time_in_full: Column | None = None) -> Column:
    """Check whether the status is exactly `Delivered` and the order was on time and in full.

    Pass `on_time_in_full` to use a precomputed flag instead of deriving it from the dates.
    """
    on_time = null_to_false(F.col("delivery_status") == DELIVERED)
    return on_time & (
        is_on_time_in_full() if on_time_in_full is None else on_time_in_full
    )


def is_marked_late() -> Column:
    """The status is exactly `Delivered - Late`."""
    return null_to_false(F.col("delivery_status") == DELIVERED_LATE)


def arrived_late() -> Column:
    """Check whether the actual delivery date is after the promised date."""
    return null_to_false(
        F.col("actual_delivery_date") > F.col("promised_delivery_date")
    )


def lead_time_days() -> Column:
    """Return calendar days from shipment to delivery, or null if the parcel was not delivered."""
    return F.when(is_delivered(), days_between("ship_date", "actual_delivery_date"))


def promised_days() -> Column:
    """Return calendar days from shipment to the promised date."""
    return days_between("ship_date", "promised_delivery_date")
