"""Delivery status history and redelivery metrics derived from repeated and corrected scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import null_to_false
from parcelscope.functions.outcomes import is_delivered, is_failed
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.joins import (
    HOT_KEY_ROWS,
    build_hot_key_predicate,
    join_salted,
)
from parcelscope.operators.ranking import RANGE_ID_COLUMN, partition_by_range
from parcelscope.operators.relational import deduplicate
from parcelscope.workspace import stage

SCAN_ORDER = ("scanned_at", "source_seq")
STATUS_COLUMNS = ("delivery_id", *SCAN_ORDER, "delivery_status")


def latest_status(raw_scans: DataFrame) -> DataFrame:
    """Return each delivery's latest cleaned status and whether it ever failed.

    The result is independent of scan arrival order. `raw_scans` may be a streaming DataFrame.
    """
    return (
        clean_values(raw_scans.select(*STATUS_COLUMNS))
        .groupBy("delivery_id")
        .agg(
            F.max(F.struct(*SCAN_ORDER, "delivery_status")).alias("latest"),
            F.count("*").alias("scans"),
            F.bool_or(is_failed()).alias("ever_failed"),
        )
        .select(
            "delivery_id",
            "latest.delivery_status",
            F.col("latest.scanned_at").alias("last_scanned_at"),
            "scans",
            "ever_failed",
        )
        .withColumn("recovered", F.col("ever_failed") & is_delivered())
    )


def _build_status_intervals(scans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collapse consecutive scans with the same status into intervals for each `key`.

    Both windows share one shuffle and one sort.
    """
    scan_window = Window.partitionBy(*key).orderBy(*SCAN_ORDER)
    full_window = scan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status_changes = scans.withColumns(
        {
            "previous": F.lag("delivery_status").over(scan_window),
            "place": F.row_number().over(scan_window),
            "end": F.count("*").over(full_window) + 1,
        }
    ).filter(~F.col("delivery_status").eqNullSafe(F.col("previous")))
    return status_changes.select(
        *key,
        F.row_number().over(scan_window).alias("spell_no"),
        "delivery_status",
        F.col("scanned_at").alias("valid_from"),
        F.lead("scanned_at").over(scan_window).alias("valid_to"),
        (F.coalesce(F.lead("place").over(scan_window), "end") - F.col("place")).alias(
            "scans"
        ),
    )


def _build_hot_key_intervals(scans: DataFrame) -> DataFrame:
    """Build status intervals for deliveries that have too many scans for one task.

    Intervals are built within range partitions. A summary row per delivery and partition is then
    used to renumber them and merge them across partition boundaries. The summary is broadcast
    because its row count is at most the number of hot keys plus the number of partitions.
    """
    key = ["delivery_id", RANGE_ID_COLUMN]
    intervals = _build_status_intervals(
        partition_by_range(scans, ["delivery_id", *SCAN_ORDER]), key
    )
    range_stats = intervals.groupBy(*key).agg(
        F.count("*").alias("spells"),
        F.min("valid_from").alias("opens_at"),
        F.min_by("delivery_status", "spell_no").alias("first_status"),
        F.max_by("delivery_status", "spell_no").alias("last_status"),
    )
    range_window = Window.partitionBy("delivery_id").orderBy(RANGE_ID_COLUMN)
    same_status = null_to_false(
        F.col("first_status") == F.lag("last_status").over(range_window)
    )
    boundaries = range_stats.withColumn(
        "begun", F.col("spells") - same_status.cast("int")
    ).select(
        *key,
        (F.sum("begun").over(range_window) - F.col("spells")).alias("offset"),
        F.lead("opens_at").over(range_window).alias("closes_at"),
    )
    interval_number = (
        (F.col("spell_no") + F.col("offset")).cast("int").alias("spell_no")
    )
    return (
        intervals.join(F.broadcast(boundaries), key)
        .groupBy("delivery_id", interval_number, "delivery_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "closes_at"), RANGE_ID_COLUMN).alias(
                "valid_to"
            ),
            F.sum("scans").alias("scans"),
        )
    )


def status_history(raw_scans: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per status interval of each delivery.

    An interval covers consecutive scans, in scan time order, with the same cleaned status. It is
    valid until the next interval starts, and the last one is open-ended. Deliveries with roughly
    `hot_rows` scans or more are split across tasks.
    """
    scans = clean_values(raw_scans.select(*STATUS_COLUMNS))
    is_hot_key = build_hot_key_predicate(scans, ["delivery_id"], hot_rows)
    if is_hot_key is None:
        return _build_status_intervals(scans, ["delivery_id"])
    non_hot_intervals = _build_status_intervals(
        scans.filter(~is_hot_key), ["delivery_id"]
    )
    return non_hot_intervals.unionByName(
        _build_hot_key_intervals(scans.filter(is_hot_key))
    )


def _redelivery_cases(raw_scans: DataFrame) -> DataFrame:
    """Return `carrier`, `age_days` and `is_recovered` for each delivery that ever failed."""
    scan_order = F.struct(*SCAN_ORDER)
    scans = clean_values(
        raw_scans.select(*STATUS_COLUMNS, "carrier"), ["delivery_status"]
    )
    failures = deduplicate(scans.filter(is_failed()), ["delivery_id"], SCAN_ORDER)
    cases = stage(
        clean_values(
            failures.select("delivery_id", "carrier", scan_order.alias("opened"))
        )
    )
    delivered_scans = scans.filter(is_delivered()).select("delivery_id", *SCAN_ORDER)
    recoveries = (
        join_salted(delivered_scans, cases.drop("carrier"), ["delivery_id"])
        .filter(scan_order > F.col("opened"))
        .groupBy("delivery_id")
        .agg(F.min("scanned_at").alias("recovered_at"))
    )
    end_time = F.coalesce("recovered_at", raw_scans.agg(F.max("scanned_at")).scalar())
    return cases.join(recoveries, "delivery_id", "left").select(
        "carrier",
        F.datediff(end_time, "opened.scanned_at").alias("age_days"),
        F.col("recovered_at").isNotNull().alias("is_recovered"),
    )


def time_to_redelivery(raw_scans: DataFrame) -> DataFrame:
    """Estimate the cumulative redelivery rate by carrier and days since the first failure.

    A case is attributed to the carrier of its first failed scan, and is still open (right-censored)
    if the export has no later delivered scan for it. `recovered_share` is the Kaplan-Meier
    estimate, in which open cases count as `at_risk` for as long as they were observed.
    """
    cases_by_age = _redelivery_cases(raw_scans).groupBy("carrier", "age_days")
    counts = cases_by_age.agg(
        F.count_if("is_recovered").alias("recovered"),
        F.count_if(~F.col("is_recovered")).alias("still_open"),
    )
    window = Window.partitionBy("carrier")
    recovered = F.col("recovered")
    at_risk = F.sum(recovered + F.col("still_open")).over(
        window.orderBy(F.desc("age_days"))
    )
    survival_prob = F.product(1 - recovered / F.col("at_risk")).over(
        window.orderBy("age_days")
    )
    return counts.select(
        "carrier", "age_days", at_risk.alias("at_risk"), "recovered", "still_open"
    ).withColumn("recovered_share", 1 - survival_prob)
