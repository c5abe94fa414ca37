"""Failure severity, confidence, persistence and root causes for region-carrier pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_index, month_start
from parcelscope.functions.numbers import (
    percent,
    ratio_order,
    rounded_ratio,
    safe_ratio,
    wide,
)
from parcelscope.operators.diagnostics import cause_shares, failure_hotspots
from parcelscope.operators.joins import join_null_safe, with_totals
from parcelscope.operators.measures import (
    failure_counts,
    failure_rate_pct,
    aggregate_counts,
)
from parcelscope.operators.ranking import top_k
from parcelscope.schema import HOTSPOT_COUNT, MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN
from parcelscope.workspace import materialize


def with_baseline(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `all_deliveries` and `all_failures` totals for each `by` group or the whole table."""
    totals = {
        "all_deliveries": F.sum("total_deliveries"),
        "all_failures": F.sum("failures"),
    }
    return with_totals(counts, totals, by)


def get_eligible_pairs(deliveries: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return counts for pairs with non-null region and carrier and at least `min_rows` deliveries."""
    labelled = deliveries.filter(
        F.col("region").isNotNull() & F.col("carrier").isNotNull()
    )
    return failure_counts(labelled, PAIR_COLUMNS).filter(
        F.col("total_deliveries") >= min_rows
    )


def hotspot_lift(deliveries: DataFrame, by: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """Compute each group's failure rate and `lift`, the ratio of that rate to the overall rate."""
    lift = safe_ratio(
        safe_ratio("failures", "total_deliveries"),
        safe_ratio("all_failures", "all_deliveries"),
    )
    return with_baseline(failure_counts(deliveries, by)).select(
        *by, "total_deliveries", "failures", failure_rate_pct(), lift.alias("lift")
    )


def severity_scale(df: DataFrame, column: str = "failure_rate_pct") -> DataFrame:
    """Add `severity` by min-max scaling `column` to [0, 1], for use in a colour scale.

    The severity is null if all values are equal.
    """
    min_value = F.col("_lowest")
    max_value = F.col("_highest")
    return with_totals(
        df, {"_lowest": F.min(column), "_highest": F.max(column)}
    ).select(
        *df.columns,
        safe_ratio(F.col(column) - min_value, max_value - min_value).alias("severity"),
    )


def hotspot_root_causes(
    deliveries: DataFrame, min_rows: int = MIN_ROWS, k: int = HOTSPOT_COUNT
) -> DataFrame:
    """Compare each hotspot's failure reasons with the overall distribution and flag top causes."""
    counts = materialize(aggregate_counts(deliveries, [*PAIR_COLUMNS, REASON_COLUMN]))
    hotspots = failure_hotspots(counts, PAIR_COLUMNS, min_rows, k).select(*PAIR_COLUMNS)
    causes = cause_shares(
        join_null_safe(counts, hotspots, PAIR_COLUMNS, "left_semi"), PAIR_COLUMNS
    )
    overall = cause_shares(counts).select(
        REASON_COLUMN, F.col("pct_of_failures").alias("overall_pct")
    )
    causes_with_max = with_totals(
        causes, {"top_count": F.max("failure_count")}, PAIR_COLUMNS
    )
    return join_null_safe(causes_with_max, overall, [REASON_COLUMN]).select(
        *causes.columns,
        "overall_pct",
        (F.col("failure_count") == F.col("top_count")).alias("is_top_cause"),
    )


def worst_carrier_by_region(
    deliveries: DataFrame, k: int = 3, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return the top `k` carriers by failure rate in each region, with the region's overall rate."""
    carrier_rates = (
        with_baseline(failure_counts(deliveries, PAIR_COLUMNS), ["region"])
        .filter(F.col("total_deliveries") >= min_rows)
        .select(
            *PAIR_COLUMNS,
            "total_deliveries",
            "failures",
            failure_rate_pct(),
            percent("all_failures", "all_deliveries").alias("region_failure_pct"),
        )
    )
    return top_k(carrier_rates, "failure_rate_pct", ["carrier"], k, by=["region"])


def hotspot_confidence(
    deliveries: DataFrame, by: Sequence[str] = PAIR_COLUMNS, z: float = 1.96
) -> DataFrame:
    """Compute the Wilson score interval for each group's failure rate.

    The verdict is `worse` or `better` only if the whole interval lies on one side of the overall
    rate, which avoids flagging small groups because of sampling noise.
    """
    total = F.col("total_deliveries")
    failures = F.col("failures")
    centre = (failures + z**2 / 2) / (total + z**2)
    margin = (
        z * F.sqrt(failures / total * (total - failures) + z**2 / 4) / (total + z**2)
    )
    lower = F.when(failures == 0, 0.0).otherwise(centre - margin)
    upper = F.when(failures == total, 1.0).otherwise(centre + margin)
    overall = safe_ratio("all_failures", "all_deliveries")
    verdict = (
        F.when(lower > overall, "worse")
        .when(upper < overall, "better")
        .otherwise("unclear")
    )
    return with_baseline(failure_counts(deliveries, by)).select(
        *by,
        "total_deliveries",
        "failures",
        lower.alias("rate_low"),
        upper.alias("rate_high"),
        verdict.alias("verdict"),
    )


def monthly_failure_counts(deliveries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return counts per `ship_month` and group with monthly totals, excluding null ship dates."""
    dated = deliveries.filter(F.col("ship_date").isNotNull())
    monthly = dated.withColumn("ship_month", month_start("ship_date"))
    return with_baseline(
        materialize(failure_counts(monthly, ["ship_month", *by])), ["ship_month"]
    )


def hotspot_persistence(deliveries: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Count each pair's bad months and find its longest consecutive run, the earliest on a tie.

    A month is bad if the pair has at least `min_rows` deliveries and a failure rate above that
    month's network-wide rate. The monthly baseline controls for seasonality, such as December peaks.
    """
    total = F.col("total_deliveries")
    is_eligible = total >= min_rows
    is_bad = is_eligible & (
        wide("failures") * F.col("all_deliveries") > wide("all_failures") * total
    )
    # Gaps and islands: the month index minus the running bad-month count is constant within a run.
    running_bad_count = F.count_if(is_bad).over(
        Window.partitionBy(*PAIR_COLUMNS).orderBy("ship_month")
    )
    runs = (
        monthly_failure_counts(deliveries, PAIR_COLUMNS)
        .withColumn(
            "run", F.when(is_bad, month_index("ship_month") - running_bad_count)
        )
        .groupBy(*PAIR_COLUMNS, "run")
        .agg(
            F.count("*").alias("active"),
            F.count_if(is_eligible).alias("rated"),
            F.count_if(is_bad).alias("length"),
            F.min(F.when(is_bad, F.col("ship_month"))).alias("start"),
        )
    )
    return runs.groupBy(*PAIR_COLUMNS).agg(
        F.sum("active").cast("int").alias("active_months"),
        F.sum("rated").cast("int").alias("rated_months"),
        F.sum("length").cast("int").alias("bad_months"),
        F.max("length").cast("int").alias("longest_run"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("run_start"),
    )


def carrier_switch_savings(
    deliveries: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Estimate the failures avoided if each carrier matched the best carrier in its region."""
    pairs = get_eligible_pairs(deliveries, min_rows)
    total = F.col("total_deliveries")
    failures = F.col("failures")
    best_carrier = F.min_by(
        F.struct("carrier", total, failures),
        F.struct(ratio_order(failures, total), -total, "carrier"),
    )
    best_total = F.col("best.total_deliveries")
    best_failures = F.col("best.failures")
    avoidable = rounded_ratio(
        wide(failures) * best_total - wide(total) * best_failures, best_total, 2
    )
    return with_totals(pairs, {"best": best_carrier}, ["region"]).select(
        *pairs.columns,
        F.col("best.carrier").alias("best_carrier"),
        safe_ratio(best_failures, best_total).alias("best_rate"),
        avoidable.alias("avoidable_failures"),
    )
