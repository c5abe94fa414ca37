"""Core diagnostics: failure hotspots, root causes and headline metrics.

An argument named `df` may hold either deliveries or their `diagnostic_cells`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import nulls_last
from parcelscope.functions.numbers import percent
from parcelscope.operators.joins import with_totals
from parcelscope.operators.lead_times import count_by_lead_time
from parcelscope.operators.measures import (
    COUNT_COLUMNS,
    failure_counts,
    failure_rate_pct,
    first_attempt_pct,
    otif_pct,
    aggregate_counts,
    sum_or_zero,
)
from parcelscope.operators.ranking import top_k
from parcelscope.schema import HOTSPOT_COUNT, MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN
from parcelscope.workspace import materialize

_EPOCH_JULIAN_DAY = 2440587.5


def register_deliveries(deliveries: DataFrame) -> None:
    """Register the table as the `deliveries` temp view, replacing any existing one."""
    deliveries.createOrReplaceTempView("deliveries")


def run_sql(deliveries: DataFrame, queries: Mapping[str, str]) -> dict[str, DataFrame]:
    """Register the table and return the result of each named query.

    Also defines `julianday` for dates and timestamps, so that SQLite date arithmetic runs
    unchanged. Unlike SQLite's, Spark's `LIKE` is case-sensitive: use `ILIKE` to ignore case.
    """
    spark = deliveries.sparkSession
    register_deliveries(deliveries)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION julianday(moment TIMESTAMP_NTZ) RETURNS DOUBLE "
        f"RETURN unix_date(CAST(moment AS DATE)) + {_EPOCH_JULIAN_DAY} "
        "+ (3600 * hour(moment) + 60 * minute(moment) + extract(SECOND FROM moment)) / 86400D"
    )
    return {name: spark.sql(query) for name, query in queries.items()}


def diagnostic_cells(deliveries: DataFrame) -> DataFrame:
    """Pre-aggregate deliveries in one scan, at a grain fine enough for every diagnostic."""
    return materialize(count_by_lead_time(deliveries, [*PAIR_COLUMNS, REASON_COLUMN]))


def rank_hotspots(
    counts: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Return the top `k` hotspots from pre-aggregated `total_deliveries` and `failures`."""
    eligible = counts.filter(F.col("total_deliveries") >= min_rows).select(
        *by, "total_deliveries", "failures", failure_rate_pct()
    )
    return top_k(eligible, "failure_rate_pct", by, k)


def failure_hotspots(
    df: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> DataFrame:
    """Return the top `k` groups by failure rate among those with at least `min_rows` deliveries.

    Groups are ranked by the rounded, displayed percentage, with ties broken by their labels.
    """
    return rank_hotspots(failure_counts(df, by), by, min_rows, k)


def cause_shares(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count failures per group and reason code, with their percentage of the group's failures."""
    counts = (
        aggregate_counts(df, [*by, REASON_COLUMN])
        .filter(F.col("failures") > 0)
        .select(*by, REASON_COLUMN, F.col("failures").alias("failure_count"))
    )
    return with_totals(counts, {"all_failures": F.sum("failure_count")}, by).select(
        *counts.columns,
        percent("failure_count", "all_failures").alias("pct_of_failures"),
    )


def root_cause_breakdown(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank reason codes by descending failure count, ignoring codes on non-failed deliveries."""
    return top_k(cause_shares(df, by), "failure_count", [REASON_COLUMN], by=by)


def status_counts(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per stored status value, most frequent first, excluding null statuses."""
    counts = (
        deliveries.filter(F.col("delivery_status").isNotNull())
        .groupBy("delivery_status")
        .agg(F.count("*").alias("delivery_count"))
    )
    return top_k(counts, "delivery_count", ["delivery_status"])


def headline(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return one row with the first-attempt and OTIF rates, row count, worst pair and top cause.

    Metrics with no underlying data are null. Pairs and causes are computed as grouping sets and
    reduced in one aggregate, so the table is scanned once and nothing is sorted.
    """
    grouped_counts = (
        aggregate_counts(df, [*PAIR_COLUMNS, REASON_COLUMN])
        .groupingSets(
            [list(PAIR_COLUMNS), [REASON_COLUMN]], *PAIR_COLUMNS, REASON_COLUMN
        )
        .agg(
            (F.grouping(REASON_COLUMN) == 1).alias("is_pair"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
        .select("*", failure_rate_pct())
    )
    is_pair = F.col("is_pair")
    pair_sort_key = F.when(
        is_pair & (F.col("total_deliveries") >= min_rows),
        F.struct(-F.col("failure_rate_pct"), *map(nulls_last, PAIR_COLUMNS)),
    )
    cause_sort_key = F.when(
        ~is_pair & (F.col("failures") > 0),
        F.struct(-F.col("failures"), nulls_last(REASON_COLUMN)),
    )
    overall = grouped_counts.agg(
        *[
            sum_or_zero(F.when(is_pair, F.col(name))).alias(name)
            for name in COUNT_COLUMNS
        ],
        F.min_by(F.struct(*PAIR_COLUMNS, "failure_rate_pct"), pair_sort_key).alias(
            "pair"
        ),
        F.min_by(F.struct(REASON_COLUMN, "failures"), cause_sort_key).alias("cause"),
    )
    return overall.select(
        first_attempt_pct(),
        otif_pct(),
        F.col("total_deliveries").alias("total_records"),
        F.col("pair.region").alias("worst_combo_region"),
        F.col("pair.carrier").alias("worst_combo_carrier"),
        F.col("pair.failure_rate_pct").alias("worst_combo_failure_rate"),
        F.col("cause")[REASON_COLUMN].alias("top_failure_cause"),
        percent("cause.failures", "failures").alias("top_failure_cause_pct"),
    )


def format_findings(metrics: DataFrame) -> DataFrame:
    """Format the `headline` metrics as six rows of display text; null where a metric is missing.

    Decimals are cast to strings rather than formatted, to keep the output locale-independent.
    """

    def format_percent(name: str) -> Column:
        rounded = F.round(F.col(name).cast("decimal(5,2)"), 1)
        return F.concat(rounded.cast("string"), F.lit("%"))

    cause_pct = F.col("top_failure_cause_pct").cast("decimal(5,2)").cast("string")
    findings = {
        "total_records": F.format_number("total_records", 0),
        "first_attempt_rate": format_percent("first_attempt_pct"),
        "otif_rate": format_percent("otif_pct"),
        "worst_failure_rate": format_percent("worst_combo_failure_rate"),
        "worst_pair": F.concat(
            F.lit("Worst-performing combination: "),
            "worst_combo_carrier",
            F.lit(" in "),
            "worst_combo_region",
            F.lit(" region"),
        ),
        "top_cause": F.concat(
            F.lit("Top failure cause: "),
            "top_failure_cause",
            F.lit(" ("),
            F.regexp_replace(cause_pct, "0$", ""),
            F.lit("% of all failures)"),
        ),
    }
    formatted = metrics.select(*[text.alias(item) for item, text in findings.items()])
    return formatted.unpivot([], list(findings), "item", "display")
