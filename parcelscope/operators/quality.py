"""Export data quality checks: rule violations, column profiles, duplicate conflicts, label variants.

When only counts are needed, rows are grouped by raw value first, so each distinct value is
cleaned once rather than once per scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import EXPORT_DATE_FORMATS, parse_mixed_date
from parcelscope.functions.labels import (
    is_blank,
    proper_case,
    squeeze_spaces,
    standardize_label,
    strip_controls,
)
from parcelscope.functions.numbers import parse_whole_number, percent, safe_ratio
from parcelscope.functions.outcomes import (
    is_delivered,
    is_failed,
    is_otif,
    is_on_time_in_full,
)
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.joins import join_summary, with_totals
from parcelscope.operators.measures import sum_or_zero
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.schema import (
    DATE_COLUMNS,
    EXPORT_COLUMNS,
    LABEL_COLUMNS,
    PAIR_COLUMNS,
    REASON_COLUMN,
    STATUS_BY_REASON,
    UNKNOWN,
)
from parcelscope.workspace import materialize

PROFILED_COLUMNS = (*LABEL_COLUMNS, *DATE_COLUMNS, "distance_miles")
CLEANING_STAGES = ("raw", "standardized", "deduplicated")


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a cleaned delivery record violates it."""
    ship_date, promised_date, actual_date = map(F.col, DATE_COLUMNS)
    status = F.col("delivery_status")
    reason = F.col(REASON_COLUMN)
    complete_flag = F.col("order_complete")
    miles = F.col("distance_miles")
    delivered = is_delivered()
    failed = status.isin(*STATUS_BY_REASON.values())
    expected_reason = F.coalesce(
        *[F.when(status == label, code) for code, label in STATUS_BY_REASON.items()]
    )
    invalid_arrival = (
        actual_date.isNull() | complete_flag.isNull() | ~complete_flag.isin("Y", "N")
    )
    has_arrival_data = actual_date.isNotNull() | complete_flag.isNotNull()
    return {
        "missing_label": (F.col("region") == UNKNOWN) | (F.col("carrier") == UNKNOWN),
        "missing_date": ship_date.isNull() | promised_date.isNull(),
        "date_order": (promised_date < ship_date) | (actual_date < ship_date),
        "bad_distance": miles.isNull() | (miles < 1),
        "unknown_status": ~(delivered | failed),
        "reason_mismatch": (delivered | failed) & ~reason.eqNullSafe(expected_reason),
        "outcome_mismatch": (delivered & invalid_arrival) | (failed & has_arrival_data),
    }


def validate_scans(raw: DataFrame) -> DataFrame:
    """Return the raw scans with `broken_rules`, the rules that their cleaned values violate."""
    violations = F.concat_ws(
        ",", *[F.when(cond, rule) for rule, cond in get_validation_rules().items()]
    )
    cleaned_df = clean_values(raw.withColumn("raw", F.struct(*raw.columns)))
    return cleaned_df.select(
        "raw.*", F.array_remove(F.split(violations, ","), "").alias("broken_rules")
    )


def _count_distinct_values(
    raw: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `scans` and find `first_seq` for each distinct `text` per group and `column_name`."""
    return (
        raw.unpivot([*by, "source_seq"], list(columns), "column_name", "text")
        .groupBy(*by, "column_name", "text")
        .agg(F.count("*").alias("scans"), F.min("source_seq").alias("first_seq"))
    )


def export_quality_profile(raw: DataFrame) -> DataFrame:
    """Profile text columns per export date: row, missing, distinct and dirty counts, max length."""
    value_counts = _count_distinct_values(raw, PROFILED_COLUMNS, ["export_date"])
    column_name = F.col("column_name")
    text = F.col("text")
    scans = F.col("scans")
    is_present = ~is_blank(text)
    is_dirty = (
        F.when(column_name.isin(*LABEL_COLUMNS), standardize_label(text) != text)
        .when(column_name.isin(*DATE_COLUMNS), parse_mixed_date(text).isNull())
        .otherwise(parse_whole_number(text).isNull())
    )
    return value_counts.groupBy("export_date", "column_name").agg(
        sum_or_zero(scans).alias("row_count"),
        sum_or_zero(F.when(~is_present, scans)).alias("missing"),
        F.count_if(is_present).alias("distinct_values"),
        F.max(F.when(is_present, F.length(text))).alias("max_length"),
        sum_or_zero(F.when(is_present & is_dirty, scans)).alias("dirty"),
    )


def dirt_breakdown(raw: DataFrame) -> DataFrame:
    """Count values by `kind` for each label and date column, to show what to fix upstream.

    For labels, `kind` identifies the first cleaning step required. For dates, it is the format.
    """
    column_name = F.col("column_name")
    text = F.col("text")
    label_kind = (
        F.when(strip_controls(text) != text, "control_characters")
        .when(squeeze_spaces(text) != text, "stray_spaces")
        .when(proper_case(text) != text, "wrong_case")
        .otherwise("clean")
    )
    date_kind = F.coalesce(
        *[
            F.when(parse_mixed_date(text, [fmt]).isNotNull(), fmt)
            for fmt in EXPORT_DATE_FORMATS
        ],
        F.lit("unreadable"),
    )
    kind = (
        F.when(is_blank(text), "missing")
        .when(column_name.isin(*LABEL_COLUMNS), label_kind)
        .otherwise(date_kind)
    )
    counts = (
        _count_distinct_values(raw, [*LABEL_COLUMNS, *DATE_COLUMNS])
        .groupBy(column_name, kind.alias("kind"))
        .agg(F.sum("scans").alias("scans"))
    )
    total_scans = F.sum("scans").over(Window.partitionBy(column_name))
    return counts.withColumn("pct_of_column", percent("scans", total_scans))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report raw and cleaned version counts and conflicting columns for each duplicated delivery.

    One cleaned version means the duplicates are harmless; with more, deduplication loses data.
    Only scans with duplicate IDs are compared. They are grouped by content rather than by ID,
    so a heavily duplicated delivery is spread across tasks.
    """
    value_columns = [name for name in EXPORT_COLUMNS if name != "delivery_id"]
    scans = raw.select("source_seq", *EXPORT_COLUMNS)
    duplicate_ids = (
        scans.groupBy("delivery_id").count().filter(F.col("count") > 1).drop("count")
    )
    raw_versions = (
        join_summary(scans, duplicate_ids, ["delivery_id"], "left_semi")
        .groupBy(*EXPORT_COLUMNS)
        .agg(
            F.count("*").alias("scans"),
            F.min("source_seq").alias("first_seq"),
            F.max("source_seq").alias("last_seq"),
        )
    )
    scan_aggs = [
        F.sum("scans").alias("scans"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]
    clean_versions = (
        clean_values(raw_versions, value_columns)
        .groupBy(*EXPORT_COLUMNS)
        .agg(*scan_aggs, F.count("*").alias("raw_versions"))
    )
    # Wrap values in a struct so that min and max compare nulls instead of ignoring them.
    conflicts = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in value_columns
    ]
    return clean_versions.groupBy("delivery_id").agg(
        *scan_aggs,
        F.sum("raw_versions").alias("raw_versions"),
        F.count("*").alias("clean_versions"),
        F.concat_ws(",", *conflicts).alias("conflicting_columns"),
    )


def label_variants(raw: DataFrame) -> DataFrame:
    """List each raw label variant with its standardized form and its share of that form's scans."""
    variants = materialize(
        _count_distinct_values(raw, LABEL_COLUMNS).select(
            "column_name",
            F.col("text").alias("raw_label"),
            standardize_label("text").alias("clean_label"),
            "scans",
            "first_seq",
        )
    )
    totals_df = with_totals(
        variants, {"all_scans": F.sum("scans")}, ["column_name", "clean_label"]
    )
    return totals_df.select(
        *variants.columns, safe_ratio("scans", "all_scans").alias("share_of_label")
    )


def cleaning_impact(raw: DataFrame) -> DataFrame:
    """Compare the export's headline rates at the raw, standardized and deduplicated stages."""
    raw_stage, standardized_stage, deduplicated_stage = CLEANING_STAGES

    def aggregate_scans(scans: DataFrame, stages: list[str]) -> DataFrame:
        return (
            clean_values(scans, DATE_COLUMNS)
            .groupBy(*LABEL_COLUMNS, is_on_time_in_full().alias("promise_kept"))
            .agg(F.count("*").alias("scans"))
            .withColumn("stage", F.explode(F.lit(stages)))
        )

    def get_label_for_stage(name: str) -> Column:
        return F.when(F.col("stage") == raw_stage, F.col(name)).otherwise(
            standardize_label(name)
        )

    stage_counts = union_tables(
        aggregate_scans(raw, [raw_stage, standardized_stage]),
        aggregate_scans(
            deduplicate(raw, ["delivery_id"], ["source_seq"]), [deduplicated_stage]
        ),
    ).withColumns({name: get_label_for_stage(name) for name in LABEL_COLUMNS})
    outcomes = {
        "first_attempt_pct": is_delivered(),
        "otif_pct": is_otif(F.col("promise_kept")),
        "failure_rate_pct": is_failed(),
    }
    pair_counts = stage_counts.groupBy("stage", *PAIR_COLUMNS).agg(
        F.sum("scans").alias("scans"),
        *[
            F.sum(F.when(cond, F.col("scans"))).alias(name)
            for name, cond in outcomes.items()
        ],
    )
    all_stages = raw.sparkSession.tvf.explode(F.lit(list(CLEANING_STAGES))).toDF(
        "stage"
    )
    return (
        union_tables(pair_counts, all_stages)
        .groupBy("stage")
        .agg(
            sum_or_zero("scans").alias("row_count"),
            F.count("scans").alias("pair_count"),
            *[
                percent(sum_or_zero(name), sum_or_zero("scans")).alias(name)
                for name in outcomes
            ],
        )
    )
