"""Pattern mining and drill-down over shipment attributes to find high-failure segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.dates import iso_weekday, month_start
from parcelscope.functions.numbers import band_start, safe_ratio, wide
from parcelscope.functions.outcomes import failed_because, promised_days
from parcelscope.operators.joins import with_totals
from parcelscope.operators.measures import failure_counts, build_grouping_sets
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN, REASON_CODES
from parcelscope.workspace import materialize, materialize_aggregate

DRILL_ATTRIBUTES = ("carrier", "region", "ship_month", "ship_weekday")

_SPLIT_COLUMNS = ("attribute", "attribute_value")


def failure_patterns(
    deliveries: DataFrame,
    max_attributes: int = 3,
    min_rows: int = MIN_ROWS,
    min_lift_pct: int = 150,
) -> DataFrame:
    """Find all combinations of up to `max_attributes` attribute values with a high failure rate.

    A pattern must cover at least `min_rows` deliveries and fail at `min_lift_pct` percent of the
    overall rate or more. Unconstrained attributes are null. The search runs on counts grouped by
    all five attributes, whose row count barely grows with the table.
    """
    derived_columns = {
        "ship_weekday": iso_weekday("ship_date"),
        "promised_days": promised_days(),
        "band_start": band_start("distance_miles", 100),
    }
    attributes = [*PAIR_COLUMNS, *derived_columns]
    counts = materialize(
        failure_counts(deliveries.withColumns(derived_columns), attributes)
    )
    sums = [F.sum(name).alias(name) for name in ("total_deliveries", "failures")]
    total_rows, total_failures = (
        F.lit(count or 0) for count in counts.agg(*sums).first()
    )

    ungrouped_count = F.bit_count(F.grouping_id()).alias("open_attributes")
    null_count = sum(F.col(name).isNull().cast("int") for name in attributes)
    observed = wide("failures") * total_rows
    expected = wide("total_deliveries") * total_failures
    return (
        counts.groupingSets(
            build_grouping_sets(attributes, range(1, max_attributes + 1)), *attributes
        )
        .agg(ungrouped_count, *sums)
        .filter(null_count == F.col("open_attributes"))
        .filter((F.col("total_deliveries") >= min_rows) & (expected > 0))
        .filter(100 * observed >= min_lift_pct * expected)
        .select(*counts.columns, safe_ratio(observed, expected).alias("lift"))
    )


def _aggregate_drill_counts(
    deliveries: DataFrame, reason_codes: Sequence[str]
) -> DataFrame:
    """Count deliveries and failures (`hits`) per reason code and drill-down attribute combination.

    Attribute values are returned as strings.
    """
    counts = deliveries.groupBy(
        *PAIR_COLUMNS,
        month_start("ship_date").alias("ship_month"),
        iso_weekday("ship_date").alias("ship_weekday"),
    ).agg(
        F.count("*").alias("total_deliveries"),
        F.map_from_arrays(
            F.lit(list(reason_codes)),
            F.array(*[F.count_if(failed_because(code)) for code in reason_codes]),
        ).alias("hits_by_code"),
    )
    string_columns = {
        "ship_month": F.date_format("ship_month", "yyyy-MM"),
        "ship_weekday": F.col("ship_weekday").cast("string"),
    }
    return materialize_aggregate(counts.withColumns(string_columns)).select(
        *DRILL_ATTRIBUTES,
        "total_deliveries",
        F.explode("hits_by_code").alias(REASON_COLUMN, "hits"),
    )


def _select_best_split(segment: DataFrame, min_rows: int) -> DataFrame:
    """Select the attribute value with the largest positive excess of failures per reason code.

    An attribute that is already fixed has zero excess, so it cannot be selected twice.
    """
    count_cols = ["total_deliveries", "hits"]
    segment_cols = [REASON_COLUMN, "segment_rows", "segment_hits"]
    total, failures = map(F.col, count_cols)
    scaled_excess = wide(failures) * F.col("segment_rows") - wide(total) * F.col(
        "segment_hits"
    )
    candidates = (
        segment.unpivot(
            [*segment_cols, *count_cols], list(DRILL_ATTRIBUTES), *_SPLIT_COLUMNS
        )
        .filter(F.col("attribute_value").isNotNull())
        .groupBy(*segment_cols, *_SPLIT_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter((total >= min_rows) & (scaled_excess > 0))
    )
    return deduplicate(
        candidates, [REASON_COLUMN], [scaled_excess.desc(), *_SPLIT_COLUMNS]
    ).select(
        REASON_COLUMN,
        *_SPLIT_COLUMNS,
        *count_cols,
        safe_ratio(scaled_excess, "segment_rows").alias("excess"),
    )


def hotspot_drilldown(
    deliveries: DataFrame,
    reason_codes: Sequence[str] = REASON_CODES,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Drill down one attribute at a time to find where each reason code's failures concentrate.

    Each step greedily selects the value whose failures most exceed the count expected at the
    current segment's rate, and the search stops when none does. All reason codes are processed
    together, and only one row per code is broadcast between steps.
    """
    counts = _aggregate_drill_counts(deliveries, reason_codes)
    aliases = {"total_deliveries": "segment_rows", "hits": "segment_hits"}
    segment = with_totals(
        counts, {alias: F.sum(name) for name, alias in aliases.items()}, [REASON_COLUMN]
    )
    row_value = F.coalesce(
        *[F.when(F.col("attribute") == name, F.col(name)) for name in DRILL_ATTRIBUTES]
    )
    steps = []
    for step in range(1, len(DRILL_ATTRIBUTES) + 1):
        splits = materialize(_select_best_split(segment, min_rows))
        steps.append(
            splits.select(REASON_COLUMN, F.lit(step).alias("step"), *splits.columns[1:])
        )
        if step < len(DRILL_ATTRIBUTES):
            broadcast_splits = F.broadcast(splits.withColumnsRenamed(aliases))
            joined = segment.select(*counts.columns).join(
                broadcast_splits, REASON_COLUMN
            )
            segment = materialize_aggregate(
                joined.filter(row_value == F.col("attribute_value"))
            )
    return union_tables(*steps)
