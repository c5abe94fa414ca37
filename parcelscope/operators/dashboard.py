"""Aggregations for the dashboard's cards, charts and slicers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import rounded_ratio, safe_ratio
from parcelscope.functions.outcomes import is_failed
from parcelscope.operators.joins import cross_join_tiled, join_null_safe
from parcelscope.operators.lead_times import count_by_lead_time
from parcelscope.operators.measures import (
    COUNT_COLUMNS,
    Measure,
    merge_partial_aggregates,
    dashboard_measures,
    evaluate_measures,
    failure_counts,
    compute_partial_aggregates,
    sum_or_zero,
)
from parcelscope.operators.relational import union_tables
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN
from parcelscope.workspace import materialize


def kpi_cards(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the record count, first-attempt and OTIF rates, mean lead time and worst hotspot rate.

    The result is a single row. `df` holds deliveries or their `diagnostic_cells`.
    """
    lead_time = F.col("lead_time_days")
    delivered = F.col("delivered")
    pair_totals = (
        count_by_lead_time(df, PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            F.sum(lead_time * delivered).alias("lead_days"),
            F.sum(F.when(lead_time.isNotNull(), delivered)).alias("timed"),
        )
    )
    is_eligible = F.col("total_deliveries") >= min_rows
    pair_rate = rounded_ratio("failures", "total_deliveries", 4)
    return pair_totals.agg(
        sum_or_zero("total_deliveries").alias("total_records"),
        safe_ratio(F.sum("delivered"), F.sum("total_deliveries")).alias(
            "first_attempt_rate"
        ),
        safe_ratio(F.sum("otif"), F.sum("total_deliveries")).alias("otif_rate"),
        safe_ratio(F.sum("lead_days"), F.sum("timed")).alias("avg_lead_time_days"),
        F.max(F.when(is_eligible, pair_rate)).alias("worst_hotspot_rate"),
    )


def carrier_scorecard(deliveries: DataFrame) -> DataFrame:
    """Return each carrier's mean lead time and total volume. Volume includes failed deliveries."""
    carrier_metrics = evaluate_measures(deliveries, dashboard_measures(), ["carrier"])
    return carrier_metrics.select("carrier", "avg_lead_time_days", "delivery_count")


def failure_matrix(
    deliveries: DataFrame, row_dim: str = "region", col_dim: str = "carrier"
) -> DataFrame:
    """Return the failure rate of every `row_dim` and `col_dim` combination; null if it is empty."""
    counts = materialize(failure_counts(deliveries, [row_dim, col_dim]))
    grid = cross_join_tiled(
        counts.select(col_dim).distinct(), counts.select(row_dim).distinct()
    )
    return (
        union_tables(counts, grid)
        .groupBy(row_dim, col_dim)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("total_deliveries", "failures")
            ]
        )
        .withColumn("failure_rate", safe_ratio("failures", "total_deliveries"))
    )


def wide_failure_matrix(
    df: DataFrame,
    values: Sequence[str] | None = None,
    row_dim: str = "region",
    col_dim: str = "carrier",
) -> DataFrame:
    """Pivot failure rates to one row per `row_dim` value and one column for each of `values`.

    If `values` is omitted, Spark infers them and fails above `spark.sql.pivotMaxValues`.
    """
    if values is not None:
        values = list(dict.fromkeys(values))
    return (
        failure_counts(df, [row_dim, col_dim])
        .groupBy(row_dim)
        .pivot(col_dim, values)
        .agg(F.max(safe_ratio("failures", "total_deliveries")))
    )


def dashboard_visuals(deliveries: DataFrame) -> DataFrame:
    """Compute the measures for every visual, unfiltered and for each region slicer value.

    `cards` has one row per slicer state, `carriers` one per carrier, and `causes` one per reason
    code of failed deliveries. The unfiltered `cards` row is returned even for empty input.
    """
    measures = dashboard_measures()
    visual = F.col("visual")
    item = F.when(visual == "carriers", F.col("carrier")).when(
        visual == "causes", F.col(REASON_COLUMN)
    )
    visual_partials = (
        compute_partial_aggregates(
            deliveries,
            measures,
            [*PAIR_COLUMNS, REASON_COLUMN, is_failed().alias("failed")],
        )
        .withColumn("all_regions", F.explode(F.lit([True, False])))
        .withColumn("visual", F.explode(F.lit(["cards", "carriers", "causes"])))
        .filter(F.col("failed") | (visual != "causes"))
        .withColumns(
            {"region": F.when(~F.col("all_regions"), F.col("region")), "item": item}
        )
    )
    placeholder_cards = deliveries.sparkSession.sql(
        "SELECT true AS all_regions, 'cards' AS visual"
    )
    return (
        union_tables(visual_partials, placeholder_cards)
        .groupBy("all_regions", "region", "visual", "item")
        .agg(*merge_partial_aggregates(measures))
    )


def view_choices(views: DataFrame, array_column: str, dimension: str) -> DataFrame:
    """Explode each view's selected values; an unfiltered view gets one `every_<dimension>` row."""
    is_unfiltered = F.col(array_column).isNull() | (F.size(array_column) == 0)
    return views.select(
        "view_id",
        is_unfiltered.alias(f"every_{dimension}"),
        F.explode_outer(F.array_distinct(array_column)).alias(dimension),
    ).filter(F.col(f"every_{dimension}") | F.col(dimension).isNotNull())


def sliced_measures(
    deliveries: DataFrame,
    views: DataFrame,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Evaluate the measures under each saved view's `regions` and `carriers` filters.

    A null or empty array matches everything, and a null element matches nothing. The table is
    scanned once into a cube with subtotals, from which two equi-joins select each view's rows.
    """
    measures = measures or dashboard_measures()
    partials = compute_partial_aggregates(deliveries, measures, PAIR_COLUMNS)
    cube = partials.cube(*PAIR_COLUMNS).agg(
        *[(F.grouping(name) == 1).alias(f"every_{name}") for name in PAIR_COLUMNS],
        *[
            F.sum(name).alias(name)
            for name in partials.columns
            if name not in PAIR_COLUMNS
        ],
    )
    carrier_matches = join_null_safe(
        cube, view_choices(views, "carriers", "carrier"), ["every_carrier", "carrier"]
    )
    view_matches = join_null_safe(
        carrier_matches,
        view_choices(views, "regions", "region"),
        ["view_id", "every_region", "region"],
        "left_semi",
    )
    return (
        union_tables(view_matches, views.select("view_id"))
        .groupBy("view_id")
        .agg(*merge_partial_aggregates(measures))
    )
