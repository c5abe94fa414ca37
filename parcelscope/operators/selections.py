"""Compute diagnostics for multiple slicer selections in a single table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators import diagnostics
from parcelscope.operators.dashboard import view_choices
from parcelscope.operators.joins import join_null_safe
from parcelscope.operators.lead_times import lead_time_stats
from parcelscope.operators.measures import (
    failure_rate,
    first_attempt_pct,
    otif_pct,
    aggregate_counts,
)
from parcelscope.operators.ranking import top_k, get_top_row
from parcelscope.operators.relational import union_tables
from parcelscope.schema import HOTSPOT_COUNT, MIN_ROWS, PAIR_COLUMNS, REASON_COLUMN
from parcelscope.workspace import materialize

_VIEW_KEY = ["view_id"]


def _join_cells_to_views(cells: DataFrame, views: DataFrame) -> DataFrame:
    """Return each aggregate cell once per view whose filters match it.

    Each cell is exploded into an exact-label key and a wildcard key, so only equi-joins are needed.
    """
    joined_df, view_keys = cells, []
    for filter_column, dimension in (("carriers", "carrier"), ("regions", "region")):
        wildcard_column = f"every_{dimension}"
        exploded_df = joined_df.withColumn(
            wildcard_column, F.explode(F.lit([True, False]))
        )
        exploded_df = exploded_df.withColumn(
            "choice", F.when(~F.col(wildcard_column), F.col(dimension))
        )
        view_filters = view_choices(views, filter_column, dimension).withColumnRenamed(
            dimension, "choice"
        )
        joined_df = join_null_safe(
            exploded_df, view_filters, [*view_keys, wildcard_column, "choice"]
        )
        view_keys = _VIEW_KEY
    return joined_df.select(*_VIEW_KEY, *cells.columns)


def _build_headlines(
    totals: DataFrame, hotspots: DataFrame, causes: DataFrame
) -> DataFrame:
    worst_pair = get_top_row(hotspots, "failure_rate_pct", PAIR_COLUMNS, _VIEW_KEY)
    top_cause = get_top_row(causes, "failure_count", [REASON_COLUMN], _VIEW_KEY)
    hotspot_totals = hotspots.groupBy(_VIEW_KEY).agg(
        F.count("*").alias("n"), F.sum("failures").alias("failed")
    )
    return (
        totals.join(
            worst_pair.select(*_VIEW_KEY, *PAIR_COLUMNS, "failure_rate_pct"),
            _VIEW_KEY,
            "left",
        )
        .join(
            top_cause.select(*_VIEW_KEY, REASON_COLUMN, "pct_of_failures"),
            _VIEW_KEY,
            "left",
        )
        .join(hotspot_totals, _VIEW_KEY, "left")
        .select(
            *_VIEW_KEY,
            first_attempt_pct(),
            otif_pct(),
            F.col("total_deliveries").alias("total_records"),
            *[F.col(name).alias(f"worst_combo_{name}") for name in PAIR_COLUMNS],
            F.col("failure_rate_pct").alias("worst_combo_failure_rate"),
            F.col(REASON_COLUMN).alias("top_failure_cause"),
            F.col("pct_of_failures").alias("top_failure_cause_pct"),
            F.coalesce("n", F.lit(0)).cast("int").alias("hotspot_count"),
            F.coalesce("failed", F.lit(0)).alias("hotspot_failures"),
        )
    )


def sliced_diagnostics(
    deliveries: DataFrame,
    views: DataFrame,
    min_rows: int = MIN_ROWS,
    k: int = HOTSPOT_COUNT,
) -> dict[str, DataFrame]:
    """Compute hotspots, root causes, lead times and headline KPIs per view, with `view_id` first.

    A view filters deliveries by its `regions` and `carriers`; a null or empty list matches all.
    The headline table also counts each view's hotspots and their failures, and includes views
    that match no deliveries.
    """
    cells = materialize(
        _join_cells_to_views(diagnostics.diagnostic_cells(deliveries), views)
    )
    pair_rates = failure_rate(cells, [*_VIEW_KEY, *PAIR_COLUMNS]).filter(
        F.col("total_deliveries") >= min_rows
    )
    hotspots = materialize(
        top_k(pair_rates, "failure_rate_pct", PAIR_COLUMNS, k, _VIEW_KEY)
    )
    causes = materialize(diagnostics.root_cause_breakdown(cells, _VIEW_KEY))
    totals = aggregate_counts(union_tables(cells, views.select(_VIEW_KEY)), _VIEW_KEY)
    tables = {
        "failure_hotspots": hotspots,
        "root_cause_breakdown": causes,
        "lead_time_stats": lead_time_stats(cells, [*_VIEW_KEY, "carrier"]),
        "headline": _build_headlines(totals, hotspots, causes),
    }
    return {
        name: df.select(*_VIEW_KEY, *df.drop(*_VIEW_KEY).columns)
        for name, df in tables.items()
    }
