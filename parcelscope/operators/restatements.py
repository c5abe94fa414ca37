"""Track how late-arriving scans and corrections restate previously reported monthly KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import month_start
from parcelscope.functions.outcomes import is_delivered, is_failed, is_otif
from parcelscope.operators.cleaning import clean_values
from parcelscope.operators.joins import cross_join_tiled
from parcelscope.operators.measures import COUNT_COLUMNS
from parcelscope.operators.relational import union_tables, deduplicate
from parcelscope.workspace import materialize

_COUNT_COLUMNS = (*COUNT_COLUMNS, "restated")


def _versions(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Build each delivery's `state` history, with validity intervals and its final state.

    Rows from `deliveries` have a null `export_date`. Each export contributes at most one version
    per delivery, so window size is bounded by the number of export dates, not the number of scans.
    """
    state = F.struct(
        month_start("ship_date").alias("ship_month"),
        is_delivered().alias("delivered"),
        is_otif().alias("otif"),
        is_failed().alias("failures"),
    ).alias("state")
    daily_scans = clean_values(
        deduplicate(raw, ["delivery_id", "export_date"], [F.desc("source_seq")])
    )
    versions = union_tables(
        daily_scans.select("delivery_id", "export_date", "source_seq", state),
        deliveries.select("delivery_id", state),
    )
    export_window = Window.partitionBy("delivery_id").orderBy(
        F.asc_nulls_first("export_date")
    )
    unbounded_window = export_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.withColumn("newest", F.max("source_seq").over(export_window))
        .filter(F.col("source_seq").eqNullSafe(F.col("newest")))
        .withColumn("until", F.lead("export_date").over(export_window))
        .withColumn("last_state", F.last("state").over(unbounded_window))
    )


def kpi_restatements(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute each ship month's counts as of each daily export (`report_date`).

    Each delivery uses its latest scan exported by that date, falling back to its stored row.
    `restated` counts deliveries whose month or outcome differs after the final export. Versions are
    added when they take effect and retracted when superseded, which avoids a recount per export.
    """
    intervals = _versions(deliveries, raw).groupBy(
        "state.ship_month", "export_date", "until"
    )
    intervals = materialize(
        intervals.agg(
            F.count("*").alias("total_deliveries"),
            *[F.count_if(f"state.{name}").alias(name) for name in COUNT_COLUMNS[1:]],
            F.count_if(F.col("state") != F.col("last_state")).alias("restated"),
        )
    )
    retractions = intervals.filter(F.col("until").isNotNull()).withColumns(
        {
            "export_date": F.col("until"),
            **{name: -F.col(name) for name in _COUNT_COLUMNS},
        }
    )
    date_spine = cross_join_tiled(
        intervals.select("ship_month").distinct(), raw.select("export_date").distinct()
    )
    running_window = Window.partitionBy("ship_month").orderBy(
        F.asc_nulls_first("report_date")
    )
    return (
        union_tables(intervals, retractions, date_spine)
        .withColumnRenamed("export_date", "report_date")
        .groupBy("report_date", "ship_month")
        .agg(
            *[
                F.sum(F.sum(name)).over(running_window).alias(name)
                for name in _COUNT_COLUMNS
            ]
        )
        .filter(F.col("report_date").isNotNull() & (F.col("total_deliveries") > 0))
    )
