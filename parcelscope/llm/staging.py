"""Helpers for staging intermediate results of corpus jobs to shared storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike
from parcelscope.operators.ranking import with_running_totals
from parcelscope.workspace import stage

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage with shuffle file cleanup enabled, then read it back.

    The shuffle files are not needed once the table is written. Without cleanup they would remain
    until the next garbage collection, and disk usage would accumulate across a job's steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return stage(df)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def compute_total(df: DataFrame, amount: ColumnLike) -> int:
    """Return the sum of `amount` over all rows, or 0 if `df` is empty."""
    return df.agg(F.sum(amount)).first()[0] or 0


def with_tie_safe_running_totals(
    df: DataFrame, order_by: Sequence[ColumnLike], amounts: Mapping[str, Column]
) -> DataFrame:
    """Apply `with_running_totals` to an ordering that may contain any number of ties.

    Ties are broken by a materialized row id, so tied rows are also distributed across tasks and
    partitioning stays deterministic on task retries.
    """
    indexed = stage_to_storage(
        df.withColumn("_serial", F.monotonically_increasing_id())
    )
    return with_running_totals(indexed, [*order_by, "_serial"], amounts).drop("_serial")
