"""Ranking, running totals and top-k selection without a single-partition sort of the full table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column
from parcelscope.operators.joins import join_summary, with_totals
from parcelscope.session import get_partition_count
from parcelscope.workspace import materialize

RANGE_ID_COLUMN = "_slice"

_NUMBERS_PER_BLOCK = 1 << 16


def build_ranking_order(metric: ColumnLike, tiebreakers: Sequence[str]) -> list[Column]:
    """Build the ranking sort order: `metric` descending, then `tiebreakers` ascending, nulls last."""
    return [
        as_column(metric).desc_nulls_last(),
        *[F.asc_nulls_last(name) for name in tiebreakers],
    ]


def partition_by_range(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Range-partition `df` by `order_by` and add the ordered partition ID as `RANGE_ID_COLUMN`.

    Range boundaries can change between evaluations, so the result is checkpointed.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnLike], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum of each named amount, ordered by `order_by`.

    Each range partition is summed independently and offset by the total of preceding partitions.
    The offsets table has one row per partition, regardless of the size of `df`. Each total keeps
    the data type of its amount.
    """
    partitioned_df = partition_by_range(df.withColumns(dict(amounts)), order_by)
    dtypes = {name: partitioned_df.schema[name].dataType for name in amounts}
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window).cast(dtype)
        for name, dtype in dtypes.items()
    }
    if get_partition_count(partitioned_df) > 1:
        offset_window = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = partitioned_df.groupBy(RANGE_ID_COLUMN).agg(
            F.struct(
                *[
                    F.sum(F.sum(name)).over(offset_window).alias(name)
                    for name in amounts
                ]
            )
        )
        partitioned_df = partitioned_df.join(
            F.broadcast(offsets.toDF(RANGE_ID_COLUMN, "_offset")), RANGE_ID_COLUMN
        )
        for name, dtype in dtypes.items():
            totals[name] += F.coalesce(F.col("_offset")[name], F.lit(0)).cast(dtype)
    total_columns = [
        totals[name].cast(dtype).alias(name) for name, dtype in dtypes.items()
    ]
    return partitioned_df.select(*df.columns, *total_columns)


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Prepend a 1-based `rank` ordered by `order_by` and append running totals of any `amounts`."""
    amounts = amounts or {}
    ranked_df = with_running_totals(df, order_by, {"rank": F.lit(1), **amounts})
    return ranked_df.select("rank", *df.columns, *amounts)


def renumber_consecutively(df: DataFrame, column: str) -> DataFrame:
    """Replace the unique numbers in `column` with their 1-based ranks.

    Unlike `with_rank`, this materializes only a count per block of numbers, not the input rows.
    """
    blocks = df.withColumn("_block", F.floor(F.col(column) / _NUMBERS_PER_BLOCK))
    block_counts = with_running_totals(
        blocks.groupBy("_block").count(), ["_block"], {"n": F.col("count")}
    )
    offsets = block_counts.select(
        "_block", (F.col("n") - F.col("count")).alias("_start")
    )
    rank = F.col("_start") + F.row_number().over(
        Window.partitionBy("_block").orderBy(column)
    )
    return (
        join_summary(blocks, offsets, ["_block"])
        .withColumn(column, rank)
        .select(df.columns)
    )


def top_k(
    df: DataFrame,
    metric: ColumnLike,
    tiebreakers: Sequence[str],
    k: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by `metric` descending within each `by` group and keep the top `k` (all if None).

    When `k` is set, each task keeps only its local top `k` before the shuffle.
    """
    order_by = build_ranking_order(metric, tiebreakers)
    if k is None:
        ranked_df = with_rank(df, [*by, *order_by])
        if by:
            ranked_df = with_totals(ranked_df, {"_first": F.min("rank")}, by)
            ranked_df = ranked_df.withColumn(
                "rank", F.col("rank") - F.col("_first") + 1
            ).drop("_first")
        return ranked_df
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).alias("rank")
    if by:
        return df.select(rank, "*").filter(F.col("rank") <= k)
    return df.orderBy(*order_by).limit(k).select(rank, "*")


def get_top_row(
    df: DataFrame,
    metric: ColumnLike,
    tiebreakers: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest `metric` in each `by` group, or no rows if `df` is empty."""
    return top_k(df.drop("rank"), metric, tiebreakers, 1, by).drop("rank")
