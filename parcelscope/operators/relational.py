"""Generic, schema-agnostic DataFrame operations used by the delivery jobs."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column, null_to_false
from parcelscope.operators.joins import (
    build_hot_key_predicate,
    join_salted,
    estimate_size_bytes,
)
from parcelscope.session import planned_bytes, get_shuffle_partitions

PREVIEW_ROWS = 150

# Target uncompressed bytes per task when sorting a large table.
SORT_TASK_BYTES = 128 * 1024 * 1024

# Assumed ratio of in-memory size to on-disk size.
_FILE_EXPANSION = 4


def require_columns(available: Collection[str], required: Collection[str]) -> None:
    """Raise `ValueError` listing all missing required columns. Matching is case-insensitive."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, in mapping order."""
    require_columns(df.columns, mapping)
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def apply_slicers(df: DataFrame, **selections: Collection[Any] | None) -> DataFrame:
    """Apply dashboard slicers, keeping rows that match a selected value in every named column.

    An empty selection applies no filter.
    """
    for name, values in selections.items():
        if values:
            df = df.filter(
                F.col(name).isin([values] if isinstance(values, str) else list(values))
            )
    return df


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: ColumnLike = "source_seq"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, which defaults to source file order."""
    return df.orderBy(order_by).limit(n)


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Unless `df` is already partitioned by key, Spark also sorts each input partition in full and
    keeps one row per key before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def _estimate_sort_partitions(df: DataFrame, task_bytes: int) -> int:
    """Estimate the partitions needed to sort `df`. Clearly small tables skip the size probe."""
    if _FILE_EXPANSION * planned_bytes(df) <= task_bytes:
        return 1
    return estimate_size_bytes(df) // task_bytes + 1


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    task_bytes: int = SORT_TASK_BYTES,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`.

    Before sorting, a large table is repartitioned by key into partitions of at most about
    `task_bytes`, so task memory does not grow with table size. Only hot keys are sorted and
    deduplicated map-side. Size estimation and hot key detection never affect the result, but they
    read `df` eagerly: materialize it first if it is expensive to compute.
    """
    required_partitions = _estimate_sort_partitions(df, task_bytes) if keys else 1
    if required_partitions == 1:
        return _first_row_per_key(df, keys, order_by)

    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is not None:
        df = df.filter(~is_hot_key).unionByName(
            _first_row_per_key(df.filter(is_hot_key), keys, order_by)
        )
    num_partitions = max(required_partitions, get_shuffle_partitions(df.sparkSession))
    return _first_row_per_key(df.repartition(num_partitions, *keys), keys, order_by)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    order_by: str,
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Left-join values from the first matching row of `lookup_df`, preserving the row count of `df`.

    The first match has the lowest `order_by`, and null join keys never match. `defaults` maps each
    column to fetch to its value for unmatched rows; the added `matched` column flags whether a
    match was found. Either table may be large or have hot keys.
    """
    deduplicated_df = deduplicate(lookup_df.dropna(subset=list(on)), on, [order_by])
    lookup_values = deduplicated_df.select(*on, *defaults, F.lit(True).alias("matched"))
    is_matched = null_to_false(F.col("matched"))
    value_columns = {
        name: F.when(is_matched, F.col(name)).otherwise(
            F.lit(default).cast(lookup_df.schema[name].dataType)
        )
        for name, default in defaults.items()
    }
    return join_salted(df, lookup_values, on, "left").withColumns(
        {**value_columns, "matched": is_matched}
    )


def conditional_totals(
    df: DataFrame,
    value: ColumnLike,
    conditions: Sequence[Column],
    by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Count the rows that meet all `conditions` and sum their `value`, per group.

    Groups with no matching rows are kept, with 0 in `matching_rows` and `matching_total`.
    """
    predicate = reduce(and_, conditions, F.lit(True))
    return df.groupBy(*by).agg(
        F.count_if(predicate).alias("matching_rows"),
        F.coalesce(F.sum(F.when(predicate, as_column(value))), F.lit(0)).alias(
            "matching_total"
        ),
    )
