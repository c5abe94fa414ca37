"""Join helpers that handle data skew.

All join keys are compared null-safely, because null labels form a valid group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.session import get_shuffle_partitions
from parcelscope.workspace import materialize

# Maximum measured size of a summary table that can be broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024

# Row count at which a key is considered hot and is split across tasks.
HOT_KEY_ROWS = 20_000

# Limit on hot keys: no key outside the top 1,000 can hold more than 0.1% of the rows.
_HOT_KEY_COUNT = 1_000

# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 100

_BYTES_PER_FIELD = 16

# Fraction of rows sampled to estimate the size of a large table.
_SIZE_SAMPLE_FRACTION = 0.01


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from `left`."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_totals(
    df: DataFrame, totals: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates of each row's `by` group, or of the whole table, as columns.

    This avoids a window function, which would shuffle a whole group into one partition. Use it on
    pre-aggregated rows; use `join_summary` for fact tables.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    if by:
        return join_null_safe(df, df.groupBy(*by).agg(*aggregates), by)
    grand_totals = df.agg(F.struct(*aggregates)).scalar()
    return df.withColumn("_totals", grand_totals).select(*df.columns, "_totals.*")


def build_key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate matching keys between the minimum and maximum `key` in `df`.

    Applying it to a stored table before joining to `df` does not affect the matches. When ids
    increase over time, it lets the scan skip most historical data using file statistics.
    """
    return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())


def build_hot_key_predicate(
    df: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Build a predicate for keys with roughly `hot_rows` rows or more, or None if there are none.

    Hot keys are detected by sampling `df`. This only affects how work is split across tasks:
    callers return the same rows regardless of which keys are classified as hot.
    """
    key_hash = F.xxhash64(*key)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows)
    hot_keys = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
        .filter(F.col("count") >= hot_rows * fraction)
        .orderBy(F.desc("count"))
        .take(_HOT_KEY_COUNT)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join `facts` to a `lookup` table of any size with one row per key, salting the hot keys.

    Hot-key rows are distributed across all tasks by a hash of their content, so salts are
    deterministic on task retry. Only the lookup rows of hot keys are replicated, once per salt.
    """
    is_hot_key = build_hot_key_predicate(facts, on, hot_rows)
    if is_hot_key is None:
        return join_null_safe(facts, lookup, on, how)

    # Equal keys only produce the same hash if they have the same type on both sides.
    lookup = lookup.withColumns(
        {k: F.col(k).cast(facts.schema[k].dataType) for k in on}
    )
    num_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    fact_salt = F.when(is_hot_key, F.pmod(F.hash(*facts.columns), num_salts)).otherwise(
        0
    )
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return join_null_safe(
        facts.withColumn("_salt", fact_salt),
        lookup.withColumn("_salt", lookup_salts),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        + _BYTES_PER_FIELD
        for name in df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a large table from a sample, for partition sizing."""
    renamed = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return int(
        _measure_size_bytes(renamed.sample(_SIZE_SAMPLE_FRACTION, seed=0))
        / _SIZE_SAMPLE_FRACTION
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, and a sort-merge join otherwise.

    Without a hint, Spark would rely on compressed file sizes and broadcast millions of ids.
    """
    return df.hint(
        "broadcast" if _measure_size_bytes(df) <= BROADCAST_BYTES else "merge"
    )


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `facts` to an aggregate with one row per key, which is usually but not always small.

    The aggregate is materialized once and measured. If it fits within `broadcast_bytes`, it is
    broadcast to avoid shuffling `facts`; otherwise the join is salted.
    """
    summary = materialize(summary)
    if _measure_size_bytes(summary) <= broadcast_bytes:
        return join_null_safe(facts, F.broadcast(summary), on, how)
    return join_salted(facts, summary.hint("merge"), on, how)


def cross_join_tiled(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join aggregated `rows` with `options` to build a report grid.

    Rows are hashed into tiles, options are replicated to every tile, and the two are equi-joined.
    The work is proportional to the output size and evenly distributed; neither side has to be small.
    """
    num_tiles = get_shuffle_partitions(rows.sparkSession)
    tiled_rows = rows.withColumn("_tile", F.pmod(F.hash(*rows.columns), num_tiles))
    replicated = options.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    )
    return tiled_rows.join(replicated, "_tile").drop("_tile")
