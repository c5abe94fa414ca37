"""Exact-size random sampling that is deterministic for a given seed and avoids a global sort."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED, random_bits
from parcelscope.operators.joins import join_null_safe
from parcelscope.operators.ranking import top_k
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS

# The histogram of key hashes has at most twice this many buckets.
_NUM_BUCKETS = 4096


def build_exact_sample_predicate(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int, salt: str
) -> Column:
    """Build a predicate that randomly samples exactly `fraction` of the rows of `df`, rounded down.

    The rows with the lowest key hashes are selected. Hashes are uniform, so one pass over the key
    builds a histogram whose buckets narrow towards the expected threshold. That is usually enough
    for up to about a million rows. Otherwise a second pass reads the bucket containing the
    threshold, roughly ten thousand rows out of a trillion. Rows sharing a key are sampled together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = random_bits(key, seed, salt)
    distance = key_hash / 2.0**64 + (0.5 - fraction)
    bucket = F.floor(
        _NUM_BUCKETS * F.signum(distance) * F.sqrt(F.sqrt(F.abs(distance)))
    )
    bucket_stats = df.groupBy(bucket.alias("span")).agg(
        F.count("*"), F.min(key_hash), F.max(key_hash)
    )
    histogram = sorted(bucket_stats.collect())
    remaining = math.floor(sum(row[1] for row in histogram) * Fraction(str(fraction)))
    if remaining == 0:
        return F.lit(False)
    for _, row_count, min_hash, max_hash in histogram:
        if remaining <= row_count:
            break
        remaining -= row_count
    if remaining in (1, row_count):
        return key_hash <= (max_hash if remaining == row_count else min_hash)
    hash_counts = (
        df.filter(key_hash.between(min_hash, max_hash)).groupBy(key_hash).count()
    )
    for threshold, row_count in sorted(hash_counts.collect()):
        remaining -= row_count
        if remaining <= 0:
            break
    return key_hash <= threshold


def stratified_sample(
    df: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    key: Sequence[str] = ("delivery_id",),
    sample_size: int = MIN_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `sample_size` rows from each group, uniformly without replacement.

    `weight` is the number of rows that each sampled row represents. Each task shuffles only its
    local top `sample_size` rows per group, so shuffle cost does not grow with group size.
    """
    sample_df = top_k(df, random_bits(key, seed, "audit"), key, sample_size, by).drop(
        "rank"
    )
    stratum_counts = df.groupBy(*by).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return join_null_safe(sample_df, stratum_counts, by).withColumn("weight", weight)
