"""Deterministic pseudo-random column expressions.

`rand()` depends on partitioning and can change when a task is retried. These functions hash a
seed, a salt and the row's key instead, so values are reproducible across runs and clusters, and
different salts produce independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit value for the row identified by `key_cols`."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def random_choice(
    key_cols: Sequence[str], seed: int, salt: str, num_choices: int
) -> Column:
    """Return a uniform integer in [0, `num_choices`)."""
    return F.pmod(random_bits(key_cols, seed, salt), num_choices)


def random_fraction(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key_cols, seed, salt), 11) / 2**53
