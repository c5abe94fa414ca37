"""Inject ERP export data quality issues into a clean table to stress-test cleaning jobs at scale.

The four transformations work on any table whose rows are identified by the `key` columns. Output
is deterministic for a given seed, regardless of row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.randomness import (
    DEFAULT_SEED,
    random_choice,
    random_fraction,
)
from parcelscope.operators.sampling import build_exact_sample_predicate
from parcelscope.schema import DATE_COLUMNS, EXPORT_COLUMNS, LABEL_COLUMNS

# The ERP's date formats and its rates of duplicate rows, malformed labels and null regions.
DATE_STYLES = ("MM/dd/yyyy", "yyyy-MM-dd", "dd-MMM-yyyy")
DUPLICATE_FRACTION = 0.02
SCRAMBLE_FRACTION = 0.15
NULL_FRACTION = 0.01


def _random_choice(
    options: Sequence[Column], key: Sequence[str], seed: int, salt: str
) -> Column:
    index = random_choice(key, seed, salt, len(options))
    return F.elt((index + 1).cast("int"), *options)


def inject_duplicates(
    df: DataFrame,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    fraction: float = DUPLICATE_FRACTION,
) -> DataFrame:
    """Duplicate exactly `fraction` of the rows, rounded down. `copy_no` is 1 on copies, else 0."""
    is_sampled = build_exact_sample_predicate(df, key, fraction, seed, "duplicate")
    return df.withColumn(
        "copy_no", F.explode(F.when(is_sampled, F.lit([0, 1])).otherwise(F.lit([0])))
    )


def scramble_dates(
    df: DataFrame, columns: Sequence[str], key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Format each date with one of `DATE_STYLES`, chosen uniformly. Nulls are preserved."""

    def scramble_column(name: str) -> Column:
        variants = [F.date_format(name, fmt) for fmt in DATE_STYLES]
        return _random_choice(variants, key, seed, f"date style of {name}")

    return df.withColumns({name: scramble_column(name) for name in columns})


def scramble_labels(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    fraction: float = SCRAMBLE_FRACTION,
) -> DataFrame:
    """Uppercase, lowercase or space-pad each label with probability `fraction`."""

    def scramble_column(name: str) -> Column:
        variants = [
            F.upper(name),
            F.lower(name),
            F.concat(F.lit("  "), name, F.lit("  ")),
        ]
        is_sampled = random_fraction(key, seed, f"garble {name}") < fraction
        dirty_label = _random_choice(variants, key, seed, f"label style of {name}")
        return F.when(is_sampled, dirty_label).otherwise(F.col(name))

    return df.withColumns({name: scramble_column(name) for name in columns})


def inject_nulls(
    df: DataFrame,
    column: str,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    fraction: float = NULL_FRACTION,
) -> DataFrame:
    """Set `column` to null in exactly `fraction` of the rows, rounded down."""
    is_sampled = build_exact_sample_predicate(
        df, key, fraction, seed, f"blank {column}"
    )
    return df.withColumn(column, F.when(~is_sampled, F.col(column)))


def generate_dirty_export(deliveries: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build a dirty export. A duplicate directly follows its original and is perturbed separately."""
    key = ["delivery_id", "copy_no"]
    dirty_df = inject_duplicates(deliveries, ["delivery_id"], seed)
    dirty_df = scramble_dates(dirty_df, DATE_COLUMNS, key, seed)
    dirty_df = scramble_labels(dirty_df, LABEL_COLUMNS, key, seed)
    dirty_df = inject_nulls(dirty_df, "region", key, seed)
    return dirty_df.select(*key, *EXPORT_COLUMNS[1:])
