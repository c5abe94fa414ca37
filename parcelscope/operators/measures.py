"""Delivery counts and rates for arbitrary groupings.

Columns named `*_pct` are percentages rounded half up to two places; `*_rate` are plain fractions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike
from parcelscope.functions.numbers import percent, safe_ratio
from parcelscope.functions.outcomes import (
    is_delivered,
    is_failed,
    is_otif,
    lead_time_days,
)

COUNT_COLUMNS = ("total_deliveries", "delivered", "otif", "failures")


def sum_or_zero(column: ColumnLike) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_preaggregated(df: DataFrame) -> bool:
    """Return whether `df` holds aggregated counts rather than individual deliveries."""
    return set(COUNT_COLUMNS) <= set(df.columns)


def aggregate_counts(df: DataFrame, by: Sequence[ColumnLike] = ()) -> DataFrame:
    """Count total, delivered, OTIF and failed deliveries per group.

    `df` may hold deliveries or finer-grained counts to roll up, so several reports can share one
    table scan. Spark prunes the counts that a report does not use, along with the source columns
    they would read.
    """
    if is_preaggregated(df):
        return df.groupBy(*by).agg(
            *[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS]
        )
    return df.groupBy(*by).agg(
        F.count("*").alias("total_deliveries"),
        F.count_if(is_delivered()).alias("delivered"),
        F.count_if(is_otif()).alias("otif"),
        F.count_if(is_failed()).alias("failures"),
    )


def first_attempt_pct() -> Column:
    """Compute the delivered percentage from aggregated counts."""
    return percent("delivered", "total_deliveries").alias("first_attempt_pct")


def otif_pct() -> Column:
    """Compute the OTIF percentage from aggregated counts."""
    return percent("otif", "total_deliveries").alias("otif_pct")


def failure_rate_pct() -> Column:
    """Compute the failure percentage from aggregated counts."""
    return percent("failures", "total_deliveries").alias("failure_rate_pct")


def first_attempt_rate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of all deliveries that arrived on the first attempt, on time or late."""
    return aggregate_counts(df, by).select(
        *by, "total_deliveries", "delivered", first_attempt_pct()
    )


def otif_rate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the on-time, in-full (OTIF) rate over all deliveries, including failed ones."""
    return aggregate_counts(df, by).select(*by, "total_deliveries", "otif", otif_pct())


def failure_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `total_deliveries` and `failures` per group, the counts that need only the status."""
    if is_preaggregated(df):
        return aggregate_counts(df, by).select(*by, "total_deliveries", "failures")
    return df.groupBy(*by).agg(
        F.count("*").alias("total_deliveries"),
        F.count_if(is_failed()).alias("failures"),
    )


def failure_rate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of all deliveries that failed, with no minimum group size."""
    return failure_counts(df, by).select("*", failure_rate_pct())


@dataclass(frozen=True, eq=False)
class Measure:
    """An additive aggregate, or the ratio of two additive aggregates.

    Keeping the numerator and denominator separate lets a measure be pre-aggregated at a fine grain
    and rolled up for any coarser grouping or filter without rescanning the deliveries.
    """

    numerator: Column
    denominator: Column | None = None

    @classmethod
    def share(cls, condition: Column) -> "Measure":
        """Create a measure for the fraction of rows that meet `condition`."""
        return cls(F.count_if(condition), F.count("*"))

    @classmethod
    def mean(cls, value: ColumnLike) -> "Measure":
        """Create a measure for the mean of the non-null values."""
        return cls(F.sum(value), F.count(value))

    def aggregate(self) -> Column:
        """Return the measure as a single aggregate expression."""
        if self.denominator is None:
            return F.coalesce(self.numerator, F.lit(0))
        return safe_ratio(self.numerator, self.denominator)


def dashboard_measures() -> dict[str, Measure]:
    """Return the row count and the four measures available to every dashboard visual."""
    return {
        "delivery_count": Measure(F.count("*")),
        "first_attempt_rate": Measure.share(is_delivered()),
        "otif_rate": Measure.share(is_otif()),
        "failure_rate": Measure.share(is_failed()),
        "avg_lead_time_days": Measure.mean(lead_time_days()),
    }


def evaluate_measures(
    df: DataFrame,
    measures: Mapping[str, Measure | Column],
    by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Evaluate named measures, or any aggregate expressions, per group in one pass."""
    return df.groupBy(*by).agg(
        *[
            (measure.aggregate() if isinstance(measure, Measure) else measure).alias(
                name
            )
            for name, measure in measures.items()
        ]
    )


def avg_lead_time(df: DataFrame, by: Sequence[ColumnLike] = ()) -> DataFrame:
    """Compute the unrounded mean days from shipping to arrival for delivered parcels."""
    return evaluate_measures(
        df, {"avg_lead_time_days": Measure.mean(lead_time_days())}, by
    )


def compute_partial_aggregates(
    df: DataFrame, measures: Mapping[str, Measure], by: Sequence[ColumnLike]
) -> DataFrame:
    """Compute the additive components of `measures` per group for `merge_partial_aggregates`."""
    aggregates = []
    for name, measure in measures.items():
        aggregates.append(measure.numerator.alias(f"_{name}_numerator"))
        if measure.denominator is not None:
            aggregates.append(measure.denominator.alias(f"_{name}_denominator"))
    return df.groupBy(*by).agg(*aggregates)


def merge_partial_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build expressions that evaluate `measures` over any rows from `compute_partial_aggregates`."""
    aggregates = []
    for name, measure in measures.items():
        denominator = (
            None if measure.denominator is None else F.sum(f"_{name}_denominator")
        )
        aggregates.append(
            Measure(F.sum(f"_{name}_numerator"), denominator).aggregate().alias(name)
        )
    return aggregates


def build_grouping_sets(
    columns: Sequence[str], sizes: Sequence[int]
) -> list[list[str]]:
    """Return all combinations of `columns` with the given sizes, for use as grouping sets."""
    return [list(subset) for size in sizes for subset in combinations(columns, size)]


def build_measure_cube(
    df: DataFrame,
    measures: Mapping[str, Measure],
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Evaluate `measures` for each of `grouping_sets`, by default every subset of `dimensions`.

    A `by_<dimension>` flag distinguishes a null value from a rolled-up dimension. `df` is first
    aggregated at the finest grain, so only those aggregates are expanded into the grouping sets.
    """
    if grouping_sets is None:
        grouping_sets = build_grouping_sets(dimensions, range(len(dimensions) + 1))
    flags = {f"by_{name}": F.grouping(name) == 0 for name in dimensions}
    return (
        compute_partial_aggregates(df, measures, dimensions)
        .groupingSets(
            [list(grouping_set) for grouping_set in grouping_sets], *dimensions
        )
        .agg(
            *[flag.alias(name) for name, flag in flags.items()],
            *merge_partial_aggregates(measures),
        )
        .select(*flags, *dimensions, *measures)
    )
