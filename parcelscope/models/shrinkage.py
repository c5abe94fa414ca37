"""Empirical Bayes shrinkage of failure rates, making small and large pairs comparable.

True pair rates are modelled with a beta prior centred on the overall rate. The prior strength, in
deliveries, is fitted by maximum likelihood and added to every pair as a pseudo-count.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.measures import failure_counts
from parcelscope.schema import PAIR_COLUMNS
from parcelscope.workspace import materialize

STRENGTH_RANGE = (1.0, 10_000.0)

_GRID_POINTS = 200
_BISECTIONS = 50

Histogram = tuple[np.ndarray, np.ndarray]


def _count_histograms(pair_counts: DataFrame) -> dict[str, Histogram]:
    """Collect (values, frequencies) histograms of per-pair delivery, failure and success counts.

    These are sufficient statistics for the likelihood. Counts that sum to N have at most sqrt(2N)
    distinct values, so the histograms stay small regardless of the number of pairs.
    """
    count_columns = ["total_deliveries", "failures", "successes"]
    rows = (
        pair_counts.withColumn(
            "successes", F.col("total_deliveries") - F.col("failures")
        )
        .unpivot([], count_columns, "kind", "size")
        .groupBy("kind", "size")
        .count()
        .collect()
    )
    return {
        name: tuple(
            np.array(sorted(r[1:] for r in rows if r.kind == name), float)
            .reshape(-1, 2)
            .T
        )
        for name in count_columns
    }


def _harmonic_sums(start: float, lengths: np.ndarray) -> np.ndarray:
    """Compute 1/start + 1/(start + 1) + ... for each number of terms in `lengths`.

    The first 32 terms are summed directly and the rest use an asymptotic expansion.
    """
    direct_terms = np.minimum(lengths, 32).astype(int)
    head = np.concatenate([[0.0], np.cumsum(1 / (start + np.arange(32)))])[direct_terms]
    low, high = start + direct_terms, start + lengths
    tail = np.log1p((lengths - direct_terms) / low)
    for power, coefficient in ((1, 1 / 2), (2, 1 / 12), (4, -1 / 120), (6, 1 / 252)):
        tail += coefficient * (low**-power - high**-power)
    return head + tail


def _fit_strength(histograms: dict[str, Histogram], mean: float) -> float:
    """Return the smallest strength in `STRENGTH_RANGE` maximising the beta-binomial likelihood."""
    if histograms["total_deliveries"][0].max() < 2:
        # With one delivery per pair, the likelihood does not depend on the strength.
        return STRENGTH_RANGE[0]
    terms = [
        (1, mean, *histograms["failures"]),
        (1, 1 - mean, *histograms["successes"]),
        (-1, 1.0, *histograms["total_deliveries"]),
    ]

    def log_likelihood(strength: float) -> float:
        return math.fsum(
            sign
            * freq
            * (math.lgamma(strength * share + size) - math.lgamma(strength * share))
            for sign, share, *histogram in terms
            for size, freq in zip(*histogram)
        )

    def has_positive_gradient(strength: float) -> bool:
        return 0 < sum(
            sign * share * (freqs @ _harmonic_sums(strength * share, sizes))
            for sign, share, sizes, freqs in terms
        )

    def find_local_maximum(low: float, high: float) -> float:
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if has_positive_gradient(middle) else (low, middle)
            )
        return low

    grid = np.geomspace(*STRENGTH_RANGE, _GRID_POINTS).tolist()
    is_increasing = [True, *map(has_positive_gradient, grid), False]
    bounds = [grid[0], *grid, grid[-1]]
    local_maxima = [
        find_local_maximum(bounds[i], bounds[i + 1])
        for i in range(len(grid) + 1)
        if is_increasing[i] and not is_increasing[i + 1]
    ]
    return max(local_maxima, key=log_likelihood)


def shrunk_hotspot_rates(deliveries: DataFrame) -> DataFrame:
    """Shrink each pair's failure rate toward the overall rate, more strongly for smaller pairs.

    If no deliveries or all deliveries failed, no prior is fitted and every pair gets that rate.
    """
    pair_counts = materialize(failure_counts(deliveries, PAIR_COLUMNS))
    histograms = _count_histograms(pair_counts)
    total, failures = (
        float(np.dot(*histograms[name])) for name in ("total_deliveries", "failures")
    )
    mean = failures / max(total, 1.0)
    strength, rate = None, F.lit(mean)
    if 0 < failures < total:
        strength = _fit_strength(histograms, mean)
        rate = (F.col("failures") + strength * mean) / (
            F.col("total_deliveries") + strength
        )
    return pair_counts.withColumns(
        {"prior_strength": F.lit(strength).cast("double"), "shrunk_rate": rate}
    )
