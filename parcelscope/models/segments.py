"""Cluster region and carrier pairs by failure profile, so that similar pairs can share a fix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.outcomes import failed_because, is_marked_late
from parcelscope.functions.randomness import DEFAULT_SEED
from parcelscope.operators.measures import Measure, evaluate_measures
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS, REASON_CODES
from parcelscope.workspace import materialize

PROFILE = ("address_rate", "delay_rate", "unavailable_rate", "late_rate")

# K-means can leave a cluster empty, in which case it is restarted with a different seed.
_KMEANS_RESTARTS = 10


def failure_profiles(deliveries: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return per-reason failure rates and the late rate for pairs with at least `min_rows` rows."""
    conditions = [*map(failed_because, REASON_CODES), is_marked_late()]
    measures = {
        "rows": F.count("*"),
        **dict(zip(PROFILE, map(Measure.share, conditions))),
    }
    profiles = evaluate_measures(deliveries, measures, PAIR_COLUMNS)
    return profiles.filter(F.col("rows") >= min_rows).drop("rows")


def segment_profiles(
    profiles: DataFrame, num_segments: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a k-means `segment` label, numbered from 1 by ascending sum of the centroid's rates.

    The number of segments is capped at the number of distinct profiles.
    """
    assembler = VectorAssembler(inputCols=PROFILE, outputCol="features")
    features = materialize(assembler.transform(profiles))
    num_segments = min(num_segments, features.select(*PROFILE).distinct().count())
    if num_segments < 2:
        return features.select(*profiles.columns, F.lit(1).alias("segment"))

    kmeans = KMeans(k=num_segments, initSteps=4, tol=0.0, maxIter=200)
    for attempt in range(_KMEANS_RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    severity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_severity = sorted(range(len(severity)), key=severity.__getitem__)
    segment = F.array_position(F.lit(clusters_by_severity), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the pair count and mean profile of each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("pairs"), *[F.avg(name).alias(name) for name in PROFILE]
    )
