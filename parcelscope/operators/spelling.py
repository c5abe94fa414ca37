"""Fuzzy-match misspelled carrier names to known names, or cluster them without a reference list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import standardize_label
from parcelscope.operators.components import connected_components
from parcelscope.operators.joins import join_summary
from parcelscope.operators.near_matches import (
    find_nearest_matches,
    find_single_edit_edges,
)
from parcelscope.operators.ranking import build_ranking_order
from parcelscope.operators.relational import deduplicate
from parcelscope.schema import UNKNOWN
from parcelscope.workspace import materialize, stage


def count_carrier_labels(df: DataFrame) -> DataFrame:
    """Return the row count (`scans`) for each distinct standardized carrier `label`."""
    raw_counts = df.groupBy("carrier").count()
    return raw_counts.groupBy(standardize_label("carrier").alias("label")).agg(
        F.sum("count").alias("scans")
    )


def repair_carrier_typos(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each standardized carrier label in the export to the nearest carrier in `deliveries`.

    The maximum edit distance is 2. Ties are broken by delivery count descending, then by name
    ascending. `Unknown` is excluded from both sides of the match.
    """
    has_label = F.col("label") != UNKNOWN
    labels = materialize(count_carrier_labels(raw))
    known_labels = materialize(count_carrier_labels(deliveries)).filter(has_label)
    matches = find_nearest_matches(labels.filter(has_label), known_labels).join(
        known_labels.toDF("known_label", "known_rows"), "known_label"
    )
    order_by = ["edit_distance", F.desc("known_rows"), "known_label"]
    best_matches = deduplicate(stage(matches), ["label"], order_by)
    return labels.join(best_matches, "label", "left").select(
        F.col("label").alias("carrier_label"),
        "scans",
        F.col("known_label").alias("matched_carrier"),
        "edit_distance",
    )


def cluster_carrier_spellings(raw: DataFrame) -> DataFrame:
    """Cluster standardized carrier labels into connected components linked by single edits.

    No reference list is needed. Each cluster takes the label with the most scans, with ties broken
    by label ascending.
    """
    labels = materialize(
        count_carrier_labels(raw)
        .orderBy(*build_ranking_order("scans", ["label"]))
        .withColumn("node", F.monotonically_increasing_id())
    ).filter(F.col("label") != UNKNOWN)
    components = connected_components(find_single_edit_edges(labels))
    members = materialize(
        labels.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min_by("label", "node").alias("cluster_label"),
        F.count("*").alias("cluster_size"),
        F.sum("scans").alias("cluster_scans"),
    )
    return join_summary(members, clusters, ["component"]).select(
        F.col("label").alias("carrier_label"), "scans", *clusters.columns[1:]
    )
