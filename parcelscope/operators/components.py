"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.workspace import stage


def _find_representatives(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest sort key."""

    def sort_key(name: str) -> Column:
        return F.xxhash64(F.lit(level), name) if level else F.col(name)

    min_neighbours = edges.groupBy("node").agg(
        F.min_by("other", sort_key("other")).alias("other")
    )
    has_lower_neighbour = sort_key("other") < sort_key("node")
    return min_neighbours.select(
        "node",
        F.when(has_lower_neighbour, F.col("other"))
        .otherwise(F.col("node"))
        .alias("component"),
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives, "node")
        .join(representatives.toDF("other", "other_component"), "other")
        .filter(F.col("component") != F.col("other_component"))
        .select(
            F.col("component").alias("node"), F.col("other_component").alias("other")
        )
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`node`, `other`) with its `component`'s representative id.

    Each level contracts nodes into their representatives until no edges remain. The first level
    picks the lowest id, so giving hubs the lowest ids resolves most graphs in one pass. Later
    levels pick at random, which shrinks even a long chain by a constant factor per level.
    """
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    edges = stage(
        edge_list.select(
            F.inline(F.array(F.struct("node", "other"), reverse_edge))
        ).distinct()
    )
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(stage(_find_representatives(edges, len(levels))))
        edges = stage(_contract_edges(edges, levels[-1]))

    components = levels.pop()
    for representatives in reversed(levels):
        joined = representatives.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
