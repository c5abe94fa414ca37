"""Fuzzy string matching by edit distance, using equi-joins on blocking keys.

Blocking has no false negatives, and strings are never truncated. An edit inserts, deletes or
substitutes one code point. Input tables must be unique on `label`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.relational import union_tables
from parcelscope.session import get_shuffle_partitions
from parcelscope.workspace import materialize, stage

_SEGMENTS = [[segment, 0, 0] for segment in range(3)]

# Possible positions of a label's unedited segment in a string within two edits of it, as (segment
# index, length delta, shift). The middle segment is needed only if each outer one has one edit.
_SEGMENTS_AFTER_EDITS = [
    *[[0, length_delta, 0] for length_delta in range(-2, 3)],
    *[[1, before + after, before] for before in (-1, 0, 1) for after in (-1, 0, 1)],
    *[[2, length_delta, length_delta] for length_delta in range(-2, 3)],
]

# A bucket gets an all-pairs comparison only if one side has at most this many members.
_CANDIDATE_THRESHOLD = 50

# A core up to this length yields roughly `_CANDIDATE_THRESHOLD` deletion keys at most; longer
# cores are segmented again.
_SHORT_CORE_LENGTH = 8


def _repartition_labels(df: DataFrame) -> DataFrame:
    """Repartition by label across all tasks, since labels are small but explode into many keys."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "label")


def _bucket_by_segment(members: DataFrame) -> DataFrame:
    """Emit a row per member and `core` segment, with a finer `bucket` and the `rest` of the core."""
    segment, length_delta, shift = (F.col("placement")[i] for i in range(3))
    base_length = F.length("core") - length_delta
    start, end = (
        F.floor(base_length * bound / 3).cast("int") for bound in (segment, segment + 1)
    )
    span = (start + shift + 1, end - start)
    placements = F.when(F.col("is_known"), F.lit(_SEGMENTS)).otherwise(
        F.lit(_SEGMENTS_AFTER_EDITS)
    )
    return members.withColumn("placement", F.explode(placements)).select(
        "label",
        "is_known",
        F.xxhash64("bucket", base_length, segment, F.substring("core", *span)).alias(
            "bucket"
        ),
        F.overlay("core", F.lit(""), *span).alias("rest"),
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length in code points from its min and max strings."""
    min_chars = F.split(F.min(text), "")
    max_chars = F.split(F.max(text), "")
    char_matches = F.zip_with(
        min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _refine_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with both query and known labels, and add the `core` used to key their members.

    The core is the text left after stripping the bucket's common prefix and suffix. If one side has
    few members, the core is empty so the bucket is not split. Oversized buckets with long cores are
    flagged with `needs_cut`.
    """
    rest, prefix_len = F.col("rest"), F.col("lead")
    bucket_stats = members.groupBy("bucket").agg(
        F.least(F.count_if("is_known"), F.count_if(~F.col("is_known"))).alias(
            "partners"
        ),
        F.min(F.length(rest)).alias("shortest"),
        _common_prefix_length(rest).alias("lead"),
        _common_prefix_length(F.reverse(rest)).alias("trail"),
    )
    affix_len = F.least(prefix_len + F.col("trail"), "shortest")
    is_oversized = F.col("partners") > _CANDIDATE_THRESHOLD
    core = F.when(
        is_oversized, F.substring(rest, prefix_len + 1, F.length(rest) - affix_len)
    ).otherwise("")
    needs_split = is_oversized & (F.col("shortest") - affix_len > _SHORT_CORE_LENGTH)
    return members.join(bucket_stats.filter(F.col("partners") > 0), "bucket").select(
        "label",
        "is_known",
        "bucket",
        core.alias("core"),
        needs_split.alias("needs_cut"),
    )


def _split_large_buckets(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Iteratively bucket both sides by segment until no oversized bucket has long cores."""
    all_labels = queries.select("label", F.lit(False)).union(
        known.select("label", F.lit(True))
    )
    pending = all_labels.toDF("label", "is_known").selectExpr(
        "*", "0 AS bucket", "label AS core"
    )
    levels = []
    while not levels or not pending.isEmpty():
        levels.append(
            stage(
                _refine_buckets(
                    _bucket_by_segment(_repartition_labels(pending))
                ).distinct()
            )
        )
        pending = levels[-1].filter("needs_cut")
    return _repartition_labels(union_tables(*levels).filter("NOT needs_cut"))


def _generate_deletion_keys(members: DataFrame, max_edits: int) -> DataFrame:
    """Generate a `key` for every variant of each core with up to `max_edits` code points deleted.

    Two strings within `max_edits` edits always share a key. Deleting past the end is a no-op.
    """
    variants = members.withColumn("place", F.lit(1))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "place", F.explode(F.sequence("place", F.length("core") + 1))
        ).withColumn("core", F.overlay("core", F.lit(""), "place", 1))
    return variants.select(
        "label", F.xxhash64("bucket", "core").alias("key")
    ).distinct()


def _find_candidate_pairs(
    queries: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    index = _generate_deletion_keys(known, max_edits).withColumnRenamed(
        "label", "known_label"
    )
    # Prevent a broadcast join: Spark's size estimate ignores the many keys generated per label.
    return _generate_deletion_keys(queries, max_edits).join(index.hint("merge"), "key")


def _find_matches(queries: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    distance = F.levenshtein("label", "known_label", max_edits).alias("edit_distance")
    pairs = _find_candidate_pairs(queries, known, max_edits).select(
        "label", "known_label", distance
    )
    return pairs.filter("edit_distance >= 0").distinct()


def find_nearest_matches(labels: DataFrame, known: DataFrame) -> DataFrame:
    """Match each `label` to every `known_label` at its minimum `edit_distance`, up to 2.

    Two edits cannot affect all three segments of a string, so matching strings share at least one
    segment bucket (Li et al., VLDB 2011). Buckets skewed by a common suffix or a templated note are
    segmented again and finally split by deletion keys, which avoids an all-pairs comparison. Each
    distance is searched only for labels that have no closer match.
    """
    members = _split_large_buckets(labels.join(known, "label", "left_anti"), known)
    queries = members.filter("NOT is_known")
    targets = members.filter("is_known")

    exact_matches = labels.join(known, "label", "left_semi").select(
        "label", "label", F.lit(0)
    )
    one_edit_matches = materialize(_find_matches(queries, targets, 1))
    two_edit_matches = _find_matches(
        queries.join(one_edit_matches, "label", "left_anti"), targets, 2
    )
    return one_edit_matches.union(two_edit_matches).union(exact_matches)


def _filter_candidate_labels(labels: DataFrame) -> DataFrame:
    """Keep labels that share a first or last half with another, as any single-edit match must.

    This avoids generating a key per code point for one-off pasted notes, which are most of the text.
    """
    half_length = F.floor(F.col("shorter") / 2).cast("int")
    affixes = [F.left("label", half_length), F.right("label", half_length)]
    keys = F.array(
        *[F.xxhash64("shorter", F.lit(i), affix) for i, affix in enumerate(affixes)]
    )
    length = F.length("label")
    affix_keys = labels.withColumn(
        "shorter", F.explode(F.array(length, length - 1))
    ).select("node", F.explode(keys).alias("key"))
    key_counts = affix_keys.groupBy("key").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unshared = key_counts.filter(F.col("holders") == 1).groupBy("node").count()
    return labels.join(
        unshared.filter(F.col("count") == 2 * len(affixes)), "node", "left_anti"
    )


def find_single_edit_edges(labels: DataFrame) -> DataFrame:
    """Return enough edges (`node`, `other`) to connect all labels that are one edit apart.

    A key is the prefix and suffix around a gap of zero or one code points. Labels that share a key
    are all one edit apart, so each is linked only to the minimum node with that key. A key has at
    most one label per code point.
    """
    prefix = F.left("label", "cut")
    suffix = F.substr("label", F.col("cut") + F.col("gap") + 1)
    node_keys = (
        _repartition_labels(_filter_candidate_labels(labels))
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length("label") - F.col("gap")))
        )
        .select(
            "node",
            F.xxhash64(prefix).alias("before"),
            F.xxhash64(suffix).alias("after"),
        )
    )
    min_node = F.min("node").over(Window.partitionBy("before", "after"))
    return node_keys.select("node", min_node.alias("other")).filter(
        F.col("node") != F.col("other")
    )
