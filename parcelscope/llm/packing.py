"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each pass sorts the pending pieces and the gaps (remaining capacity) of the open sequences together
by descending size. Assignment then reduces to bracket matching: gaps are opening brackets, pieces
are closing brackets, and each piece matches the smallest free gap it fits. A running sum gives each
bracket's depth, so matches are found by partitioning on depth. Pieces competing for the same gap
have different depths, and the first in sort order is assigned to it.

The longest unmatched pieces open new sequences, with as many pieces per sequence as fit. This
assigns at least all pieces with the same `capacity // size`, so there are at most
2 * sqrt(capacity) passes regardless of the number of pieces. Once only short pieces remain, all
sequences needed for their total size are opened at once, so about ten passes are usually enough.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.staging import stage_to_storage, compute_total
from parcelscope.operators.ranking import with_running_totals

# A piece is short if at least this many pieces of its length fit in one sequence.
_SHORT_PER_SEQUENCE = 6


def _sweep(waiting: DataFrame, gaps: DataFrame, longest: int, count: int) -> DataFrame:
    """Match the `count` pending pieces in `waiting` to gaps.

    Returns each piece with its gap's `sequence_id`, or its `queue` position if unmatched. A gap
    that fits the longest piece several times accepts that many pieces in one pass.
    """
    events = gaps.withColumns(
        {"is_piece": F.lit(False), "seats": F.expr(f"greatest(size div {longest}, 1)")}
    ).unionByName(
        waiting.withColumns({"is_piece": F.lit(True), "seats": F.lit(-1)}),
        allowMissingColumns=True,
    )
    sort_keys = [F.desc("size"), "is_piece"]
    events_with_depth = with_running_totals(
        events, [*sort_keys, "sequence_id", "piece_id"], {"depth": F.col("seats")}
    )

    # Avoid exploding slots in the largest gaps at levels that no piece can match.
    is_large_gap = ~F.col("is_piece") & (F.col("size") >= longest)
    min_reachable = (
        events_with_depth.filter(is_large_gap).agg(F.sum("seats") - count).scalar()
    )
    depth = F.col("depth")
    min_level = F.least(depth, F.greatest(depth - F.col("seats") + 1, min_reachable))
    levels = F.when(F.col("is_piece"), F.array(depth + 1)).otherwise(
        F.sequence(min_level, depth)
    )
    matched_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy(*sort_keys)
    )
    return (
        events_with_depth.withColumn("levels", levels)
        .withColumn("level", F.explode_outer("levels"))
        .withColumn("sequence_id", matched_sequence_id)
        .filter("is_piece")
        .select("piece_id", "size", "sequence_id", (-F.col("level")).alias("queue"))
    )


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` to each piece (`piece_id`, `size`).

    A piece larger than half the capacity opens sequence `2 * piece_id`; later sequence ids are odd.
    """
    is_large = F.col("size") * 2 > capacity
    assigned_dfs = [
        pieces.filter(is_large).withColumn("sequence_id", 2 * F.col("piece_id"))
    ]
    pending, id_offset = pieces.filter(~is_large), 0
    while True:
        aggregations = [agg_fn("size") for agg_fn in (F.count, F.sum, F.max, F.min)]
        count, total_size, longest, shortest = pending.agg(*aggregations).first()
        if not count:
            return reduce(DataFrame.unionByName, assigned_dfs)
        gaps = (
            reduce(DataFrame.unionByName, assigned_dfs)
            .filter(F.col("size") < capacity)
            .groupBy("sequence_id")
            .agg((capacity - F.sum("size")).alias("size"))
            .filter(F.col("size") >= shortest)
        )
        pieces_per_sequence = capacity // longest
        sequence_index = F.expr(f"queue div {pieces_per_sequence}")
        opens_sequence = F.col("size") * (pieces_per_sequence + 1) > capacity
        if pieces_per_sequence >= _SHORT_PER_SEQUENCE:
            opens_sequence |= sequence_index * capacity < total_size - compute_total(
                gaps, "size"
            )
        new_sequence_id = F.when(opens_sequence, 2 * (id_offset + sequence_index) + 1)
        assignments = stage_to_storage(
            _sweep(pending, gaps, longest, count).select(
                "piece_id",
                "size",
                F.coalesce("sequence_id", new_sequence_id).alias("sequence_id"),
            )
        )
        assigned_dfs.append(assignments.filter(F.col("sequence_id").isNotNull()))
        pending = assignments.filter(F.col("sequence_id").isNull()).drop("sequence_id")
        id_offset += count


def pack_best_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack rows into sequences by `length`, adding `sequence_id` and `offset` columns.

    No sequence exceeds `capacity`, and pieces are contiguous from offset 0, longest first. Sequence
    ids are arbitrary. Ties in length are broken by read order, and duplicate rows are each packed
    once. Rows whose length is null or outside 1 to `capacity` are not packed and get nulls.
    Existing `sequence_id` and `offset` columns are replaced, and all others are passed through.
    Empty input produces empty output.
    """
    indexed = stage_to_storage(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("piece_id"),
            F.col("length").cast("long").alias("size"),
            F.struct("*").alias("row"),
        )
    )
    valid = indexed.select("piece_id", "size").filter(
        F.col("size").between(1, capacity)
    )
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece_id")
    offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    assignments = _place(valid, capacity).select(
        "piece_id", "sequence_id", offset.alias("offset")
    )
    return indexed.join(assignments, "piece_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows: `sequence_id`, `ids` and piece `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
