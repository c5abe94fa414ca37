"""Two-pass external shuffle for writing a table as shards in uniformly random order.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads
each bucket, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a uniform
permutation, which is split into equal-sized shards. Everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED, random_bits
from parcelscope.llm.staging import with_tie_safe_running_totals, stage_to_storage
from parcelscope.operators.joins import with_join_hint
from parcelscope.session import get_shuffle_partitions

# Per-record memory overhead, in bytes.
_RECORD_OVERHEAD = 64

# Minimum bucket count, so that small tables are still distributed across tasks.
_MIN_BUCKETS = 256

_BUCKETS_PER_TASK = 4

# Group size for the two-level prefix sum over bucket sizes.
_BUCKETS_PER_GROUP = 4096


def swap_target(seed: int, step: Column) -> Column:
    """Return the index in [0, `step`] to swap with at this step of the `bucket`'s shuffle."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:swap"), "bucket", step), step + 1).cast(
        "int"
    )


def with_fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `destinations`: the Fisher-Yates shuffled positions of each `bucket`'s `size` records.

    Step i swaps positions i and `swap_target`(i). SQL arrays are immutable, so each record is
    traced through the swaps instead. Record i stays at its step's target until a later step selects
    that position and moves it to that step's index, and so on. Sorting the swaps by target gives
    each move's successor, and pointer doubling resolves the final positions.
    """
    steps = F.sequence(F.lit(0), F.col("size").cast("int") - 1)

    def build_visits(is_swap: bool) -> Column:
        def build_visit(step: Column) -> Column:
            index = swap_target(seed, step) if is_swap else step
            return F.struct(
                index.alias("place"), step.alias("step"), F.lit(is_swap).alias("swap")
            )

        return F.transform(steps, build_visit)

    def with_successor(visit: Column, index: Column) -> Column:
        next_visit = F.get("visits", index + 1)
        successor = F.when(next_visit["place"] == visit["place"], next_visit["step"])
        fields = [visit[name].alias(name) for name in ("step", "place", "swap")]
        return F.struct(*fields, successor.alias("successor"))

    def resolve_destinations(pointers: Column) -> Column:
        swaps = F.sort_array(F.filter("moves", lambda move: move["swap"]))
        return F.transform(
            swaps,
            lambda move: F.coalesce(F.get(pointers, move["successor"]), move["place"]),
        )

    initial_pointers = F.transform(
        F.filter("moves", lambda move: ~move["swap"]),
        lambda move: F.coalesce(move["successor"], move["place"]),
    )
    destinations = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2("size"))),
        initial_pointers.cast("array<int>"),
        lambda pointers, _: F.transform(pointers, lambda index: F.get(pointers, index)),
        resolve_destinations,
    )
    return (
        buckets.withColumn(
            "visits", F.sort_array(F.concat(build_visits(False), build_visits(True)))
        )
        .withColumn("moves", F.transform("visits", with_successor))
        .select(*buckets.columns, destinations.alias("destinations"))
    )


def _redraw_duplicates(hashed: DataFrame) -> DataFrame:
    """Rehash records that share a `draw` value so that a hot key cannot overflow a bucket."""
    duplicates = stage_to_storage(
        hashed.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if duplicates.isEmpty():
        return hashed
    duplicates = with_join_hint(duplicates)
    ranked = with_tie_safe_running_totals(
        hashed.join(duplicates, "draw", "left_semi").withColumn(
            "content", F.xxhash64(F.col("record").cast("string"))
        ),
        ["draw", "content"],
        {"rank": F.lit(1).cast("long")},
    )
    rehashed = ranked.select(F.xxhash64("draw", "rank").alias("draw"), "record")
    return hashed.join(duplicates, "draw", "left_anti").unionByName(rehashed)


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each `bucket` with its `size` and `before`, the record count of preceding buckets."""

    def exclusive_sum(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = stage_to_storage(
        sizes.withColumn("group", F.floor(F.col("bucket") / _BUCKETS_PER_GROUP))
    )
    groups = sizes.groupBy("group").agg(F.sum("size").alias("size"))
    groups = groups.select(
        "group", exclusive_sum(Window.orderBy("group")).alias("start")
    )
    offset = F.col("start") + exclusive_sum(
        Window.partitionBy("group").orderBy("bucket")
    )
    return sizes.join(groups, "group").select("bucket", "size", offset.alias("before"))


def _compare_by_draw(left: Column, right: Column) -> Column:
    return (left["draw"] > right["draw"]).cast("int") - (
        left["draw"] < right["draw"]
    ).cast("int")


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Shuffle `df` and write it as `shards` partitions under the new directory `path`.

    Returns the written data: `shard`, `slot` (the position in the shard, contiguous from 0) and the
    original row, nested in the `record` struct to avoid column name collisions. Shard sizes differ
    by at most one row. The order depends on the rows, `key`, `seed` and `bucket_bytes`, but not on
    the input partitioning.

    Every row is written exactly once, regardless of content or size. Rows with null or duplicate
    keys are shuffled like any others. Empty input produces empty output. `df` is evaluated more
    than once, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    key_hash = random_bits(key, seed, "scatter")
    hashed = df.select(key_hash.alias("draw"), F.struct("*").alias("record"))
    record_bytes = F.octet_length(F.col("record").cast("string")) + _RECORD_OVERHEAD
    n_rows, n_bytes = hashed.agg(
        F.count("*"), F.coalesce(F.sum(record_bytes), F.lit(0))
    ).first()
    required_buckets = n_bytes // bucket_bytes + 1
    n_tasks = max(get_shuffle_partitions(spark), required_buckets // _BUCKETS_PER_TASK)
    bucket = F.pmod("draw", F.lit(max(required_buckets, _MIN_BUCKETS)))
    bucketed = _redraw_duplicates(hashed).withColumn("bucket", bucket)

    bucket_records = (
        bucketed.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("draw", "record")), _compare_by_draw
            ).alias("held")
        )
    )
    permutations = with_fisher_yates(
        _bucket_offsets(bucketed).repartition(n_tasks, "bucket"), seed
    )
    shuffled = (
        bucket_records.join(permutations.hint("shuffle_hash"), "bucket")
        .select("before", F.inline(F.arrays_zip("held", "destinations")))
        .select((F.col("before") + F.col("destinations")).alias("place"), "held.record")
        .withColumn("shard", F.expr(f"place * {shards} div {max(n_rows, 1)}"))
        .withColumn(
            "slot", F.expr(f"place - (shard * {n_rows} + {shards - 1}) div {shards}")
        )
        .select("slot", "record", F.col("shard").cast("int"))
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        spark.read.schema(shuffled.schema)
        .parquet(path)
        .select("shard", "slot", "record")
    )


def read_shard(spark: SparkSession, path: str, shard: int) -> DataFrame:
    """Read one shard written by `write_shards`, preserving its shuffled order."""
    return (
        spark.read.parquet(f"{path}/shard={shard}").orderBy("slot").select("record.*")
    )
