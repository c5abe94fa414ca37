"""Tests that shards are balanced, contain each row once and follow Fisher-Yates shuffle order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import plans, sharding
from parcelscope.llm.sharding import (
    read_shard,
    swap_target,
    with_fisher_yates,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_native_plan, documents
from tests.support import (
    make_df_from_columns,
    group_by_key,
    collect_records,
    collect_sorted_rows,
)


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = [
        sorted(slot for _, slot in group)
        for group in group_by_key(assignments, lambda row: row[0]).values()
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert {len(slots) for slots in slots_by_shard} <= {
        len(assignments) // num_shards,
        -(-len(assignments) // num_shards),
    }
    assert {shard for shard, _ in assignments} <= set(range(num_shards))


def test_shuffle_matches_in_place_fisher_yates(spark):
    sizes = [1, 2, 3, 4, 5, 17, 64, 20_000]
    buckets = with_fisher_yates(
        make_df_from_columns(spark, bucket=range(len(sizes)), size=sizes), seed=7
    )
    steps = F.sequence(F.lit(0), F.col("size").cast("int") - 1)
    targets = F.transform(steps, lambda step: swap_target(7, step))
    assert_native_plan(buckets)
    for bucket in collect_records(buckets.withColumn("targets", targets)):
        records = list(range(bucket["size"]))
        for step, target in enumerate(bucket["targets"]):
            records[step], records[target] = records[target], records[step]
        assert np.argsort(records).tolist() == bucket["destinations"]


def test_permutations_are_uniformly_distributed(spark):
    buckets = spark.range(12_000).select(
        F.col("id").alias("bucket"), F.lit(4).alias("size")
    )
    counts = (
        with_fisher_yates(buckets, seed=1).groupBy("destinations").count().collect()
    )
    assert len(counts) == 24 and all(400 < count < 600 for _, count in counts)


def test_row_order_is_randomized_and_depends_only_on_seed(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_GROUP", 50)

    def write_and_collect_ids(name, df, seed):
        shards_df = write_shards(df, str(tmp_path / name), 3, seed=seed)
        return [
            row[2]
            for row in collect_sorted_rows(
                shards_df.select("shard", "slot", "record.doc_id")
            )
        ]

    df = spark.range(3_001).toDF("doc_id")
    shuffled_ids = write_and_collect_ids("a", df, 1)
    assert sorted(shuffled_ids) == list(range(3_001))
    assert abs(np.corrcoef(shuffled_ids, range(3_001))[0, 1]) < 0.06
    assert (
        shuffled_ids
        == write_and_collect_ids("b", df.repartition(5), 1)
        != write_and_collect_ids("c", df, 2)
    )
    assert [
        row[0] for row in read_shard(spark, str(tmp_path / "a"), 0).collect()
    ] == shuffled_ids[:1_001]


def test_handles_edge_case_rows_and_heavy_duplication(spark, as_on_a_cluster, tmp_path):
    rows = EDGE_CASE_ROWS + [(9, "the same row")] * 3_000
    docs = documents(spark, rows)
    shards_df = write_shards(docs, str(tmp_path / "shards"), 8)
    assert shards_df.select("record.*").dtypes == docs.dtypes
    actual = collect_sorted_rows(
        shards_df.select("shard", "slot", "record.doc_id", "record.text")
    )
    assert Counter(row[2:] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous([row[:2] for row in actual], 8)

    hashed_df = docs.select(
        F.xxhash64("doc_id").alias("draw"), F.struct("text").alias("record")
    )
    assert sharding._redraw_duplicates(hashed_df).select(
        "draw"
    ).distinct().count() == len(rows)


@pytest.mark.parametrize("size", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, size):
    shards_df = write_shards(
        documents(spark, EDGE_CASE_ROWS[:size]), str(tmp_path / "shards"), 8
    )
    assert shards_df.count() == size
    assert_balanced_and_contiguous(
        collect_sorted_rows(shards_df.select("shard", "slot")), 8
    )


def test_plan_reports_sizes_checksums_and_shard_assignments(spark, small_dir):
    assignments_df = plans.sharding(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = docs.select("doc_id", F.octet_length("text") + 1, F.crc32("text"))
    assert collect_sorted_rows(
        assignments_df.select("doc_id", "size", "text_crc32")
    ) == collect_sorted_rows(expected)
    assert_balanced_and_contiguous(
        collect_sorted_rows(assignments_df.select("shard", "slot")), 8
    )
