"""Test query plan properties that only matter at cluster scale."""

import random
import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.cleaning import clean_export, clean_values
from parcelscope.operators.history import status_history
from parcelscope.operators.joins import build_key_range_predicate
from parcelscope.operators.relational import deduplicate
from parcelscope.plans import all_plans
from parcelscope.sources.tables import load_scans
from parcelscope.workspace import create_unique_path, get_shared_root
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    make_scan,
    make_scans_df,
)

PLANS = all_plans()


@pytest.mark.parametrize(
    "name, columns",
    [
        ("first_attempt_rate", {"delivery_status"}),
        ("failure_hotspots", {"region", "carrier", "delivery_status"}),
        (
            "lead_time_stats",
            {"carrier", "ship_date", "actual_delivery_date", "delivery_status"},
        ),
        ("reconcile_counts", {"delivery_id"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, columns):
    file_scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(PLANS[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(file_scans))) == columns


def test_status_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(PLANS["lead_times"](spark, small_dir))
    assert (
        re.search(r"PushedFilters: \[.*In\(delivery_status", plan)
        and "Exchange" not in plan
    )


def test_key_range_predicate_is_pushed_down(spark, small_dir):
    in_range = build_key_range_predicate(
        make_scans_df(spark, [make_scan(1, 9), make_scan(2, 5)]), "delivery_id"
    )
    plan = get_physical_plan(load_scans(spark, small_dir).filter(in_range))
    assert "GreaterThanOrEqual(delivery_id,5), LessThanOrEqual(delivery_id,9)" in plan


def test_cleaning_partially_deduplicates_before_its_only_shuffle(spark, small_dir):
    plan = get_physical_plan(clean_export(load_scans(spark, small_dir)))
    assert re.findall(r"Exchange|Partial", plan) == ["Exchange", "Partial"]


def test_deduplicate_bounds_partition_size_as_input_grows(spark, as_on_a_cluster):
    def get_max_partition_size(row_count):
        df = spark.range(row_count).selectExpr(
            "id", "id div 2 AS key", "repeat('x', 200) AS note"
        )
        deduplicated_df = deduplicate(df, ["key"], ["id"])
        sizes = [
            size
            for _, size in deduplicated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(sizes) == row_count // 2
        return max(sizes)

    assert get_max_partition_size(4_000_000) < 1.5 * get_max_partition_size(2_000_000)


def test_large_table_is_repartitioned_before_sorting(spark):
    df = spark.range(9_000).selectExpr(
        "id", "nullif(id % 3000, 0) AS key", "-id AS `a.b`"
    )
    deduplicated_df = deduplicate(df, ["key"], [F.desc("id")], task_bytes=50_000)
    assert re.findall(r"Sort|Exchange", get_physical_plan(deduplicated_df)) == [
        "Sort",
        "Exchange",
    ]
    assert collect_sorted_rows(deduplicated_df) == [
        (n, n % 3_000 or None, -n) for n in range(6_000, 9_000)
    ]


def test_large_table_hot_keys_are_partially_deduplicated_before_shuffle(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(60_000).selectExpr("id", key_expr)
    deduplicated_df = deduplicate(df.union(df), ["key"], ["id"], task_bytes=500_000)
    assert get_physical_plan(deduplicated_df).count("Partial") == 1
    assert collect_sorted_rows(deduplicated_df) == [
        (0, -1),
        (1, None),
        *[(n, n) for n in range(2, 60_000, 3)],
    ]


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, small_dir, capsys):
    clean_values(load_scans(spark, small_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_table_with_enough_splits_is_not_shuffled(spark, configure, small_dir):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert "Exchange" not in get_physical_plan(
        load_scans(spark, small_dir, all_cores=True)
    )


def test_status_history_splits_hot_keys_across_tasks(spark, as_on_a_cluster):
    rng = random.Random(6)
    statuses = {
        1: ["Delivered"],
        2: ["Failed", "Delivered"],
        3: ["Failed"] * 150 + [None],
    }
    rows = [
        make_scan(
            source_seq,
            delivery_id,
            delivery_status=rng.choice(statuses.get(delivery_id, statuses[2])),
            scanned_at=datetime(2024, 1, 1) + timedelta(hours=rng.randrange(5)),
        )
        for source_seq, delivery_id in enumerate(
            rng.choices([1, 2, 3] * 30 + list(range(4, 30)), k=3_000)
        )
    ]
    raw_df = make_scans_df(spark, rows)
    split_df = status_history(raw_df, hot_rows=100)
    unsplit_df = status_history(raw_df)
    assert "_slice" in get_physical_plan(
        split_df
    ) and "_slice" not in get_physical_plan(unsplit_df)
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)


def make_mock_cluster_session(settings):
    """Return a mock SparkSession with a YARN master and the given settings."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert create_unique_path(session, "job").startswith(
        "hdfs:///shared/parcelscope/job-"
    )
    assert create_unique_path(session, "job") != create_unique_path(session, "job")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_mock_cluster_session({}))
