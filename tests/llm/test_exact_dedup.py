"""Test exact deduplication with `DigestIndex` against an in-memory reference implementation."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq

from parcelscope.llm import plans
from parcelscope.llm.exact_dedup import DigestIndex
from parcelscope.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_plan_matches_sql,
    documents,
    rank_of,
    words_of,
)
from tests.support import (
    list_data_files,
    group_by_key,
    get_physical_plan,
    collect_sorted_rows,
)

TIE_BREAK_ROWS = [
    (12, "a b c"),
    (11, "abc"),
    (13, "a\tb\nc"),
    (14, "a bc"),
    (15, "ABC"),
]


def brute_force_dedup(rows):
    for text, group in group_by_key(
        rows, lambda row: "".join(words_of(row[1]))
    ).items():
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), rank_of(row[0]))
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for row in group:
            yield row[0], canonical_row[0], len(group), row == canonical_row, digest


def test_plan_matches_reference_sql(spark, small_dir):
    assert_plan_matches_sql(spark, plans.exact_dedup, small_dir)


def test_handles_edge_case_rows_and_ties(spark, as_on_a_cluster):
    actual = collect_sorted_rows(
        DigestIndex(spark).add(documents(spark, EDGE_CASE_ROWS + TIE_BREAK_ROWS))
    )
    assert Counter(actual) == Counter(
        brute_force_dedup(EDGE_CASE_ROWS + TIE_BREAK_ROWS)
    )
    assert [row[1] for row in actual if row[0] in range(11, 16)] == [12, 12, 12, 14, 15]


def test_keep_new_removes_duplicates_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = DigestIndex(spark).keep_new(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (-5,),
        (3,),
        (4,),
        (4,),
        (2**40,),
        (None,),
    ]


def test_keep_new_shuffles_text_only_above_broadcast_threshold(
    spark, as_on_a_cluster, monkeypatch
):
    broadcast_df = DigestIndex(spark).keep_new(documents(spark, TIE_BREAK_ROWS))
    assert "hashpartitioning" not in get_physical_plan(broadcast_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    shuffled_df = DigestIndex(spark).keep_new(documents(spark, TIE_BREAK_ROWS))
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    for result_df in (broadcast_df, shuffled_df):
        assert collect_sorted_rows(result_df.select("doc_id")) == [(12,), (14,), (15,)]


def test_deduplicates_later_batches_without_shuffling_reopened_index(spark, tmp_path):
    index_dir = tmp_path / "an index's folder"
    DigestIndex(spark, str(index_dir), buckets=4).add(
        documents(spark, [(5, "old"), (6, "older")])
    )
    index = DigestIndex(spark.newSession(), str(index_dir), buckets=9)
    batch_df = documents(
        index.entries().sparkSession, [(1, "o l d"), (2, "new"), (3, "n ew")]
    )
    for _ in range(2):
        actual = collect_sorted_rows(index.add(batch_df).drop("text_sha256"))
        assert actual == [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
    assert (index.buckets, index.entries().count()) == (4, 3)

    plan = get_physical_plan(
        index.unseen(batch_df.selectExpr("unhex(sha2(text, 256)) AS digest"))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    for file in list_data_files(index_dir):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


def test_handles_empty_input(spark):
    assert DigestIndex(spark).add(documents(spark, [])).count() == 0
