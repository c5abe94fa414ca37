"""Test relational operators, including code paths used only for large or skewed tables."""

import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import joins, ranking, relational
from tests.support import make_df_from_columns, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    keys = [(7, None, row_id)[row_id % 3] for row_id in range(3_000)]
    return make_df_from_columns(spark, id=range(3_000), key=keys)


@pytest.fixture(scope="module")
def details(spark):
    return make_df_from_columns(
        spark, key=[7, None, 2, 5, -1], value=["hot", "none", "two", "five", "spare"]
    )


def expected_join(skewed, details):
    value_by_key = dict(collect_sorted_rows(details))
    return [
        (row_id, key, value_by_key.get(key))
        for row_id, key in collect_sorted_rows(skewed)
    ]


def test_detects_hot_keys(skewed):
    hot_df = skewed.filter(joins.build_hot_key_predicate(skewed, ["key"], hot_rows=500))
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(7,), (None,)]
    assert joins.build_hot_key_predicate(skewed, ["id"], hot_rows=500) is None


def test_salted_join_preserves_rows_and_reduces_skew(as_on_a_cluster, skewed, details):
    int_key_df = details.withColumn("key", F.col("key").cast("int"))
    joined = joins.join_salted(skewed, int_key_df, ["key"], "left", hot_rows=500)
    assert collect_sorted_rows(joined) == expected_join(skewed, details)
    hot_rows_per_partition = joined.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("value") == "hot")
    )
    assert (
        max(row_count for _, row_count in collect_sorted_rows(hot_rows_per_partition))
        < 500
    )


@pytest.mark.parametrize(
    "limit, broadcast", [(joins.BROADCAST_BYTES, True), (10, False)]
)
def test_summary_is_broadcast_only_within_size_limit(
    as_on_a_cluster, skewed, details, limit, broadcast
):
    joined = joins.join_summary(skewed, details, ["key"], "left", broadcast_bytes=limit)
    assert collect_sorted_rows(joined) == expected_join(skewed, details)
    assert ("Broadcast" in get_physical_plan(joined)) == broadcast


def test_tiled_cross_join_returns_each_combination_once(spark, as_on_a_cluster):
    joined = joins.cross_join_tiled(
        make_df_from_columns(spark, a=range(30)),
        make_df_from_columns(spark, b=["x", None]),
    )
    assert collect_sorted_rows(joined) == list(product(range(30), ["x", None]))


def test_ranks_and_running_totals_span_range_partitions(spark, as_on_a_cluster):
    rng = random.Random(2)
    rows = [(row_id, rng.randrange(20)) for row_id in range(500)]
    df = make_df_from_columns(
        spark, id=range(500), cost=[cost for _, cost in rows]
    ).repartition(4)
    order = ranking.build_ranking_order("cost", ["id"])
    assert (
        ranking.partition_by_range(df, order)
        .select(ranking.RANGE_ID_COLUMN)
        .distinct()
        .count()
        > 1
    )

    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(cost for _, cost in rows)
    expected = [
        (rank, *row, total)
        for rank, (row, total) in enumerate(zip(rows, running_totals), 1)
    ]
    assert (
        collect_sorted_rows(ranking.with_rank(df, order, {"so_far": F.col("cost")}))
        == expected
    )


def test_top_k_breaks_ties_by_name_with_nulls_last(spark):
    df = make_df_from_columns(
        spark, part=[1, 1, 1, None], name=["b", None, "a", "c"], score=[5, 5, 1, 3]
    )
    assert collect_sorted_rows(ranking.top_k(df, "score", ["name"], 2)) == [
        (1, 1, "b", 5),
        (2, 1, None, 5),
    ]
    assert collect_sorted_rows(ranking.get_top_row(df, "score", ["name"])) == [
        (1, "b", 5)
    ]
    expected_by_group = [
        (1, 1, "b", 5),
        (1, None, "c", 3),
        (2, 1, None, 5),
        (3, 1, "a", 1),
    ]
    assert (
        collect_sorted_rows(ranking.top_k(df, "score", ["name"], by=["part"]))
        == expected_by_group
    )
    assert (
        collect_sorted_rows(ranking.top_k(df, "score", ["name"], 2, by=["part"]))
        == expected_by_group[:3]
    )


def test_lookup_returns_first_match_or_default(spark):
    df = make_df_from_columns(spark, key=[1, 1, 2, 3, None])
    lookup_df = make_df_from_columns(
        spark, entry=[9, 4, 5, 6, 7], key=[1, 1, 2, 2, None], days=[8, 7, None, 6, 5]
    )
    assert collect_sorted_rows(
        relational.lookup(df, lookup_df, ["key"], "entry", {"days": 3})
    ) == [
        (1, 7, True),
        (1, 7, True),
        (2, None, True),
        (3, 3, False),
        (None, 3, False),
    ]


def test_deduplicate_keeps_first_row_and_is_idempotent(skewed):
    deduplicated_df = relational.deduplicate(skewed, ["key"], ["id"])
    assert collect_sorted_rows(deduplicated_df) == [
        (0, 7),
        (1, None),
        *[(n, n) for n in range(2, 3_000, 3)],
    ]
    assert collect_sorted_rows(
        relational.deduplicate(deduplicated_df, ["key"], ["id"])
    ) == collect_sorted_rows(deduplicated_df)


def test_conform_columns(details):
    assert relational.conform_columns(details, {"value": "V", "key": "K"}).columns == [
        "V",
        "K",
    ]
    with pytest.raises(ValueError, match="missing columns: a, b"):
        relational.conform_columns(details, {"a": "a", "key": "key", "b": "b"})


def test_slicers(details):
    assert relational.apply_slicers(details, key=None, value=[]).count() == 5
    assert collect_sorted_rows(
        relational.apply_slicers(details, key=[2, 5, None], value="two")
    ) == [(2, "two")]


def test_union_aligns_columns_by_name(spark):
    left_df = make_df_from_columns(spark, a=[1], b=[2])
    right_df = make_df_from_columns(spark, c=[3], a=[1])
    assert collect_sorted_rows(relational.union_tables(left_df, right_df, left_df)) == [
        (1, 2, None)
    ] * 2 + [(1, None, 3)]


def test_conditional_totals_are_zero_when_no_rows_match(spark):
    df = make_df_from_columns(
        spark, part=["a", "a", "b", "b"], miles=[400, 10, None, 20]
    )
    totals = relational.conditional_totals(
        df, "miles", [F.col("miles") > 100], ["part"]
    )
    assert collect_sorted_rows(totals) == [("a", 1, 400), ("b", 0, 0)]
    assert collect_sorted_rows(relational.conditional_totals(df, "miles", [])) == [
        (4, 430)
    ]
