"""Test each plan against its reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from parcelscope.plans import all_plans
from parcelscope.plans.statements import sql_statement
from tests.support import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    write_tables,
)

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if sql_statement(plan)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def assert_plan_matches_sql(spark, name, data_dir):
    result = PLANS[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(result))
    actual = result.toArrow()
    expected = query_duckdb(data_dir, sql_statement(PLANS[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_on_sample_tables(spark, small_dir, name):
    assert assert_plan_matches_sql(spark, name, small_dir) > 0


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_on_edge_case_tables(spark, as_on_a_cluster, awkward_dir, name):
    assert assert_plan_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", PLANS)
def test_on_empty_tables(spark, empty_dir, name):
    if name in PLANS_WITH_SQL:
        assert_plan_matches_sql(spark, name, empty_dir)
    else:
        expected_row_counts = {"run_named_sql": 1, "export_to_report": 17}
        assert PLANS[name](spark, empty_dir).count() == expected_row_counts.get(name, 0)
