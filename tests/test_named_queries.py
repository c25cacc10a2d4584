"""Tests that compare named queries with their equivalent SQL and check empty-input handling."""

import pytest

from poolgauge.jobs.collect import InvalidSourcesError
from poolgauge.plans import get_equivalent_sql, get_named_queries
from tests.comparison import assert_query_matches_its_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]

# These queries have no single correct result, so dedicated tests measure their accuracy.
APPROXIMATE_QUERIES = [
    "approx_distinct_files",
    "approx_file_size_quantiles",
    "approx_fleet_utilization",
    "learned_usage_forecast",
    "low_space_risk_model",
    "pool_usage_clusters",
    "robust_trend",
    "trend_change_point",
]

# Queries whose control flow depends on intermediate results.
MULTI_STEP_QUERIES = [
    "backfill_history_from_csv",
    "create_history_tables",
    "database_pool_shares",
    "file_inventory",
    "merge_file_register",
    "merge_pool_feed",
    "multi_name_files",
    "refresh_daily_pool_report",
    "shared_pool_groups",
    "thin_history",
    "unreachable_aliases",
]


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_query_matches_sql_on_empty_input(spark, empty_estate, name):
    assert_query_matches_its_sql(spark, QUERIES[name], empty_estate)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_on_empty_input(spark, empty_estate, name):
    assert QUERIES[name](spark, empty_estate).collect() == []


def test_nightly_run_raises_on_empty_sources(spark, empty_estate):
    with pytest.raises(InvalidSourcesError):
        QUERIES["nightly_capacity_run"](spark, empty_estate)
