"""Tests that named queries match their reference SQL, where defined, and run on empty tables."""

import inspect

import pytest

from centavo.cli import discover_queries
from tests.comparison import assert_matches_sql, collect_rows, run_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    )


@pytest.mark.usefixtures("no_broadcast", "always_cut")
@pytest.mark.parametrize(
    "name",
    [
        "amount_decile_shares",
        "amount_outliers",
        "dashboard_institution_table",
        "institution_monthly_rank",
        "redelivered_files",
        "relay_deliveries_to_feed",
        "reversal_matching",
        "running_institution_total",
        "stream_confirm_by_files",
        "stream_new_maximum_alerts",
        "transaction_version_history",
        "upsert_transactions",
    ],
)
def test_query_matches_reference_sql_with_large_table_plan(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["monthly_report", "institution_ranking", "hourly_distribution"]
)
def test_report_order_matches_reference_sql(spark, awkward_dir, name):
    _, expected = run_sql(SQL_BY_QUERY[name], awkward_dir)
    actual = collect_rows(QUERIES[name](spark, awkward_dir))
    assert [row[0] for row in actual] == [row[0] for row in expected]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"weekday_hour_heatmap": 168, "stream_progress": 1}
    assert len(collect_rows(QUERIES[name](spark, empty_dir))) == fixed_row_counts.get(
        name, 0
    )
