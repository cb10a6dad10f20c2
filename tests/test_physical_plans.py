"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from centavo.cli import discover_queries
from centavo.plans.common import csv_folder

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("institution_ranking")
    assert (
        "ReadSchema: struct<valor:decimal(18,2),data:date,instituicao:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(valor), IsNotNull(data)" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_records", 0),
        ("normalize_amounts", 0),
        ("csv_scan", 0),
        ("master_aggregate", 1),
    ],
)
def test_no_unnecessary_shuffles(plan_of, name, shuffles):
    assert count_operators(plan_of(name), "Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["kpi_summary", "kpi_history", "report_cube", "report_tie_out"]
)
def test_multi_metric_queries_use_single_scan_without_joins(plan_of, name):
    plan = plan_of(name)
    assert count_operators(plan, "Scan") == 1 and "Join" not in plan


def test_filter_on_parsed_field_does_not_reparse_line(plan_of):
    plan = plan_of("reconcile_files_with_feed")
    assert plan.count("regexp_extract_all(") == plan.count("split(") == 1


@pytest.mark.usefixtures("no_broadcast")
def test_duplicate_ids_scans_history_once(spark, plan_of):
    spark.sparkContext.setJobGroup("planning", "no job may run while the plan is made")
    plan = plan_of("duplicate_ids")
    assert count_operators(plan, "Scan") == 1 and "Join" not in plan
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []


def test_frequent_amounts_merges_sketches_in_two_stages(plan_of):
    plan = plan_of("frequent_amounts")
    assert count_operators(plan, "Exchange") == 2
    assert (
        "partial_approx_top_k_accumulate" in plan
        and "partial_approx_top_k_combine" in plan
    )


def test_csv_conversion_stages_deliveries_without_global_sort(plan_of, monkeypatch):
    def csv_folder_with_explain(df, key):
        df.explain("formatted")
        return csv_folder(df, key)

    monkeypatch.setattr("centavo.plans.records.csv_folder", csv_folder_with_explain)
    plans = plan_of("csv_to_line_feed")
    assert "hashpartitioning(file_id" in plans and "rangepartitioning" not in plans
    assert "regexp_extract_all(" not in plans.rpartition("== Physical Plan ==")[2]


def test_largest_transactions_applies_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("largest_transactions")
