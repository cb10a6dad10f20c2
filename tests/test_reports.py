"""Tests for the four reports and their display labels against hand-calculated values.

The malformed input lines are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from centavo import schemas
from centavo.functions.labels import format_currency, round_to_cents
from centavo.operators import dashboard, parsing
from centavo.operators.master import merge_masters, compute_subtotals
from centavo.operators.reports import build_all_reports
from centavo.plans.common import cast_decimals_to_double, read_history_transactions
from tests.builders import (
    CLEAN_RECORDS,
    Transaction,
    create_dataframe,
    texts,
    transactions,
)
from tests.comparison import assert_same_rows, collect_rows


def collect_reports(valid_df) -> list[list[tuple]]:
    return [
        collect_rows(cast_decimals_to_double(report))
        for report in build_all_reports(compute_subtotals(valid_df))
    ]


def collect_feed_reports(spark, *lines: str) -> list[list[tuple]]:
    return collect_reports(
        parsing.get_valid_feed_transactions(texts(spark, "value", lines))
    )


@pytest.fixture
def clean(spark):
    return parsing.get_valid_csv_transactions(
        parsing.split_csv_lines(texts(spark, "linha", CLEAN_RECORDS))
    )


def test_builds_reports_from_clean_records(clean):
    kpis, monthly, institutions, hourly = collect_reports(clean)
    assert kpis == [(4000, 6, 4000 / 6, 2000, 0.25, 17, "PIX")]
    assert monthly == [
        ("2024-12", 399.75, 1, 399.75),
        ("2025-01", 1600, 3, 1600 / 3),
        ("2025-02", 2000.25, 2, 1000.125),
    ]
    assert institutions == [
        ("Banco Beta", 2300),
        ("Banco Alfa", 1300),
        ("Banco Gama", 400),
    ]
    assert hourly == [(0, 1, 399.75), (9, 2, 1300), (17, 3, 2300.25)]


def test_line_validity_depends_only_on_amount_and_date(spark):
    valid_lines = [
        "1;10.00;01/03/2025;08:00;A;PIX",
        "1;10.00;01/03/2025;08:00;A;PIX",
        ";5.00;01/03/2025;25:00;B;TED",
        "4;-3.00;02/03/2025;xx:00;B;TED",
        "5;7.00;02/03/2025",
        "6;1.00;02/03/2025;9;;DOC;extra",
    ]
    invalid_lines = [
        "7;abc;02/03/2025;10:00;A;PIX",
        "8;2.00;31/02/2025;10:00;A;PIX",
        "garbage",
    ]
    assert collect_feed_reports(spark, *valid_lines, *invalid_lines) == [
        [(30, 6, 5, 10, -3, 8, "PIX")],
        [("2025-03", 30, 6, 5)],
        [("A", 20), ("B", 2), ("", 1)],
        [(8, 2, 20), (9, 1, 1), (25, 1, 5)],
    ]


def test_ties_break_by_ascending_hour_type_and_name(spark):
    lines = "1;50.00;01/04/2025;10:00;B;TED", "2;50.00;01/04/2025;9:00;A;DOC"
    kpis, _, institutions, _ = collect_feed_reports(spark, *lines)
    assert kpis == [(100, 2, 50, 50, 50, 9, "DOC")]
    assert institutions == [("A", 50), ("B", 50)]


def test_kpis_handle_missing_hour_and_type(spark):
    kpis, _, institutions, hourly = collect_feed_reports(spark, "1;7.00;02/03/2025")
    assert (kpis, institutions, hourly) == ([(7, 1, 7, 7, 7, None, None)], [], [])


def test_reports_are_empty_without_valid_records(spark):
    assert collect_feed_reports(spark, "garbage") == [[], [], [], []]


def test_null_id_row_is_summed_but_not_counted(spark):
    kpis, monthly, _, _ = collect_reports(transactions(spark, [Transaction(id=None)]))
    assert kpis == [(10, 0, 0, 10, 10, 9, "PIX")]
    assert monthly == [("2025-03", 10, 0, None)]


def test_merged_partial_aggregates_match_full_aggregate(spark, awkward_dir):
    history_df = read_history_transactions(spark, awkward_dir)
    is_positive = F.col("valor") > 0
    partials = compute_subtotals(
        history_df.filter(is_positive).repartition(5)
    ), compute_subtotals(history_df.filter(~is_positive))
    assert_same_rows(
        collect_rows(merge_masters(*partials)),
        collect_rows(compute_subtotals(history_df)),
    )


def test_kpi_cards_format_values(clean):
    cards_df = dashboard.build_kpi_cards(
        build_all_reports(compute_subtotals(clean)).kpis
    )
    expected = (
        "R$ 4,000.00",
        "6",
        "R$ 666.67",
        "R$ 2,000.00",
        "R$ 0.25",
        "17:00h",
        "PIX",
    )
    assert collect_rows(cards_df) == [expected]


def test_kpi_cards_use_defaults_for_missing_or_null_columns(spark):
    cards_df = dashboard.build_kpi_cards(texts(spark, "hora_pico", [None]))
    assert collect_rows(cards_df) == [
        ("R$ 0.00", "0", "R$ 0.00", "R$ 0.00", "R$ 0.00", "0:00h", "N/A")
    ]


def test_average_labels_match_python_formatting(spark):
    averages = [
        1234567.5,
        -1234.5,
        1000.125,
        0.375,
        2.675,
        1.005,
        0.015,
        0.999,
        -0.255,
        1e15 + 0.5,
    ]
    averages += [thousandths / 1000 for thousandths in range(5, 3000, 10)]
    averages_df = create_dataframe(
        spark, schemas.struct(mean=schemas.DOUBLE), zip(averages)
    )
    labels_df = averages_df.select(
        "mean", format_currency(round_to_cents(F.col("mean")))
    )
    assert dict(collect_rows(labels_df)) == {
        mean: f"R$ {mean:,.2f}" for mean in averages
    }
