"""Tests for trend, audit, breakdown and matching queries against hand-calculated results.

The small synthetic datasets cover the boundary conditions of each query.
"""

from datetime import date, timedelta
from itertools import product

import pytest

from centavo.cli import discover_queries
from tests.builders import CSV_HEADER, timestamp_at, write_tables
from tests.builders import Transaction as Row
from tests.comparison import assert_same_rows, collect_rows

QUERIES = discover_queries()


@pytest.fixture
def check(spark, tmp_path):
    """Provide a helper that asserts a named query returns the expected rows for the given tables."""

    def assert_query_result(
        query_name: str, expected: list[tuple], history=(), **tables
    ) -> None:
        data_dir = write_tables(tmp_path, transacoes=history, **tables)
        assert_same_rows(collect_rows(QUERIES[query_name](spark, data_dir)), expected)

    return assert_query_result


def day(offset: int) -> date:
    """Return the date `offset` days after Saturday, 1 March 2025."""
    return date(2025, 3, 1) + timedelta(offset)


def make_csv_line_rows(lines_by_file: dict[int, list[str]]) -> list[tuple]:
    """Build `csv_lines` rows from a mapping of file ID to lines."""
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_hourly_feed_rows(*values: str) -> list[tuple]:
    """Build `feed_lines` rows with arrival times one hour apart."""
    return [
        (msg_id, 1, timestamp_at(hours=msg_id), value)
        for msg_id, value in enumerate(values)
    ]


def test_monthly_growth_is_null_after_missing_or_zero_month(check):
    totals = {
        (2024, 1): -100,
        (2024, 2): 50,
        (2024, 4): 0,
        (2024, 5): 10,
        (2025, 1): 100,
    }
    history = [
        Row(valor=total, data=date(*month, 1)) for month, total in totals.items()
    ]
    expected = [
        ("A", "2024-01", -100.0, None, None, -100.0),
        ("A", "2024-02", 50.0, 1.5, None, -50.0),
        ("A", "2024-04", 0.0, None, None, -50.0),
        ("A", "2024-05", 10.0, None, None, -40.0),
        ("A", "2025-01", 100.0, None, 2.0, 100.0),
    ]
    check("monthly_growth", expected, [*history, Row(instituicao=None)])


def test_ties_share_rank_and_rank_change_is_null_after_missing_month(check):
    totals = [
        (1, "A", 40),
        (1, "B", 40),
        (1, "C", 20),
        (2, "A", -5),
        (2, "C", 5),
        (4, "A", 1),
    ]
    history = [
        Row("1", total, date(2025, month, 1), None, name)
        for month, name, total in totals
    ]
    expected = [
        ("2025-01", "A", 40.0, 1, 0.4, None),
        ("2025-01", "B", 40.0, 1, 0.4, None),
        ("2025-01", "C", 20.0, 3, 0.2, None),
        ("2025-02", "A", -5.0, 2, None, -1),
        ("2025-02", "C", 5.0, 1, None, 2),
        ("2025-04", "A", 1.0, 1, 1.0, None),
    ]
    check("institution_monthly_rank", expected, history)


def test_seven_day_window_includes_six_preceding_days(check):
    history = [Row("1", 1, day(0)), Row("2", 10, day(6)), Row("3", 100, day(7))]
    expected = [
        ("A", day(0), 1.0, 1, 1.0, 1, 1.0),
        ("A", day(6), 10.0, 1, 11.0, 2, 5.5),
        ("A", day(7), 100.0, 1, 110.0, 2, 55.0),
        ("A", day(14), 7.0, 0, 7.0, 0, None),
    ]
    check("daily_moving_totals", expected, [*history, Row(None, 7, day(14))])


def test_running_total_orders_ids_lexicographically_and_includes_ties(check):
    history = [
        Row("9", 1),
        Row("9", 2),
        Row("10", 4),
        Row(None, 8),
        Row("1", 16, day(1)),
    ]
    expected = [
        ("A", day(0), "10", 4.0, 4.0, 1),
        ("A", day(0), "9", 1.0, 7.0, 3),
        ("A", day(0), "9", 2.0, 7.0, 3),
        ("A", day(0), None, 8.0, 15.0, 3),
        ("A", day(1), "1", 16.0, 31.0, 4),
    ]
    check("running_institution_total", expected, history)


def test_peak_rolling_hour_spans_midnight_and_picks_earliest_on_tie(check):
    events = [
        (0, "23:30", 1),
        (0, "23:59", 2),
        (1, "0:29:59", 4),
        (1, "00:30", 8),
        (1, "24:00", 16),
    ]
    history = [Row(None, amount, day(offset), time) for offset, time, amount in events]
    check("peak_rolling_hour", [("A", timestamp_at(hours=23.5), 3, 7.0)], history)


def test_volume_at_exactly_three_times_baseline_is_not_a_spike(check):
    volumes = [("A", 0, 16), ("A", 56, 6), ("B", 0, 16), ("B", 56, 7)]
    volumes += [("too early", 55, 9), ("too few", 56, 4), ("new", 56, 5)]
    history = [
        Row(data=day(offset), instituicao=name)
        for name, offset, n_rows in volumes
        for _ in range(n_rows)
    ]
    check(
        "daily_volume_spikes",
        [("B", day(56), 7, 2.0), ("new", day(56), 5, 0.0)],
        history,
    )


def test_delivery_audit_accounts_for_all_files_and_records(check):
    valid_line = '1,"1.000,50",01/03/2025'
    lines = make_csv_line_rows(
        {
            1: [CSV_HEADER, valid_line, valid_line, "", "1,x,y", "1,5,31/02/2025"],
            3: [valid_line],
        }
    )
    expected = [
        (1, "a.csv", 5, 2, 2, 1, 2001.0, False),
        (2, "empty.csv", 0, 0, 0, 0, 0.0, False),
        (3, None, 0, 0, 0, 0, 0.0, True),
    ]
    files = [(1, "a.csv", timestamp_at()), (2, "empty.csv", timestamp_at())]
    check("csv_delivery_audit", expected, csv_files=files, csv_lines=lines)


def test_amount_with_decimal_point_is_overstated_100x(check):
    records = [f"1,{amount},01/03/2025" for amount in ("12.50", "1.200", '"3,25"')]
    expected = [("2025-03", 3, 1, 2453.25, 1215.75, 1237.5)]
    check(
        "misread_amounts_by_month",
        expected,
        csv_lines=make_csv_line_rows({1: [CSV_HEADER, *records]}),
    )


def test_redelivery_requires_same_records_in_same_order(check):
    contents = {
        1: "Hab",
        2: "Xab",
        3: "Hab",
        4: "Hba",
        5: "Habb",
        6: "H",
        7: "H",
        99: "Hab",
    }
    files = [
        (file_id, f"{file_id}.csv", timestamp_at(days=file_id == 1))
        for file_id in range(1, 8)
    ]
    expected = [
        (1, "1.csv", timestamp_at(days=1), 2, 2),
        (3, "3.csv", timestamp_at(), 2, 2),
    ]
    lines = make_csv_line_rows(
        {file_id: list(content) for file_id, content in contents.items()}
    )
    check("redelivered_files", expected, csv_files=files, csv_lines=lines)


def test_duplicate_ids_distinguishes_exact_duplicates_from_versions(check):
    history = [
        *[Row("7", 10, tipo=None)] * 3,
        Row("7", 4, day(2)),
        Row("007"),
        Row("7 "),
    ]
    history += [Row(""), Row(""), Row(None), Row(None), Row("8"), Row("8", valor=None)]
    check("duplicate_ids", [("7", 4, 2, 4.0, 10.0, day(0), day(2), 20.0)], history)


def test_id_gaps_finds_gaps_of_any_size_between_numeric_ids(check):
    ids = ["007", "7", "8", "63", "65", "9" * 18, "-3", "20 ", "1" * 19, None]
    expected = [(9, 62, 54), (64, 64, 1), (66, 10**18 - 2, 10**18 - 67)]
    check("id_gaps", expected, [Row(id_, valor=None) for id_ in ids])


def test_files_and_feed_reconcile_when_versions_match(check):
    records = [
        f"{fields},01/03/2025"
        for fields in ('1,"1,5"', '1,"1,5"', "2,1", "2,2", "3,1", ",1")
    ]
    feed = make_hourly_feed_rows(
        *(f"{fields};01/03/2025" for fields in ("1;1.5", "2;1", "3;bad", "4;1"))
    )
    expected = [
        ("1", 2, 1, "match"),
        ("2", 2, 1, "differ"),
        ("3", 1, 0, "csv_only"),
        ("4", 0, 1, "feed_only"),
    ]
    lines = make_csv_line_rows({1: [CSV_HEADER, *records]})
    check("reconcile_files_with_feed", expected, csv_lines=lines, feed_lines=feed)


def test_replay_audit_breaks_arrival_ties_by_lowest_message_id(check):
    later = timestamp_at(hours=1)
    feed = [
        (2, 1, timestamp_at(), "x"),
        (1, 2, timestamp_at(), "x"),
        (3, 2, later, "x"),
        (0, 1, later, "x"),
    ]
    expected = [
        (1, timestamp_at(), later, 3, 1, 2, 0),
        (2, timestamp_at(), later, 2, 1, 0, 1),
    ]
    check(
        "connection_replay_audit",
        expected,
        feed_lines=[*feed, (4, 1, timestamp_at(), "")],
    )


def test_seven_day_delay_falls_in_within_week_bucket(check):
    amounts_by_delay = {-1: 1, 0: 2, 1: 4, 7: 8, 8: 16}
    feed = [
        (amount, 1, timestamp_at(days=23 + delay, hours=23), f"1;{amount};24/03/2025")
        for delay, amount in amounts_by_delay.items()
    ]
    check(
        "late_arrivals_by_month",
        [("2025-03", 1, 1, 2, 1, 8, 31.0, 16.0)],
        feed_lines=feed,
    )


def test_tie_out_reports_totals_excluded_from_each_breakdown(check):
    history = [Row("1", 1, instituicao=None), Row(None, 2, tipo=None)]
    history.append(Row("3", 4, day(40), "xx", ""))
    expected = [
        ("mes", 2, 7.0, 2, 0.0, 0),
        ("inst", 2, 6.0, 1, 1.0, 1),
        ("tipo", 1, 5.0, 2, 2.0, 0),
        ("hora", 1, 3.0, 1, 4.0, 1),
    ]
    check("report_tie_out", expected, history)


def test_cube_distinguishes_null_keys_from_subtotals(check):
    by_type = [
        ("0", None, (3.0, 1, 2.0, 1.0)),
        ("1", "PIX", (1.0, 1, 1.0, 1.0)),
        ("1", None, (2.0, 0, 2.0, 2.0)),
    ]
    other_dimensions = product(
        *([("0", None), ("1", value)] for value in ("2025-03", "A", 9))
    )
    expected = [
        (
            month_bit + inst_bit + type_bit + hour_bit,
            month,
            institution,
            txn_type,
            hour,
            *measures,
        )
        for (month_bit, month), (inst_bit, institution), (
            hour_bit,
            hour,
        ) in other_dimensions
        for type_bit, txn_type, measures in by_type
    ]
    check("report_cube", expected, [Row("1", 1), Row(None, 2, tipo=None)])


def test_type_shares_are_null_when_monthly_total_is_zero(check):
    history = [
        Row("1", 30),
        Row(None, 10, tipo=""),
        Row("2", 99, tipo=None),
        Row(None, 0, day(31)),
    ]
    expected = [
        ("2025-03", "PIX", 1, 30.0, 1.0, 0.75),
        ("2025-03", "", 0, 10.0, 0.0, 0.25),
        ("2025-04", "PIX", 0, 0.0, None, None),
    ]
    check("type_mix_by_month", expected, history)


def test_heatmap_includes_every_hour_from_monday_to_sunday(check):
    history = [
        Row("1", 4, day(1), "23:59"),
        Row(None, 6, day(1), "23"),
        Row(None, 5, day(2), "0"),
    ]
    history += [Row(hora_completa=time) for time in ("24:00", "-1:00", None)]
    cells = dict.fromkeys(product(range(1, 8), range(24)), (0, 0.0, None))
    cells |= {(7, 23): (1, 10.0, 10.0), (1, 0): (0, 5.0, None)}
    check(
        "weekday_hour_heatmap",
        [(*cell, *measures) for cell, measures in cells.items()],
        history,
    )


def test_kpi_history_accumulates_by_arrival_date_and_updates_top_hour_and_type(check):
    arrivals = [(0, "4;01/01/2030"), (1, "bad"), (2, "8;01/03/2025;10;A;TED")]
    arrivals += [(2, "-3;01/03/2025;9;A;PIX"), (5, "1;01/01/1999;10;A;TED")]
    feed = [
        (msg_id, 1, timestamp_at(days=days), f"1;{fields}")
        for msg_id, (days, fields) in enumerate(arrivals)
    ]
    expected = [
        (day(0), 4.0, 1, 4.0, 4.0, 4.0, None, None),
        (day(2), 9.0, 3, 3.0, 8.0, -3.0, 9, "PIX"),
        (day(5), 10.0, 4, 2.5, 8.0, -3.0, 10, "TED"),
    ]
    check("kpi_history", expected, feed_lines=feed)


def test_institution_kpis_count_only_non_null_ids(check):
    history = [Row(None, 1, day(0), "8", "A", "DOC")] * 2 + [
        Row("1", 7, day(0), "10", "A", "TED")
    ]
    history += [
        Row(None, 2, day(0), "10", "B", None),
        Row(None, 3, day(0), "9", "B", None),
    ]
    expected = [
        ("A", "2025-03", 9.0, 1, 9.0, 7.0, 1.0, 10, "TED"),
        ("B", "2025-03", 5.0, 0, 0.0, 3.0, 2.0, 9, None),
    ]
    check("kpis_by_institution_month", expected, [*history, Row(instituicao=None)])


def test_duplicates_get_distinct_ranks_in_top_ten(check):
    history = [
        *[Row("1", 50)] * 7,
        Row("9", 5, day(-1)),
        Row(None, 5),
        Row("2", 5),
        Row("10", 5),
    ]
    top_rows = [("1", 50.0, day(0))] * 7
    top_rows += [("9", 5.0, day(-1)), ("10", 5.0, day(0)), ("2", 5.0, day(0))]
    expected = [
        ("A", rank, *row, "09:00", "PIX") for rank, row in enumerate(top_rows, 1)
    ]
    check("largest_transactions", expected, history)


def test_equal_amounts_are_split_across_decile_boundaries(check):
    expected = [
        (1, 1, 2.0, 2.0, 2.0, 0.02),
        *((decile, 1, 5.0, 5.0, 5.0, 0.05) for decile in (2, 3, 4, 6, 7, 8, 9)),
        (5, 2, 5.0, 5.0, 10.0, 0.1),
        (10, 2, 5.0, 48.0, 53.0, 0.53),
    ]
    check(
        "amount_decile_shares",
        expected,
        [Row(valor=amount) for amount in [2, *[5] * 10, 48]],
    )


def test_amount_equal_to_iqr_bound_is_not_an_outlier(check):
    amounts = [3, 4, 10, 11, 11, 11, 11, 11, 12, 18, 19, 19]
    expected = [
        ("1", day(0), "A", "PIX", amount, 4.0, 18.0) for amount in (3.0, 19.0, 19.0)
    ]
    check("amount_outliers", expected, [Row(valor=amount) for amount in amounts])


def test_correction_moves_transaction_to_another_month(check):
    history = [
        Row("1", 10),
        Row("1", 10),
        Row("2", 5),
        Row("3", None),
        Row("4", 6, day(-1)),
    ]
    feed = make_hourly_feed_rows(
        "1;99;01/03/2025",
        "1;7;01/04/2025",
        "3;1;01/04/2025",
        "4;6;02/02/2025",
        "new;9;01/05/2025",
    )
    expected = [("2025-03", 25.0, 5.0, -20.0, 3, 1), ("2025-04", 0.0, 8.0, 8.0, 0, 2)]
    check("restate_monthly_report", expected, history, feed_lines=feed)


def test_combined_report_prefers_feed_then_latest_file(check):
    def make_file_lines(*records: str) -> list[str]:
        return [CSV_HEADER, *(f"{record},01/03/2025" for record in records)]

    check(
        "combined_monthly_report",
        [("2025-03", 15.0, 4, 1, 2)],
        csv_files=[
            (1, "late.csv", timestamp_at(days=9)),
            (2, "early.csv", timestamp_at()),
        ],
        csv_lines=make_csv_line_rows(
            {1: make_file_lines("1,100", "2,2"), 2: make_file_lines("2,200", "0,4")}
        ),
        feed_lines=make_hourly_feed_rows(
            "1;300;01/03/2025", "1;1;01/03/2025", "0;8;01/03/2025"
        ),
    )


def test_reversal_lookback_is_thirty_days_inclusive(check):
    originals = [Row("9", 10), Row("10", 10), Row(None, 10), Row("0", 10, day(-1))]
    reversals = [Row("r", -10, day(offset)) for offset in (-2, 0, 30, 31)]
    expected = [
        ("r", -10.0, day(-2), "A", "PIX", None, None),
        ("r", -10.0, day(0), "A", "PIX", "10", day(0)),
        ("r", -10.0, day(30), "A", "PIX", "10", day(0)),
        ("r", -10.0, day(31), "A", "PIX", None, None),
        ("r", -10.0, day(0), "A", None, None, None),
    ]
    null_type_rows = [Row("1", 10, tipo=None), Row("r", -10, tipo=None)]
    check("reversal_matching", expected, originals + reversals + null_type_rows)


def test_resubmissions_cluster_transitively_excluding_placeholder_ids(check):
    pairs = [
        ("9", 1),
        ("10", 1),
        ("10", 2),
        ("8", 2),
        ("8", 3),
        ("0", 3),
        ("0", 4),
        ("7", 4),
    ]
    history = [Row(*pair) for pair in pairs * 2] + [Row(id_, tipo=None) for id_ in "56"]
    check(
        "resubmission_clusters", [(id_, "10", 3) for id_ in ("8", "9", "10")], history
    )


def test_name_normalization_merges_case_whitespace_and_accents_but_not_typos(check):
    names = [" ITAÚ \tSA", "Itaú SA", "Itaú SA", "Itaú SA"]
    history = [Row(valor=1, instituicao=name) for name in names] + [
        Row("1", 4, instituicao="Itua")
    ]
    expected = [("itau sa", "Itaú SA", 3, 4.0, 1), ("itua", "Itua", 1, 4.0, 2)]
    check("institution_ranking_folded", expected, history)
