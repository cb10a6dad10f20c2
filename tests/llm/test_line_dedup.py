"""Tests for boilerplate line removal based on per-site line frequency."""

import pytest

from centavo.llm.line_dedup import remove_boilerplate_lines
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "host string, text string"


def run_line_dedup(spark, rows, **thresholds) -> list[tuple]:
    return collect_rows(
        remove_boilerplate_lines(table(spark, PAGES_SCHEMA, rows), **thresholds)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_removes_line_only_from_site_where_it_exceeds_max_ratio(spark):
    def make_site_pages(host: str, n_with_menu: int) -> list[tuple]:
        return [
            (host, f"menu\nstory {n}" if n < n_with_menu else f"story {n}")
            for n in range(200)
        ]

    result = run_line_dedup(
        spark,
        make_site_pages("over", 101) + make_site_pages("exactly", 100),
        max_ratio=0.5,
    )
    above_threshold = [
        ("over", f"story {n}", 1 + (n < 101), int(n < 101)) for n in range(200)
    ]
    at_threshold = [
        (host, text, text.count("\n") + 1, 0)
        for host, text in make_site_pages("exactly", 100)
    ]
    assert_same_rows(result, above_threshold + at_threshold)


def test_counts_lines_once_per_page_and_keeps_lines_below_min_pages(spark):
    rows = [("a", "chorus\n" * 9 + "end"), ("a", "other"), ("b", "alone")]
    assert_same_rows(
        [row[:2] for row in run_line_dedup(spark, rows, min_pages=2)], rows
    )


@pytest.mark.parametrize("n_pages", [2, 4])
def test_removes_footer_and_keeps_unique_lines_on_small_site(spark, n_pages):
    result = run_line_dedup(
        spark, [("a", f"story {n}\nfooter") for n in range(n_pages)]
    )
    assert_same_rows(result, [("a", f"story {n}", 2, 1) for n in range(n_pages)])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (None, None),
        (None, ""),
        (None, " x\r\n\nbody\nx"),
        (None, "x"),
        (None, "x"),
    ]
    assert_same_rows(
        run_line_dedup(
            spark, [*rows, (None, f"{long_text}\n\nx"), ("", "x")], min_pages=2
        ),
        [
            (None, None, 0, 0),
            (None, "", 0, 0),
            (None, "\nbody", 4, 2),
            (None, "", 1, 1),
            (None, "", 1, 1),
            (None, f"{long_text}\n", 50_002, 1),
            ("", "x", 1, 0),
        ],
    )


def test_keeps_unique_line_in_long_page_of_boilerplate(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(100_000))
    result = run_line_dedup(
        spark, [("a", f"{boilerplate}\nown {n}") for n in range(2)], min_pages=2
    )
    assert_same_rows(result, [("a", f"own {n}", 100_001, 100_000) for n in range(2)])


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_preserves_extra_columns_with_conflicting_names(spark):
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [("a", "x")]), "N_LINES"
    )
    result = remove_boilerplate_lines(pages)
    assert_conflicting_columns_preserved(result)
    assert result.first().n_lines == 1
