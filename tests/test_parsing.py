"""Tests for parsing individual values and records. The malformed inputs are synthetic."""

import csv
import itertools
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from centavo import schemas
from centavo.functions import amounts, dates, names, records
from centavo.operators import parsing
from tests.awkward import SPECIAL_CHAR_LINES, MALFORMED_LINES
from tests.builders import Transaction, create_dataframe, texts
from tests.comparison import assert_same_rows, collect_rows


def assert_expected_outputs(spark, column_fn, cases: dict) -> None:
    results = texts(spark, "text", cases).select("text", column_fn(F.col("text")))
    assert dict(collect_rows(results)) == cases


def test_parse_amount_rounds_to_cents_half_away_from_zero(spark):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "5.": "5", "+.5": "0.5", "\t7 ": "7"}
    cases |= {"1e3": "1000", "2.5E-2": "0.03", "1e-999999999": "0", "0e99": "0"}
    cases |= {"9999999999999999.99": "9999999999999999.99", "0" * 60 + "1": "1"}
    assert_expected_outputs(
        spark, amounts.parse_amount, {text: Decimal(n) for text, n in cases.items()}
    )


def test_parse_amount_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "R$ 5.00",
        "5,00",
        "1d",
        "0x10",
        "５",
        "1e",
        "1 0",
    ]
    too_large = ["1e16", "9999999999999999.995", "1e999999999"]
    assert_expected_outputs(
        spark, amounts.parse_amount, dict.fromkeys(malformed + too_large)
    )


def test_normalize_brazilian_strips_dots_and_converts_commas(spark):
    cases = {
        "1.234.567,89": "1234567.89",
        "-0,50": "-0.50",
        "1200.50": "120050",
        "1,2,3": "1.2.3",
    }
    assert_expected_outputs(spark, amounts.normalize_brazilian, cases)


def test_flags_dots_that_are_not_thousands_separators(spark):
    cases = {
        "1.200,50": False,
        "1.200": False,
        "1200.50": True,
        "1,200.500": True,
        "1.2000": True,
    }
    assert_expected_outputs(spark, amounts.has_misplaced_dot, cases)


def test_parse_date_requires_valid_zero_padded_dates(spark):
    valid = {"29/02/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)}
    invalid = [
        "29/02/2025",
        "1/3/2025",
        "2025-01-05",
        "01/01/0000",
        " 01/01/2025",
        "01/01/2025\n",
    ]
    assert_expected_outputs(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_hour_of_parses_any_integer_before_first_colon(spark):
    hours = {"17:30": 17, "07:05:59": 7, "9": 9, " +9 :00": 9, "25:00": 25, "-1:00": -1}
    invalid = [
        None,
        "",
        ":30",
        "7.5",
        "7.",
        "xx:00",
        "1e1",
        "2147483648",
        "７",
        "7\x7f",
        "-",
    ]
    assert_expected_outputs(spark, dates.hour_of, hours | dict.fromkeys(invalid))


def test_minute_of_day_requires_valid_time(spark):
    minutes = {"0:00": 0, "9:05": 545, "23:59:59": 1439}
    invalid = ["24:00", "9", "9:5", "09:60", "09:00:60", " 9:00"]
    assert_expected_outputs(
        spark, dates.minute_of_day, minutes | dict.fromkeys(invalid)
    )


def test_fold_name_normalizes_case_whitespace_and_accents(spark):
    variants = ["São João", " SAO\u00a0 JOAO\n", "Sa\u0303o\tJoa\u0303o"]
    assert_expected_outputs(spark, names.fold_name, dict.fromkeys(variants, "sao joao"))


def test_split_csv_line_matches_stdlib_on_all_short_lines(spark):
    char_sequences = (
        itertools.product('a,"\\ ', repeat=length) for length in range(1, 7)
    )
    lines = ["".join(characters) for characters in itertools.chain(*char_sequences)]
    cases = {line: next(csv.reader([line])) for line in [*lines, '"é","😀"é,"ç']}
    assert_expected_outputs(
        spark, lambda t: F.transform(records.split_csv_line(t), records.unquote), cases
    )


def test_missing_fields_are_null_in_feed_and_empty_in_csv(spark):
    feed_df = parsing.split_feed_lines(texts(spark, "value", ['1;;"a;b"'])).drop(
        "value"
    )
    csv_df = parsing.split_csv_lines(texts(spark, "linha", ['1,,"a,b"'])).drop("linha")
    assert collect_rows(feed_df) == [("1", "", '"a', 'b"', None, None)]
    assert collect_rows(csv_df) == [("1", "", "a,b", "", "", "")]


def test_history_round_trips_through_feed_format(spark):
    rows = [
        Transaction("007", Decimal("-0.50"), date(1, 1, 2), "xx", ' a,"b" ', "Débito"),
        Transaction("", Decimal("9999999999999999.99"), date(9999, 12, 31), "", "", ""),
        Transaction(valor=None, data=None),
    ]
    lines = parsing.encode_history_as_feed(
        create_dataframe(spark, schemas.HISTORY, rows)
    )
    assert_same_rows(
        collect_rows(parsing.parse_feed(lines).select(*schemas.HISTORY.names)), rows
    )


def test_rejected_lines_report_first_failed_check(spark):
    reasons = {"": "too_few_fields", "1;x;y": "bad_amount", "1;2;": "bad_date"}
    lines = texts(spark, "value", [*reasons, ";-2;01/03/2025"])
    assert dict(collect_rows(parsing.get_rejected_lines(lines))) == reasons


def test_escape_line_round_trips_and_leaves_plain_text_unchanged(spark):
    escaped = records.escape_line(F.col("text"))
    df = texts(spark, "text", [*SPECIAL_CHAR_LINES, *MALFORMED_LINES])
    for text, line, unescaped in collect_rows(
        df.select("text", escaped, records.unescape_line(escaped))
    ):
        assert unescaped == text and not {"\r", "\n"} & set(line)
        assert (line == text) == (text in MALFORMED_LINES)
