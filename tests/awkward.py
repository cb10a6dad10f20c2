"""Edge-case test data. All rows and malformed text are synthetic.

Values are sampled from small pools to produce ties, duplicates and collisions in every column.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import CSV_HEADER

MAX_AMOUNT = Decimal("9999999999999999.99")

IDS = [
    "",
    "0",
    "000",
    "007",
    "7",
    "7 ",
    "63",
    "64",
    "129",
    "9" * 18,
    "9" * 70,
    "x1",
    "５",
]
AMOUNTS = [*map(Decimal, ["0", "0.01", "-0.01", "100", "-100", "100", "1200.50"]), None]
DATES = [
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 3, 30),
    date(2024, 3, 31),
    None,
]
EXTREME_DATES = [date(1, 1, 2), date(1582, 10, 10), date(9999, 12, 31)]
TIMES = [
    "0:00",
    "02:30",
    "23:59:59",
    "23:30",
    "9",
    " 9 :05",
    "25:00",
    "-1:00",
    "xx:00",
    "7.5",
    "",
]
TYPES = ["PIX", "pix", "", "Débito", "NA", 'a"b']
NAMES = [
    "",
    " ",
    "NA",
    "null",
    "007",
    " Alfa ",
    "Alfa",
    "ÁLFA",
    "#1",
    "a,b",
    "a\\",
    "😀",
    "\uffee",
]
STORED_NAMES = [
    *NAMES,
    None,
    '"',
    '""',
    "a;b",
    "a\nb",
    "a\r\nb",
    "a\r",
    "A\u0301lfa",
    "x" * 3000,
]

AMOUNT_TEXTS = [
    "10",
    "10",
    "-3.5",
    " 7 ",
    "1.005",
    "1e3",
    "+.5",
    "5.",
    "0",
    "NaN",
    "",
    "1e16",
]
BRAZILIAN_AMOUNT_TEXTS = [
    '"1.200,50"',
    '"-0,005"',
    "10",
    "1200.50",
    '"1,2.3"',
    '"1,5"0',
    "abc",
    "",
]
DATE_TEXTS = [
    "07/03/2026",
    "08/03/2026",
    "09/03/2026",
    "02/01/0001",
    "31/02/2026",
    "1/3/2026",
]
# Valid and invalid stored lines that would not round-trip through a text file unescaped.
SPECIAL_CHAR_LINES = [
    "junk\rjunk",
    "junk\r",
    "\n",
    "\ufeff1",
    "\ufdd0packed:a+b",
    "100%\n",
]
SPECIAL_CHAR_LINES += [
    sep.join(["7", "10", "08/03/2026", "9", "a\r\n+%0A", "PIX\r"]) for sep in ";,"
]
MALFORMED_LINES = [
    "",
    " \t",
    ";",
    ",",
    '"',
    "#note",
    "1;10;08/03/2026",
    "1,10,08/03/2026",
    '7,"10',
    CSV_HEADER,
]

# Two days before daylight saving time starts in the session time zone.
_START = datetime(2026, 3, 6)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows for each source table."""
    choice = random.Random(0).choice
    return {
        "transacoes": _generate_history_rows(choice),
        "csv_files": [
            (file_id, "same.csv", _random_boundary_timestamp(choice))
            for file_id in range(1, 12)
        ],
        "csv_lines": _generate_csv_lines(choice),
        "feed_lines": [
            (
                msg_id,
                choice([1, 2, 3]),
                _random_boundary_timestamp(choice),
                _generate_feed_line(choice),
            )
            for msg_id in range(900)
        ],
    }


def _random_boundary_timestamp(choice) -> datetime:
    """Return a time within a microsecond of a half hour, where windows, gaps and deadlines end."""
    return _START + timedelta(
        minutes=30 * choice(range(240)), microseconds=choice([-1, 0, 0, 0, 1])
    )


def _generate_history_rows(choice) -> list[tuple]:
    def generate_row(amounts: list, dates: list) -> tuple:
        id_ = choice([*IDS, None])
        time = choice([*TIMES, None])
        transaction_type = choice([*TYPES, None])
        return (
            id_,
            choice(amounts),
            choice(dates),
            time,
            choice(STORED_NAMES),
            transaction_type,
        )

    rows = [generate_row(AMOUNTS, DATES) for _ in range(1500)]
    extreme_rows = [
        generate_row([MAX_AMOUNT, MAX_AMOUNT, -MAX_AMOUNT], EXTREME_DATES)
        for _ in range(40)
    ]
    resubmitted_rows = [
        (f"again-{i // 2}", *row[1:]) for i, row in enumerate(rows[:80])
    ]
    return [*rows, *rows[:50], *extreme_rows, *resubmitted_rows, (None,) * 6]


def _generate_feed_line(choice) -> str:
    pools = IDS, AMOUNT_TEXTS, DATE_TEXTS, TIMES, NAMES, TYPES, ["extra"]
    line = ";".join(map(choice, pools[: choice([3, 5, 6, 6, 6, 7])]))
    return choice(
        [line] * 10 + [choice(MALFORMED_LINES)] * 2 + [choice(SPECIAL_CHAR_LINES)]
    )


def _generate_csv_lines(choice) -> list[tuple]:
    def generate_record() -> str:
        names = [*NAMES, '"a,""b"""', '"ab"cd', '"ab" ', ' "ab"', '"open', "a;b"]
        line = ",".join(
            map(choice, (IDS, BRAZILIAN_AMOUNT_TEXTS, DATE_TEXTS, TIMES, names, TYPES))
        )
        return choice(
            [line] * 10 + [choice(MALFORMED_LINES)] * 2 + [choice(SPECIAL_CHAR_LINES)]
        )

    body = [generate_record() for _ in range(40)]
    files = {
        file_id: [CSV_HEADER, *(generate_record() for _ in range(60))]
        for file_id in (1, 2, 3)
    }
    files |= {
        4: [CSV_HEADER, *body],
        5: ["\ufeffother,names", *body],
        6: [CSV_HEADER, *reversed(body)],
        7: ["1,10,08/03/2026", *body],
        8: ["", *body, ""],
        9: [CSV_HEADER],
        99: [CSV_HEADER, *body],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    # Repeat the same body with no line 1 and with gaps in the line numbers.
    lines += [(10, 5 + 3 * i, text) for i, text in enumerate(body)]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
