import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallysheet.functions import cells
from tallysheet.operators.periods import prorate_by_month, with_period
from tests.support import values


def read(spark, texts, *parsers) -> list[tuple]:
    df = spark.createDataFrame(list(enumerate(texts)), "place int, cell string")
    return [
        row[1:]
        for row in sorted(
            df.select("place", *[parser("cell") for parser in parsers]).collect()
        )
    ]


# (raw cell, expected number, expected ratio, expected ratio in the project report)
PARSING_CASES = [
    ("", 0, 0, 0),
    (None, 0, 0, 0),
    ("None", 0, 0, 0),
    ("nan", 0, 0, 0),
    ("nan%", 0, 0, 0),
    ("5d", 0, 0, 0),
    ("9_5", 0, 0, 0),
    (" 95 ", 95, 0.95, 0.95),
    ("\t95\N{NO-BREAK SPACE}\n", 95, 0.95, 0.95),
    ("95%", 0, 0.95, 0),
    ("95 %", 0, 0.95, 0),
    ("95,5%", 0, 0, 0),
    ("1", 1, 1, 1),
    ("1%", 0, 1, 0),
    ("0.5%", 0, 0.5, 0),
    ("1.5", 1.5, 0.015, 0.015),
    ("150", 150, 1, 1),
    ("-5", -5, 0, 0),
    ("1e1", 10, 0.1, 0.1),
    ("1,200", 1200, 1, 1),
    ("inf", math.inf, 1, 1),
    ("-INFINITY", -math.inf, 0, 0),
    ("0.03125", 0.03125, 0.0312, 0.0312),
    ("0.12345", 0.12345, 0.1235, 0.1235),
]


def test_parses_numbers_and_ratios(spark):
    actual = read(
        spark,
        [case[0] for case in PARSING_CASES],
        cells.number,
        cells.ratio,
        cells.plain_ratio,
    )
    assert actual == [case[1:] for case in PARSING_CASES]


def test_finite_number_treats_infinity_as_zero(spark):
    assert read(spark, ["inf", "-inf", "1e999", "-1e308"], cells.finite_number) == [
        (0,),
        (0,),
        (0,),
        (-1e308,),
    ]


def test_ratio_rounds_ties_like_python(spark):
    ties = [f"0.{n:04d}5" for n in range(10_000)]
    assert read(spark, ties, cells.ratio) == [(round(float(tie), 4),) for tie in ties]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.,e+- \tdf_", max_size=6), min_size=100, max_size=100))
def test_try_number_matches_python_float(spark, texts):
    def parse_in_python(text: str) -> float | None:
        cleaned = text.strip().replace(",", "")
        try:
            return None if re.search(r"[\s_]", cleaned) else float(cleaned)
        except ValueError:
            return None

    assert read(spark, texts, cells.try_number) == [
        (parse_in_python(text),) for text in texts
    ]


def test_long_cells_are_parsed_without_truncation(spark):
    texts = [
        " " * 25_000 + "7",
        "0" * 25_000 + "7",
        "7" + " " * 25_000 + "x",
        "1" * 25_000 + "x",
    ]
    assert read(spark, texts, cells.try_number, cells.try_timestamp) == [
        (7, None),
        (7, None),
        (None,) * 2,
        (None,) * 2,
    ]


def test_parses_dates(spark):
    valid_dates = {
        "2024-2-9": datetime(2024, 2, 9),
        "02/29/2024": datetime(2024, 2, 29),
        " 9/8/2024 0:30:00\t": datetime(2024, 9, 8, 0, 30),
        "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
    }
    invalid_dates = [
        "2/29/2025",
        "1/2/24",
        "2024",
        "2024-01",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "0000-01-01",
        "",
    ]
    assert (
        read(spark, [*valid_dates, *invalid_dates], cells.try_timestamp)
        == [(timestamp,) for timestamp in valid_dates.values()] + [(None,)] * 8
    )


def test_label_trims_and_uppercases_unicode(spark):
    assert read(spark, ["\N{EM SPACE}straße\n", None], cells.label) == [
        ("STRASSE",),
        ("",),
    ]


def test_row_hash_distinguishes_rows_but_treats_null_as_empty(spark):
    distinct_rows = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("1:a", ""),
        ("a,", "b"),
        ("a", ",b"),
        ("a\0", "b"),
        ("a", "\0b"),
    ]
    df = spark.createDataFrame([*distinct_rows, ("ab", None)], "x string, y string")
    assert df.select(cells.row_hash("x", "y")).distinct().count() == len(distinct_rows)


@pytest.mark.parametrize(
    ("start", "end", "days_per_month"),
    [
        ("2024-01-31", "2024-01-31", {"2024-01": 1}),
        ("2024-01-31", "2024-02-01", {"2024-01": 1, "2024-02": 1}),
        ("1/22/2024", "2/10/2024", {"2024-01": 10, "2024-02": 10}),
        (
            "2023-12-31",
            "2024-03-01",
            {"2023-12": 1, "2024-01": 31, "2024-02": 29, "2024-03": 1},
        ),
        ("2024-02-05", "", {"2024-02": 1}),
        ("2024-02-05", "2024-02-30", {"2024-02": 1}),
        ("2024-01-31 18:00:00", "2024-02-01 06:00:00", {"2024-01": 1}),
        ("2024-01-31 18:00:00", "2024-02-01 18:00:00", {"2024-01": 1, "2024-02": 1}),
        ("2024-01-31 18:00:00", "2024-01-31", {}),
        ("2024-03-20", "2024-01-10", {}),
        ("TBD", "2024-03-10", {}),
    ],
)
def test_prorates_by_overlap_days_per_month(spark, start, end, days_per_month):
    df = spark.range(1).selectExpr(
        f"'{start}' AS start_date", f"'{end}' AS end_date", "1D AS hours"
    )
    total_days = sum(days_per_month.values())
    actual = values(
        prorate_by_month(with_period(df), ["hours"]), "report_month overlap_days hours"
    )
    assert actual == [
        (month, days, days / total_days) for month, days in days_per_month.items()
    ]
