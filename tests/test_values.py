"""Lenient number parsing, year parsing, parity and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equiscore.functions import parity_score, parse_number, parse_whole_year, round_half_even

CELLS = [
    ("12", 12.0), (" 12 ", 12.0), ("-3.5", -3.5), (".5", 0.5), ("1e2", 100.0), ("2E-1", 0.2), ("+7", 7.0),
    ("", None), ("..", None), ("NaN", None), ("inf", None), ("<5", None), (">95", None), ("n/a", None),
    ("-", None), ("1,234.5", None), ("0x1p3", None), ("1d", None), ("1_000", None), (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(c,) for c, _ in CELLS], "raw STRING")
    got = [r.v for r in df.select(parse_number("raw").alias("v")).collect()]
    assert got == [v for _, v in CELLS]


@pytest.mark.parametrize(
    "text,year", [("2020", 2020), ("2021.0", 2021), ("2020/21", None), ("", None), ("2020.5", None), (None, None)]
)
def test_parse_whole_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_whole_year("t").alias("y")).first().y == year


def test_parity_is_symmetric_and_unclipped(spark):
    df = spark.createDataFrame([(0.75,), (1.25,), (1.0,), (3.0,)], "x DOUBLE")
    assert [r.p for r in df.select(parity_score("x").alias("p")).collect()] == [0.75, 0.75, 1.0, -1.0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.3125,), (0.0625,), (0.4166666,), (1.0,)], "x DOUBLE")
    assert [r.r for r in df.select(round_half_even("x").alias("r")).collect()] == [0.312, 0.062, 0.417, 1.0]


def test_nan_does_not_win_max(spark):
    from equiscore.functions import finite_or_null

    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (2.0,)], "x DOUBLE")
    assert df.select(F.max(finite_or_null("x"))).first()[0] == 2.0


def test_clean_index_drops_unplaceable_rows(spark):
    from equiscore.operators.ranking import clean_index

    # made-up rows as a published index table gives them back, every field text
    rows = [("AAA", "A", "2021.0", "0.5"), (None, "B", "2021", "0.4"), ("CCC", "C", "abc", "0.3"),
            ("DDD", "D", "2020", None), ("EEE", "E", "2020/21", "0.2"), ("FFF", "F", "2019", "..")]
    df = spark.createDataFrame(rows, "country_iso3 STRING, country_name STRING, year STRING, inequity_index STRING")
    got = [tuple(r) for r in clean_index(df).collect()]
    assert got == [("AAA", "A", 2021, 0.5)]
