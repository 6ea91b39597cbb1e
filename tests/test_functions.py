"""Column expressions: word splitting, precipitation text, dates, markers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wxframe.functions.dates import days_in_month, local_date, utc_date
from wxframe.functions.measures import valid_value
from wxframe.functions.precip import plain_number, prcp_amount, prcp_flag
from wxframe.functions.text import split_words, strip_ws
from wxframe.operators.words import word_count

# Lines and the words the original job's split gives for them.
SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("wind\r", ["wind\r"]),
    ("x y z", ["x y", "z"]),
]


def test_split_words_matches_single_space_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in SPLIT_CASES], "value string")
    got = [r.w for r in df.select(split_words("value").alias("w")).collect()]
    assert got == [w for _, w in SPLIT_CASES]


def test_word_count_over_fixture_lines(spark):
    lines = [v for v, _ in SPLIT_CASES[:8]]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"a": 4, "b": 2, "": 3, "a\tb": 1, "A": 1, "a,": 1}
    assert sum(got.values()) == sum(len(w) for _, w in SPLIT_CASES[:8])


PRCP_CASES = [
    ("0.12", 0.12, None),
    ("0.12G", 0.12, "G"),
    (" 0.00", 0.0, None),
    ("1.05I ", 1.05, "I"),
    ("99.99", None, None),
    ("99.99A", None, None),
    ("T", None, None),
    ("M", None, None),
    ("", None, None),
    ("0,15", None, None),
    ("-0.01", None, None),
    ("0.1", None, None),
    ("0.12J", None, None),
    (None, None, None),
]


def test_precipitation_amount_and_flag(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in PRCP_CASES], "prcp string")
    rows = df.select(prcp_amount("prcp").alias("a"), prcp_flag("prcp").alias("f")).collect()
    for (text, amount, flag), row in zip(PRCP_CASES, rows):
        assert row.a == amount, text
        assert row.f == flag, text


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_plain_number_never_fails(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["0.12", " 0.00", "-0.01", "99.99", "+3", "0.12G", "T", "M", "0,15", "", None, "1e5", "."]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r.v for r in df.select(plain_number(F.col("t")).alias("v")).collect()]
        assert got == [0.12, 0.0, -0.01, 99.99, 3.0, None, None, None, None, None, None, None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_local_date_rejects_impossible_dates(spark):
    rows = [(2020, 2, 29), (2021, 2, 29), (2021, 4, 31), (2021, 13, 1), (2021, 0, 1), (None, 1, 1), (2021, 1, None), (2021, 12, 31)]
    df = spark.createDataFrame(rows, "year int, month int, day int")
    got = [r.d for r in df.select(local_date().alias("d")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, dt.date(2021, 12, 31)]
    dim = [r.n for r in df.select(days_in_month("year", "month").alias("n")).collect()]
    assert dim[:3] == [29, 28, 30]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 03:00:00 UTC' AS ts")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2024, 1, 1)
        df = spark.sql("SELECT TIMESTAMP'2023-12-31 23:30:00 UTC' AS ts")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_valid_value_drops_null_nan_and_marker(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),), (9999.9,), (-40.0,)], "temp double")
    got = [r.v for r in df.select(valid_value("temp").alias("v")).collect()]
    assert got == [1.5, None, None, None, -40.0]


def test_strip_ws(spark):
    df = spark.createDataFrame([(" a \t",), ("b",), (None,), ("\r\n",)], "s string")
    assert [r.v for r in df.select(strip_ws("s").alias("v")).collect()] == ["a", "b", None, ""]
    assert not math.isnan(0.0)
