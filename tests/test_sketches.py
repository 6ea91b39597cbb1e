"""Percentiles from stored sketches against exact ranks."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from datadirs import data_root
from wxframe.operators import daily, sketches
from wxframe.operators.climate import valid_temps
from wxframe.plans import loads


def exact(readings, month=None) -> dict:
    rows = daily.dated(valid_temps(readings, ("year", "month", "day")))
    rows = rows if month is None else rows.where(F.col("month") == month)
    return {(r["id"], r["year"]): sorted(r["v"]) for r in rows.groupBy("id", "year").agg(F.collect_list("t").alias("v")).collect()}


def check(values: dict, rows: list) -> None:
    assert {(r["id"], r["year"]) for r in rows} == values.keys() and len(rows) == len(values)
    for r in rows:
        v = values[r["id"], r["year"]]
        assert r["n_valid"] == len(v)
        for share, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            slack = 0.01 * len(v) + 1
            assert bisect_left(v, got) - slack <= share * len(v) <= bisect_right(v, got) + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_years_and_single_months(spark, scratch, folder):
    readings = spark.read.parquet(os.path.join(data_root(), folder, "readings.parquet"))
    # Corrections can tie in the odd table; one version per key is kept for both sides.
    readings = readings.dropDuplicates(["id", "observed_at"]).checkpoint()
    stored = loads.store_temperature_sketches(readings, f"{scratch}/sketches")
    check(exact(readings), sketches.percentiles(stored, ["id", "year"]).collect())
    check(exact(readings, 7), sketches.percentiles(stored.where(F.month("date") == 7), ["id", "year"]).collect())


def test_a_later_load_replaces_its_years_only(spark, scratch, small_dir):
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    loads.store_temperature_sketches(readings, f"{scratch}/sketches")
    again = loads.store_temperature_sketches(readings.where("year = 2010"), f"{scratch}/sketches")
    assert sorted(map(tuple, sketches.percentiles(again, ["id", "year"]).collect())) == sorted(map(tuple, loads.stored_temperature_sketches(spark, small_dir).collect()))
