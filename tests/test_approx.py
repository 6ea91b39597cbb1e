"""Approximate statistics against exact brute-force answers."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from datadirs import data_root
from wxframe.operators.distribution import approx_distinct
from wxframe.plans import analyses

CURRENT_VALID = """
WITH cur AS (
  SELECT * FROM read_parquet('{d}/readings.parquet') WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1)
SELECT id, year, list(temp ORDER BY temp) AS v FROM cur
WHERE temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9 AND year IS NOT NULL
GROUP BY id, year
"""


def _ok_percentile(values, q, got) -> bool:
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    if not positions:
        return False
    if any(abs(p - q * n) <= 0.01 * n for p in positions):
        return True
    return values[math.ceil(q * n) - 1] == got


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_percentiles_within_rank_error(spark, sf):
    d = os.path.join(data_root(), sf)
    exact = {(i, y): v for i, y, v in duckdb.sql(CURRENT_VALID.format(d=d)).fetchall()}
    got = analyses.approx_temp_percentiles(spark, d).collect()
    assert {(r.id, r.year) for r in got} == set(exact)
    for r in got:
        vals = exact[(r.id, r.year)]
        assert r.n_valid == len(vals)
        assert r.p10 <= r.p50 <= r.p90
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _ok_percentile(vals, q, p), (r.id, r.year, q, p)


def _within(approx: int, exact: int) -> bool:
    if exact <= 100:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= math.ceil(0.1 * exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stations_per_day(spark, sf):
    d = os.path.join(data_root(), sf)
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(timezone('UTC', observed_at) AS DATE), count(DISTINCT id) "
            f"FROM '{d}/readings.parquet' WHERE id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = analyses.approx_stations_per_day(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _within(r.n_stations, exact[r.obs_date]), r


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vocabulary_size(spark, sf):
    d = os.path.join(data_root(), sf)
    exact = {
        f: (n, k)
        for f, n, k in duckdb.sql(
            f"""WITH w AS (SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
                FROM '{d}/text_lines.parquet' WHERE value = '' OR rtrim(value, ' ') <> '')
                SELECT file_name, count(*), count(DISTINCT word) FROM w GROUP BY 1"""
        ).fetchall()
    }
    for r in analyses.approx_vocabulary_size(spark, d).collect():
        n, k = exact[r.file_name]
        assert r.n_words == n
        assert _within(r.n_distinct, k), (r, k)


def test_distinct_sketch_on_many_values(spark):
    df = spark.range(0, 250_000).select((F.col("id") % 120_000).cast("string").alias("w"))
    est = df.agg(approx_distinct(F.col("w")).alias("n")).first().n
    assert abs(est - 120_000) <= 12_000
    small = spark.range(0, 1000).select((F.col("id") % 37).cast("string").alias("w"))
    assert abs(small.agg(approx_distinct(F.col("w")).alias("n")).first().n - 37) <= 1
