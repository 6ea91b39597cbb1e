"""What keeps the jobs within time, memory and disk on large tables."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from wxframe.operators import neighbours, quality, seasons
from wxframe.plans import loads, streams
from wxframe.sinks import files
from wxframe.sinks.keyed import BATCH, read_batches
from wxframe.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbours_of_many_stations():
    rng = np.random.default_rng(3)
    n = 30_000
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, n))).round(3), rng.uniform(-180, 180, n).round(3)
    lat[1:n:50], lon[1:n:50] = lat[0 : n - 1 : 50], lon[0 : n - 1 : 50]  # stations at one place
    values = np.where(rng.random((n, 2)) < [0.5, 0.0001], rng.normal(size=(n, 2)), np.nan)
    began = time.process_time()
    count, mean = neighbours.near_means(lat, lon, values, 5, True)
    assert time.process_time() - began < 20
    phi, theta = np.radians(lat), np.radians(lon)
    for i in [*range(0, n, 1500), *range(1, n, 1500)]:
        a = np.sin((phi - phi[i]) / 2) ** 2 + np.cos(phi[i]) * np.cos(phi) * np.sin((theta - theta[i]) / 2) ** 2
        km = 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(a)))
        for day in (0, 1):
            near = [j for j in np.argsort(km, kind="stable") if j != i and not np.isnan(values[j, day])][:5]
            weight = 1 / (1 + km[near]) ** 2
            assert count[i, day] == len(near)
            assert np.isclose(mean[i, day], (weight * values[near, day]).sum() / weight.sum(), rtol=1e-6)


def test_breaks_need_no_group_per_station(spark, small_dir):
    readings, stations = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "stations"))
    plan = _plan(neighbours.break_points(readings, stations))
    assert plan.count("FlatMapGroups") == 1  # that of the months


def test_heat_waves_move_daily_maxima_once(spark, small_dir):
    plan = _plan(seasons.heat_waves(spark.read.parquet(f"{small_dir}/readings.parquet")))
    assert plan.count("Exchange") == 3  # by report, by day, by station


def test_distinct_rows_are_compared_after_the_shuffle(spark, small_dir):
    plan = _plan(quality.distinct_rows(spark.read.parquet(f"{small_dir}/readings.parquet")))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_validated_reports_are_not_sorted_by_outcome(spark, small_dir):
    for job in (loads.reading_quarantine, streams.streaming_quarantine):
        spark.conf.unset(files._WRITERS)
        job(spark, small_dir)
        assert int(spark.conf.get(files._WRITERS)) >= 2


def test_daily_summary_keeps_only_what_it_summarises(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/readings.parquet").write.parquet(str(tmp_path / "in"))
    jobs.daily_summaries(jobs.report_stream(spark, str(tmp_path / "in")), *(str(tmp_path / p) for p in ("state", "out", "checkpoint"))).awaitTermination()
    kept = read_batches(spark, str(tmp_path / "state")).drop(BATCH)
    assert "source_file" not in kept.columns and {"id", "observed_at", "ingested_at", "temp", "prcp"} < set(kept.columns)
    assert kept.where(F.col("id").isNull()).isEmpty()
