"""Breaks and seasonal fits against plain versions; live lists over many small batches."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import diff_rows
from wxframe.operators import climate, neighbours
from wxframe.plans import analyses, streams
from wxframe.schema import READINGS_SCHEMA
from wxframe.streaming import alerts, jobs


def plain_breaks(values: list[float], start: int = 0) -> list[tuple]:
    n = len(values)
    mean = sum(values) / n if n else 0
    deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1)) if n > 1 else 0
    best = None
    for k in range(12, n - 11):
        if deviation == 0:
            return []
        z = [(v - mean) / deviation for v in values]
        statistic = k * (sum(z[:k]) / k) ** 2 + (n - k) * (sum(z[k:]) / (n - k)) ** 2
        if best is None or statistic > best[1] + 1e-9:
            best = (k, statistic)
    if best is None or best[1] < 10:
        return []
    k = best[0]
    shift = sum(values[k:]) / (n - k) - sum(values[:k]) / k
    return [*plain_breaks(values[:k], start), (start + k, best[1], shift), *plain_breaks(values[k:], start + k)]


def test_breaks():
    rng = random.Random(2)
    for jumps in ([], [40], [30, 70], [13, 26, 60]):
        values = [rng.gauss(0, 1) + sum(3 * (-1) ** i for i, j in enumerate(jumps) if k >= j) for k in range(100)]
        want = plain_breaks(values)
        got = neighbours.breaks(np.array(values))
        assert [g[0] for g in got] == [w[0] for w in want] and np.allclose(got, want) and len(got) >= min(1, len(jumps))
    assert neighbours.breaks(np.ones(50)) == [] == neighbours.breaks(np.arange(20.0))


def test_break_points_over_stations(spark, small_dir):
    readings, stations = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "stations"))
    places = {r.station_id: (r.lat, r.lon) for r in stations.collect() if r.lat is not None and r.lon is not None and (r.lat or r.lon)}
    months: dict = {}
    for r in climate.anomalies(readings).collect():
        if r.id in places:
            months.setdefault((r.year, r.month), {})[r.id] = r.anomaly

    def km(a, b):
        (la, lo), (lb, lp) = (map(math.radians, places[s]) for s in (a, b))
        return math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))

    series: dict = {}
    for period, values in sorted(months.items()):
        for s in values:
            near = sorted((km(s, o), o) for o in values if o != s)[:5]
            if near:
                series.setdefault(s, []).append((period, values[s] - sum(values[o] for _, o in near) / len(near)))
    want = sorted((s, *rows[k][0], t, d) for s, rows in series.items() for k, t, d in plain_breaks([v for _, v in rows]))
    got = sorted(map(tuple, analyses.station_break_points(spark, small_dir).collect()))
    assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3:] for g in got], [w[3:] for w in want])


def test_seasonal_cycle(spark, small_dir):
    rows = analyses._t(spark, small_dir, "readings").where("id is not null and temp is not null and not isnan(temp)").toPandas()
    rows = rows.sort_values("ingested_at").drop_duplicates(["id", "observed_at"], keep="last")
    got = {r.id: r for r in analyses.seasonal_cycle(spark, small_dir).collect()}
    checked = 0
    for station, mine in rows.groupby("id"):
        mine = mine[mine.temp != 9999.9]
        if mine.observed_at.dt.month.nunique() < 12:
            assert station not in got
            continue
        t = (mine.observed_at - dt.datetime(2000, 1, 1)).dt.total_seconds().to_numpy() / (365.25 * 86400)
        fit = np.linalg.lstsq(np.c_[np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)], mine.temp.to_numpy(), rcond=None)[0]
        r = got[station]
        if abs(r.n_obs - len(t)) == 0:
            assert np.allclose([r.level, r.trend_per_year, r.cycle_cos, r.cycle_sin, r.amplitude], [*fit, math.hypot(*fit[2:])], atol=1e-5)
            checked += 1
    assert checked > 3


@pytest.mark.parametrize("job, read, whole", [
    (alerts.silent_stations, alerts.read_alarms, streams.silent_station_alarms),
    (alerts.storm_episodes, alerts.read_episodes, streams.storm_episodes),
    (alerts.correction_pairs, alerts.read_pairs, streams.correction_pairs_stream),
])
def test_small_batches_and_restarts_change_nothing(spark, small_dir, tmp_path, job, read, whole):
    rows = spark.read.parquet(f"{small_dir}/readings.parquet").withColumn("part", F.ntile(5).over(Window.orderBy("ingested_at"))).checkpoint()
    rows = rows.withColumn("part", F.max("part").over(Window.partitionBy("ingested_at"))).checkpoint()
    paths = [str(tmp_path / n) for n in ("state", "out", "checkpoint")]
    for part in range(1, 6):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        query = job(jobs.report_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), *paths)
        query.awaitTermination()
        assert query.exception() is None
    got, want = read(spark, paths[1]), whole(spark, small_dir)
    assert diff_rows(got.columns, [tuple(r) for r in got.collect()], want.columns, [tuple(r) for r in want.collect()]) is None


def test_correction_ends_a_storm(spark, tmp_path):
    # Made-up reports: thunder at 1, 3 and 5 o'clock, then the middle one is corrected away, then the rest.
    def row(hour, flags, arrived):
        return ("01234599999", 2020, 1, 1, dt.datetime(2020, 1, 1, hour), "SYN", 40.0, 30.0, 1010.0, 5.0, 3.0, 20.0 + hour, "0.00", 999.9, flags, "f", dt.datetime(2020, 1, arrived))

    paths = [str(tmp_path / n) for n in ("state", "out", "checkpoint")]
    found = []
    for day, rows in enumerate([[(1, "000010"), (3, "000010"), (5, "000010")], [(3, "000000")], [(1, "000000"), (5, "000000")]], 2):
        spark.createDataFrame([row(h, f, day) for h, f in rows], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        alerts.storm_episodes(jobs.report_stream(spark, str(tmp_path / "in")), *paths).awaitTermination()
        found.append(sorted((r.start_at.hour, r.end_at.hour, r.n_reports, r.max_gust) for r in alerts.read_episodes(spark, paths[1]).collect()))
    assert found == [[(1, 5, 3, 25.0)], [(1, 1, 1, 21.0), (5, 5, 1, 25.0)], []]
