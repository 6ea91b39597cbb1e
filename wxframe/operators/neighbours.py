"""What a station's neighbours measured at the same time, and what follows from
it: breaks in its series and estimates for missing days.

The nearest stations that have a value differ from day to day, so each day is
searched on its own. A task holds one period, with at most one row per registered
station. Its stations are halved by place again and again, and every part keeps
only the values that can be among the nearest to it, so the work grows with the
stations and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.geo import EARTH_RADIUS_KM, usable_coordinates
from wxframe.functions.measures import valid_value
from wxframe.operators import climate, daily
from wxframe.operators.current import current_reports
from wxframe.operators.joins import broadcast_if_small

NEIGHBOURS = 5
MIN_PART, MIN_STATISTIC = 12, 10.0
_ROWS = 128  # stations that are compared with the same values


def _square(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each point in ``a`` to each in ``b``, given as rows x, y, z."""
    total = 0.0
    for ours, theirs in zip(a, b):
        apart = np.subtract.outer(ours, theirs)
        apart *= apart
        apart += total
        total = apart
    return total


def _parts(points: np.ndarray, rows: np.ndarray) -> tuple:
    """(rows, centre, radius, halves) of the stations ``rows``, halved by place down to _ROWS."""
    mine = points[:, rows]
    centre = mine.mean(1)
    radius = np.sqrt(_square(centre, mine).max())
    if len(rows) <= _ROWS:
        return rows, centre, radius, ()
    order = rows[np.argsort(mine[np.ptp(mine, axis=1).argmax()], kind="stable")]
    return rows, centre, radius, tuple(_parts(points, half) for half in np.array_split(order, 2))


def _search(part: tuple, points: np.ndarray, known: np.ndarray, places: np.ndarray, near: np.ndarray, square: np.ndarray) -> None:
    """Fill in ``near`` and ``square``: the nearest ``known`` stations (at ``places``) of each
    station in ``part`` and their squared distance, the first of equally near ones first."""
    rows, centre, radius, halves = part
    k = near.shape[1]
    if len(known) > k + 1:
        # Each station has k others within this distance from the centre plus the radius.
        away = np.sqrt(_square(centre, places))
        close = np.flatnonzero(away <= np.partition(away, k)[k] + 2 * radius + 1e-9)
        known, places = known[close], places[:, close]
    for half in halves:
        _search(half, points, known, places, near, square)
    if not halves:
        apart, each = _square(points[:, rows], places), np.arange(len(rows))
        own = np.minimum(np.searchsorted(known, rows), len(known) - 1)
        apart[each, own] = np.where(known[own] == rows, np.inf, apart[each, own])
        for i in range(min(k, len(known))):
            best = apart.argmin(1)
            near[rows, i], square[rows, i] = known[best], apart[each, best]
            apart[each, best] = np.inf


def near_means(lat: np.ndarray, lon: np.ndarray, values: np.ndarray, k: int, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Number and mean of the ``k`` nearest known values of other stations, for
    ``values`` with a row per station, in id order, and a column per day."""
    phi, theta = np.radians(lat), np.radians(lon)
    points = np.stack([np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)])
    whole = _parts(points, np.arange(len(lat)))
    count, mean = np.zeros(values.shape, np.int32), np.full(values.shape, np.nan)
    for day, today in enumerate(values.T):
        known = np.flatnonzero(~np.isnan(today))
        if not len(known):
            continue
        near, square = np.zeros((len(lat), k), np.int64), np.full((len(lat), k), np.inf)
        _search(whole, points, known, points[:, known], near, square)
        found = np.isfinite(square)
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(np.where(found, square, 0)) / 2))
        weight = found / (1 + km) ** 2 if weighted else found.astype(float)
        count[:, day], total = found.sum(1), weight.sum(1)
        np.divide((weight * np.where(found, today[near], 0)).sum(1), total, out=mean[:, day], where=total > 0)
    return count, mean


def neighbour_means(rows: DataFrame, stations: DataFrame, period: Sequence[str], k: int = NEIGHBOURS, weighted: bool = False) -> DataFrame:
    """``rows`` of usable stations, one per station (id) and ``period``, with two arrays
    beside their array ``values``, which has an element per day of the period, NULL if
    unknown: ``n_neighbours`` and ``neighbour_mean``, the mean value of the ``k`` nearest other
    stations that have one on that day, NULL without any. With ``weighted`` each counts
    by 1 / (1 + km)^2. Distance ties go to the smallest id."""
    places = stations.where(usable_coordinates()).select(F.col("station_id").alias("id"), "lat", "lon")

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        lists = group["values"].combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(group), -1)
        count, mean = near_means(group["lat"].to_numpy(), group["lon"].to_numpy(), values, k, weighted)
        starts = pa.array(np.arange(len(group) + 1) * values.shape[1], pa.int32())
        of_days = lambda x: pa.ListArray.from_arrays(starts, x)
        group = group.drop_columns(["lat", "lon"]).append_column("n_neighbours", of_days(pa.array(count.ravel())))
        return group.append_column("neighbour_mean", of_days(pa.array(mean.ravel(), from_pandas=True)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    found = rows.join(broadcast_if_small(places), "id").select(*rows.columns, "lat", "lon").groupBy(*period)
    return found.applyInArrow(run, f"{kinds}, n_neighbours array<int>, neighbour_mean array<double>")


def breaks(values: np.ndarray, start: int = 0) -> list[tuple[int, float, float]]:
    """(position of the first value after it, statistic, shift) of every break:
    the strongest one splits the series, and both parts are examined anew."""
    n = len(values)
    if n < 2 * MIN_PART or values.min() == values.max():
        return []
    z = (values - values.mean()) / values.std(ddof=1)
    k = np.arange(MIN_PART, n - MIN_PART + 1)
    first, total = np.cumsum(z)[k - 1], z.sum()
    statistic = first**2 / k + (total - first) ** 2 / (n - k)
    best = int(statistic.argmax())
    if statistic[best] < MIN_STATISTIC:
        return []
    at = int(k[best])
    here = (start + at, float(statistic[best]), float(values[at:].mean() - values[:at].mean()))
    return [*breaks(values[:at], start), here, *breaks(values[at:], start + at)]


def break_points(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """(id, year, month, statistic, shift) of the months from which on a station's
    anomalies differ from its neighbours' by another amount than before."""
    monthly = climate.anomalies(readings).select("id", "year", "month", F.array("anomaly").alias("values"))
    against = neighbour_means(monthly, stations, ["year", "month"]).where(F.col("n_neighbours")[0] > 0)

    @F.pandas_udf("array<struct<at int, statistic double, shift double>>")
    def found(series: pd.Series) -> pd.Series:
        return series.map(lambda values: [dict(zip(("at", "statistic", "shift"), b)) for b in breaks(np.asarray(values, float))])

    # A station has one row per month.
    difference = F.col("values")[0] - F.col("neighbour_mean")[0]
    series = against.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("year", "month", difference.alias("difference")))).alias("months"))
    series = series.select("id", "months", F.explode(found("months.difference")).alias("b")).withColumn("first", F.get("months", F.col("b.at")))
    return series.select("id", "first.year", "first.month", "b.statistic", "b.shift")


def estimated_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """(id, date, observed_temp, n_neighbours, estimated_temp) for every date from a
    station's first to its last daily mean: its normal for the month plus its
    neighbours' departure from theirs.

    Days travel as one row per station and month and are unfolded at the end, as
    the missing ones outnumber the others."""
    usable = broadcast_if_small(stations.where(usable_coordinates()).select(F.col("station_id").alias("id")))
    reports = daily.dated(current_reports(readings.join(usable, "id"), ["year", "month", "day", "temp"])).withColumn("t", valid_value("temp"))
    means = reports.where("t is not null").groupBy("id", "date").agg(F.avg("t").alias("t"))
    day = F.struct(F.dayofmonth("date"), "t")
    known = means.groupBy("id", F.trunc("date", "month").alias("start")).agg(F.map_from_entries(F.collect_list(day)).alias("known"), F.min("date").alias("a"), F.max("date").alias("b"))
    # Each month with values also stands for those up to the station's next one.
    station = Window.partitionBy("id")
    following = F.lead("start").over(station.orderBy("start"))
    known = known.withColumns({"next": following, "first": F.min("a").over(station), "last": F.max("b").over(station)})
    until = F.coalesce(F.add_months("next", -1), "start")
    months = known.withColumn("at", F.explode(F.sequence("start", until, F.expr("interval 1 month"))))
    observed = F.transform(F.sequence(F.lit(1), F.dayofmonth(F.last_day("at"))), lambda d: F.when(F.col("at") == F.col("start"), F.try_element_at("known", d)))
    months = months.select("id", "at", F.month("at").alias("month"), "first", "last", observed.alias("observed"))
    rows = months.join(climate.climatology(readings).select("id", "month", "normal_temp"), ["id", "month"], "left")
    rows = rows.withColumn("values", F.transform("observed", lambda t: t - F.col("normal_temp"))).drop("month")
    found = neighbour_means(rows, stations, ["at"], weighted=True)
    days = found.select("id", "at", "first", "last", "normal_temp", F.posexplode(F.arrays_zip("observed", "n_neighbours", "neighbour_mean")).alias("by", "d"))
    days = days.withColumn("date", F.date_add("at", F.col("by"))).where("date between first and last")
    return days.select("id", "date", F.col("d.observed").alias("observed_temp"), "d.n_neighbours", (F.col("normal_temp") + F.col("d.neighbour_mean")).alias("estimated_temp"))
