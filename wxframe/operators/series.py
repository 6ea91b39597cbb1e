"""Monthly temperature series: gap-free per station, spliced per site, averaged
worldwide; and how published yearly means have been revised since.

All of them start from per-(station, month) or per-(station, year) aggregates,
so windows only see one row per station and calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import month_start, utc_date
from wxframe.functions.geo import usable_coordinates
from wxframe.functions.measures import valid_value
from wxframe.operators.climate import anomalies, monthly_means, valid_temps
from wxframe.operators.joins import broadcast_if_small
from wxframe.operators.spatial import colocated_groups


def complete_series(readings: DataFrame) -> DataFrame:
    """(id, year, month, temp, filled): every calendar month from a station's
    first to its last monthly mean; missing ones hold the station's normal for
    that calendar month (NULL without one)."""
    number = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    means = monthly_means(readings).where(F.col("month").between(1, 12)).select("id", number, "month", "monthly_mean")
    station = Window.partitionBy("id")
    normals = F.array(*[F.avg(F.when(F.col("month") == m, F.col("monthly_mean"))).over(station) for m in range(1, 13)])
    # Each mean also stands for the months missing before the next one.
    following = F.coalesce(F.lead("at").over(station.orderBy("at")), F.col("at") + 1)
    spans = means.select("id", "at", "monthly_mean", normals.alias("normals"), following.alias("next"))
    months = spans.select("id", "monthly_mean", "normals", F.col("at").alias("first"), F.explode(F.sequence("at", F.col("next") - 1)).alias("at"))
    filled = F.col("at") != F.col("first")
    month = F.pmod("at", F.lit(12))
    return months.select(
        "id",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (month + 1).cast("int").alias("month"),
        F.when(filled, F.get("normals", month)).otherwise(F.col("monthly_mean")).alias("temp"),
        filled.alias("filled"),
    )


def site_series(readings: DataFrame, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """One monthly series per site, a group of stations within ``radius_km`` of
    each other (chains count). Every month is taken whole from the station with
    most valid reports in it, the smallest code on ties; stations without usable
    coordinates are sites of their own."""
    groups = colocated_groups(stations.sparkSession, stations, radius_km).select("station_id", "group_id")
    sites = stations.select("station_id").join(groups, "station_id", "left")
    sites = sites.select(F.col("station_id").alias("id"), F.coalesce("group_id", "station_id").alias("site_id"))
    months = valid_temps(readings, ("year", "month")).groupBy("id", "year", "month").agg(F.count("t").alias("n"), F.avg("t").alias("mean"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "id", "mean")).alias("best")
    per_site = months.join(sites, "id").groupBy("site_id", "year", "month").agg(best, F.count(F.lit(1)).cast("int").alias("n_stations"))
    return per_site.select(
        "site_id",
        "year",
        "month",
        F.col("best.id").alias("station_id"),
        (-F.col("best.less")).alias("n_valid"),
        F.col("best.mean").alias("temp_mean"),
        "n_stations",
    )


def global_index(readings: DataFrame, stations: DataFrame, degrees: int = 5) -> DataFrame:
    """(year, n_stations, n_months, anomaly): the worldwide monthly anomaly,
    averaged over the year. Stations are averaged within cells of ``degrees``
    first and cells weigh by their area, so dense networks don't dominate."""
    row = F.least(F.floor(F.col("lat") / degrees), F.lit(90 // degrees - 1))
    column = F.floor(F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")) / degrees)
    cells = stations.where(usable_coordinates()).select(F.col("station_id").alias("id"), row.alias("row"), column.alias("column"))
    found = anomalies(readings).join(broadcast_if_small(cells), "id")
    # A station counts once a year, in its first month.
    first = F.when(F.col("month") == F.min("month").over(Window.partitionBy("id", "year")), 1).otherwise(0)
    per_cell = found.withColumn("new", first).groupBy("year", "month", "row", "column").agg(F.avg("anomaly").alias("anomaly"), F.sum("new").alias("new"))
    area = F.cos(F.radians((F.col("row") + 0.5) * degrees))
    per_month = per_cell.groupBy("year", "month").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"), F.sum("new").alias("new"))
    return per_month.groupBy("year").agg(
        F.sum("new").alias("n_stations"), F.count(F.lit(1)).cast("int").alias("n_months"), F.avg("anomaly").alias("anomaly")
    )


def yearly_mean_revisions(readings: DataFrame) -> DataFrame:
    """Each station's yearly mean temperature as known on 1 February of the next
    year (UTC), as known now, and the difference.

    A version of a report counts in a state when it had arrived by then and no
    later version had; both states come from one pass over the versions.
    """
    versions = readings.where(F.col("id").isNotNull()).select("id", "observed_at", "ingested_at", "year", "temp")
    later = F.lead("ingested_at").over(Window.partitionBy("id", "observed_at").orderBy("ingested_at", "year", "temp"))
    cutoff = month_start(F.col("year") + 1, F.lit(2))
    known = lambda c: F.coalesce(utc_date(c) < cutoff, F.lit(False))
    states = versions.withColumn("later", later).select(
        "id", "year", valid_value("temp").alias("t"), (known("ingested_at") & ~known("later")).alias("first"), F.col("later").isNull().alias("final")
    )
    counted = states.where(F.col("year").isNotNull() & F.col("t").isNotNull() & (F.col("first") | F.col("final")))
    first, final = F.when(F.col("first"), F.col("t")), F.when(F.col("final"), F.col("t"))
    means = counted.groupBy("id", "year").agg(
        F.count(first).alias("n_first"), F.count(final).alias("n_final"), F.avg(first).alias("first_mean"), F.avg(final).alias("final_mean")
    )
    return means.withColumn("revision", F.col("final_mean") - F.col("first_mean"))
