"""Climate summaries of the current reports: yearly and monthly means, normals,
anomalies, trends, rankings and spatial aggregates.

Everything starts from per-(station, year) or per-(station, year, month)
partial sums, so the raw reports are shuffled once, pre-combined map-side;
windows and joins then run over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.geo import usable_coordinates
from wxframe.functions.measures import exact_mean, valid_value
from wxframe.operators.current import current_reports
from wxframe.operators.joins import broadcast_if_small
from wxframe.operators.registry import station_countries
from wxframe.operators.topk import rank_with_ties


def valid_temps(
    readings: DataFrame, keys: tuple[str, ...] = ("year",), non_null: tuple[str, ...] | None = None
) -> DataFrame:
    """(id, *keys, t) for current reports with a valid temperature; rows with a
    NULL in any of ``non_null`` (all keys by default) are left out, other NULL
    keys form their own groups."""
    cur = current_reports(readings, [*keys, "temp"])
    t = valid_value("temp")
    cond = t.isNotNull()
    for k in keys if non_null is None else non_null:
        cond = cond & F.col(k).isNotNull()
    return cur.where(cond).select("id", *keys, t.alias("t"))


def yearly_sums(readings: DataFrame, non_null: tuple[str, ...] = ("year",)) -> DataFrame:
    """(id, year, n, t_sum): count and sum of valid temperatures."""
    v = valid_temps(readings, non_null=non_null)
    return v.groupBy("id", "year").agg(F.count("t").alias("n"), F.sum("t").alias("t_sum"))


def yearly_means(readings: DataFrame, non_null: tuple[str, ...] = ()) -> DataFrame:
    """(id, year, yearly_mean) over valid temperatures of the current reports,
    by delivered year (a NULL year is its own group unless excluded). The
    mean is order-independent (``exact_mean``), so stations ranked on it tie
    exactly when their means are equal."""
    return valid_temps(readings, non_null=non_null).groupBy("id", "year").agg(exact_mean("t").alias("yearly_mean"))


def monthly_means(readings: DataFrame) -> DataFrame:
    """(id, year, month, monthly_mean); year-months without a valid value drop out."""
    return valid_temps(readings, ("year", "month")).groupBy("id", "year", "month").agg(F.avg("t").alias("monthly_mean"))


def climatology(readings: DataFrame) -> DataFrame:
    """Normal temperature per (station, calendar month): the unweighted mean of
    its monthly means over the years."""
    return monthly_means(readings).groupBy("id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.avg("monthly_mean").alias("normal_temp"),
    )


def anomalies(readings: DataFrame) -> DataFrame:
    """Each monthly mean against the station's normal for that calendar month.
    The normal is a window average over (station, month), at most one row per
    year, so no join is needed."""
    m = monthly_means(readings)
    normal = F.avg("monthly_mean").over(Window.partitionBy("id", "month"))
    return m.select(
        "id",
        "year",
        "month",
        "monthly_mean",
        normal.alias("normal_temp"),
        (F.col("monthly_mean") - normal).alias("anomaly"),
    )


def year_over_year(readings: DataFrame) -> DataFrame:
    """Yearly mean against the same station's mean of the previous calendar year."""
    y = yearly_means(readings)
    w = Window.partitionBy("id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("yearly_mean").over(w))
    return y.select("id", "year", "yearly_mean", prev.alias("prev_mean")).withColumn(
        "change", F.col("yearly_mean") - F.col("prev_mean")
    )


def warming_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope of each station's yearly mean against the year."""
    y = yearly_means(readings, non_null=("year",))
    return (
        y.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("yearly_mean", F.col("year").cast("double")).alias("slope_per_year"),
        )
        .where(F.col("n_years") >= 2)
    )


def hottest_stations(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest stations of each year by yearly mean, ties at the cut included."""
    y = yearly_means(readings)
    ranked = rank_with_ties(y, "yearly_mean", k, partition_by=["year"])
    return ranked.select("year", "id", "yearly_mean", "rank")


def country_yearly_mean(readings: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean valid temperature per (country, year) over all values of its
    registered stations (not a mean of station means)."""
    sums = yearly_sums(readings)
    sc = broadcast_if_small(station_countries(stations, countries).select(F.col("station_id").alias("id"), "country"))
    joined = sums.join(sc, "id", "inner")
    return joined.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n").alias("n_obs"),
        (F.sum("t_sum") / F.sum("n")).alias("mean_temp"),
    )


def rank_in_country(readings: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations ranked within (country, year) by yearly mean, warmest first;
    ties share a rank and the next rank skips."""
    y = yearly_means(readings)
    sc = broadcast_if_small(station_countries(stations, countries).select(F.col("station_id").alias("id"), "country"))
    j = y.join(sc, "id", "inner")
    w = Window.partitionBy("country", "year")
    return j.select(
        "country",
        "year",
        F.col("id").alias("station_id"),
        "yearly_mean",
        F.rank().over(w.orderBy(F.col("yearly_mean").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_ranked"),
    )


def grid_cell_yearly_mean(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean valid temperature per one-degree (lat, lon) cell and year over
    registered stations with usable coordinates."""
    sums = yearly_sums(readings, non_null=())
    cells = stations.where(usable_coordinates()).select(
        F.col("station_id").alias("id"),
        F.floor("lat").cast("int").alias("cell_lat"),
        F.floor("lon").cast("int").alias("cell_lon"),
    )
    j = sums.join(broadcast_if_small(cells), "id", "inner")
    return j.groupBy("cell_lat", "cell_lon", "year").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n").alias("n_obs"),
        (F.sum("t_sum") / F.sum("n")).alias("mean_temp"),
    )
