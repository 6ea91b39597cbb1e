"""Figures for publication: rain to be expected once in many years, and monthly
bulletins per world region.

Both start from daily or monthly figures per station, so reports are combined
before the shuffle and every later window holds one row per year.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.precip import prcp_amount
from wxframe.operators.climate import anomalies
from wxframe.operators.current import current_reports
from wxframe.operators.daily import dated
from wxframe.operators.joins import broadcast_if_small
from wxframe.operators.registry import station_countries

EULER_GAMMA = 0.5772156649
# °F below which two temperatures count as equal.
SAME_TEMP = "0.000001D"


def return_levels(readings: DataFrame, periods: tuple[int, ...] = (10, 50), min_years: int = 10) -> DataFrame:
    """(id, n_years, mean_max, level_<period>...): the daily rainfall, in inches,
    that a station reaches once in each of ``periods`` years.

    A Gumbel distribution is fitted to the yearly maxima by their mean and
    sample deviation. Years without a readable amount are left out, as are
    stations with fewer than ``min_years`` years."""
    parsed = readings.withColumn("prcp_amount", prcp_amount("prcp"))
    days = dated(current_reports(parsed, ["year", "month", "day", "prcp_amount"])).where(F.col("prcp_amount").isNotNull())
    totals = days.groupBy("id", "date").agg(F.sum("prcp_amount").alias("total"))
    maxima = totals.groupBy("id", F.year("date").alias("year")).agg(F.max("total").alias("most"))
    fit = maxima.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("n_years"), F.avg("most").alias("mean_max"), F.stddev_samp("most").alias("s"))
    levels = []
    for years in periods:
        deviations = -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(-math.log(1 - 1 / years)))
        levels.append((F.col("mean_max") + F.lit(deviations) * F.col("s")).alias(f"level_{years}"))
    return fit.where(F.col("n_years") >= min_years).select("id", "n_years", "mean_max", *levels)


def station_regions(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """(id, region) of the stations whose country is known."""
    regions = countries.select(F.col("code").alias("country"), "region")
    known = station_countries(stations, countries).join(broadcast_if_small(regions), "country")
    return known.select(F.col("station_id").alias("id"), "region").distinct()


def regional_bulletin(readings: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """(region, year, month, n_stations, anomaly, n_years, warm_rank,
    n_record_warm, n_record_cold): how far each month was from normal, its place
    among the same months of all years, and the stations that had their warmest or
    coldest such month. A station needs a second year to set a record."""
    # The frames reach a little past the row itself, so equal means share a record and none sets one.
    months = "OVER (PARTITION BY id, month ORDER BY monthly_mean RANGE BETWEEN"
    n_years = "count(1) OVER (PARTITION BY id, month) > 1"
    warmest = F.expr(f"count(1) {months} {SAME_TEMP} PRECEDING AND UNBOUNDED FOLLOWING) = 1 AND {n_years}")
    coldest = F.expr(f"count(1) {months} UNBOUNDED PRECEDING AND {SAME_TEMP} FOLLOWING) = 1 AND {n_years}")
    own = anomalies(readings).withColumns({"warmest": warmest, "coldest": coldest})
    regional = own.join(broadcast_if_small(station_regions(stations, countries)), "id")
    rows = regional.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("anomaly").alias("anomaly"),
        F.count_if("warmest").alias("n_record_warm"),
        F.count_if("coldest").alias("n_record_cold"),
    )
    warmer = F.expr(f"count(1) OVER (PARTITION BY region, month ORDER BY anomaly DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_TEMP} PRECEDING)")
    all_years = F.expr("count(1) OVER (PARTITION BY region, month)")
    return rows.select(
        "region", "year", "month", "n_stations", "anomaly", all_years.cast("int").alias("n_years"), (warmer + 1).cast("int").alias("warm_rank"), "n_record_warm", "n_record_cold"
    )
