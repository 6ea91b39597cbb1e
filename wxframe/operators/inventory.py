"""The station inventory: claimed report counts per station, year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.schema import MONTH_COLUMNS


def unpivot(inventory: DataFrame) -> DataFrame:
    """Twelve rows per inventory row, months 1..12 in calendar order, with the
    month's claimed count unchanged (NULL and -1 kept). A generator inside the
    projection: no shuffle."""
    months = F.array(
        *[F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("n_claimed")) for i, m in enumerate(MONTH_COLUMNS)]
    )
    return inventory.select(
        F.concat(F.col("usaf"), F.col("wban")).alias("station_id"),
        "year",
        F.inline(months),
    )


def reconcile(inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Claimed against delivered report counts per (station, year, month).

    Claimed: the greatest non-negative count among the inventory lines of a
    station-year. Delivered: distinct (station, observation time) per
    delivered year and month. Full outer join of both sides.
    """
    claimed = (
        unpivot(inventory)
        .groupBy("station_id", "year", "month")
        .agg(F.max(F.when(F.col("n_claimed") >= 0, F.col("n_claimed"))).alias("n_claimed"))
    )
    distinct_times = (
        readings.where(F.col("id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy(F.col("id").alias("station_id"), "year", "month", "observed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    actual = distinct_times.groupBy("station_id", "year", "month").agg(F.count(F.lit(1)).alias("n_actual"))
    j = claimed.join(actual, ["station_id", "year", "month"], "full_outer")
    n_actual = F.coalesce(F.col("n_actual"), F.lit(0)).cast("long")
    return j.select(
        "station_id",
        "year",
        "month",
        F.col("n_claimed").cast("int").alias("n_claimed"),
        n_actual.alias("n_actual"),
        (n_actual - F.col("n_claimed")).alias("diff"),
    )
