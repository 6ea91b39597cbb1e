"""Per-station, per-local-day analyses of the current reports.

Sub-daily reports are first reduced to one row per (station, local day); the
yearly and monthly figures are then rolled up from those days. Both steps are
aggregations with map-side combining, and the day level bounds how many rows
any later window sees per station (at most one per calendar day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import days_in_month, local_date
from wxframe.functions.measures import valid_value
from wxframe.functions.precip import prcp_amount
from wxframe.operators.current import current_reports

EVENTS = ("fog", "rain", "snow", "hail", "thunder", "tornado")


def dated(df: DataFrame) -> DataFrame:
    """Add the delivered local ``date``; rows whose parts form no date are left out."""
    return df.withColumn("date", local_date("year", "month", "day")).where(F.col("date").isNotNull())


SUMMARY_COLUMNS = ["year", "month", "day", "temp", "dewp", "wdsp", "prcp"]


def daily_summary(readings: DataFrame) -> DataFrame:
    """One row per (station, local day) of the current reports: report count,
    valid temperature mean/min/max, valid dew-point mean, maximum valid wind
    speed and the total of readable precipitation amounts. The precipitation
    text is parsed before the version selection, so only fixed-width values
    travel through it."""
    parsed = readings.withColumn("prcp_amount", prcp_amount("prcp"))
    cols = [c for c in SUMMARY_COLUMNS if c != "prcp"] + ["prcp_amount"]
    return summarise_days(current_reports(parsed, cols))


def summarise_days(current: DataFrame) -> DataFrame:
    """``daily_summary`` of rows that are already current reports (with the
    ``prcp`` text or an already parsed ``prcp_amount``)."""
    cur = dated(current)
    t = valid_value("temp")
    amount = F.col("prcp_amount") if "prcp_amount" in current.columns else prcp_amount("prcp")
    return cur.groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.avg(t).alias("temp_mean"),
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.avg(valid_value("dewp")).alias("dewp_mean"),
        F.max(valid_value("wdsp")).alias("wdsp_max"),
        F.sum(amount).alias("prcp_total"),
    )


def daily_temperature(readings: DataFrame) -> DataFrame:
    """(id, year, month, date, n, t_sum, t_min, t_max) over valid temperatures
    of the current reports, one row per station and local day with a value."""
    cur = dated(current_reports(readings, ["year", "month", "day", "temp"]))
    t = valid_value("temp")
    return (
        cur.where(t.isNotNull())
        .groupBy("id", "year", "month", "date")
        .agg(
            F.count(t).alias("n"),
            F.sum(t).alias("t_sum"),
            F.min(t).alias("t_min"),
            F.max(t).alias("t_max"),
        )
    )


def frost_days(readings: DataFrame) -> DataFrame:
    """Per (station, year): days with a valid temperature and days whose minimum
    fell below 32 °F."""
    d = daily_temperature(readings)
    return d.groupBy("id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count(F.when(F.col("t_min") < 32.0, 1)).cast("int").alias("frost_days"),
    )


def hottest_day(readings: DataFrame) -> DataFrame:
    """Per (station, year): highest valid temperature, the earliest local day
    it was reached and on how many days."""
    d = daily_temperature(readings)
    w = Window.partitionBy("id", "year")
    at_max = d.withColumn("_ymax", F.max("t_max").over(w)).where(F.col("t_max") == F.col("_ymax"))
    return at_max.groupBy("id", "year").agg(
        F.max("t_max").alias("temp_max"),
        F.min("date").alias("hottest_date"),
        F.count(F.lit(1)).cast("int").alias("n_days_at_max"),
    )


def degree_days_monthly(readings: DataFrame, base: float = 65.0) -> DataFrame:
    """Heating and cooling degree days per (station, year, month) from daily
    mean temperatures against ``base`` °F."""
    d = daily_temperature(readings).withColumn("_mean", F.col("t_sum") / F.col("n"))
    return d.groupBy("id", "year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum(F.greatest(F.lit(0.0), F.lit(base) - F.col("_mean"))).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), F.col("_mean") - F.lit(base))).alias("cdd"),
    )


def rolling_mean(readings: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day mean of valid temperatures per station, for every
    local day with a valid value. The window runs over daily sums and counts,
    so its partitions hold one row per station-day."""
    d = daily_temperature(readings).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    return d.select(
        "id",
        "date",
        n.alias("n_obs_30d"),
        (F.sum("t_sum").over(w) / n).alias("temp_30d"),
    )


def weather_event_days(readings: DataFrame) -> DataFrame:
    """Per (station, year): days with any current report, and days with each of
    fog, rain, snow, hail, thunder and tornado flagged. A flag field that is
    not six 0/1 characters is ignored."""
    ok = F.col("frshtt").rlike(r"^[01]{6}\z")
    flagged = readings.withColumns(
        {f"_{e}": ok & (F.substring("frshtt", i + 1, 1) == "1") for i, e in enumerate(EVENTS)}
    )
    cur = dated(current_reports(flagged, ["year", "month", "day", *[f"_{e}" for e in EVENTS]]))
    flags = [F.max(F.when(F.col(f"_{e}"), 1).otherwise(0)).alias(e) for e in EVENTS]
    per_day = cur.groupBy("id", "year", "date").agg(*flags)
    return per_day.groupBy("id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *[F.sum(e).cast("int").alias(f"{e}_days") for e in EVENTS],
    )


def monthly_precipitation(readings: DataFrame) -> DataFrame:
    """Per (station, year, month) of current reports: report count, readable
    amounts, their total and the number of delivered days with rain."""
    parsed = readings.withColumn("prcp_amount", prcp_amount("prcp"))
    cur = current_reports(parsed, ["year", "month", "day", "prcp_amount"]).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    amount = F.col("prcp_amount")
    per_day = cur.groupBy("id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(amount).alias("n_ok"),
        F.sum(amount).alias("total"),
        F.max(amount).alias("wet"),
    )
    return per_day.groupBy("id", "year", "month").agg(
        F.sum("n").alias("n_reports"),
        F.sum("n_ok").alias("n_readable"),
        F.sum("total").alias("prcp_total"),
        F.count(F.when(F.col("day").isNotNull() & (F.col("wet") > 0), 1)).cast("int").alias("wet_days"),
    )


def month_coverage(readings: DataFrame) -> DataFrame:
    """Share of calendar days per (station, year, month) with at least one
    report, over all delivered rows with a valid local date."""
    days = (
        dated(readings.where(F.col("id").isNotNull()).select("id", "year", "month", "day"))
        .groupBy("id", "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = days.groupBy("id", "year", "month").agg(F.count(F.lit(1)).cast("int").alias("days_with_data"))
    dim = days_in_month("year", "month").cast("int")
    return out.select(
        "id",
        "year",
        "month",
        "days_with_data",
        dim.alias("days_in_month"),
        (F.col("days_with_data") / dim).alias("coverage"),
    )
