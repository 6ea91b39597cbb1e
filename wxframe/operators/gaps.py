"""Silences between consecutive reports of a station.

A window over all of a station's report times would put a station with a
large share of all reports into one task. The gaps are therefore found in
two bounded steps: within each (station, UTC day) a window over that day's
times, and between days a window over one summary row per (station, day)
with its first and last time. A station has at most one row per calendar day
at the second step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import utc_date
from wxframe.session import group_unions_afresh

_SECONDS_PER_DAY = 86_400.0


def _times(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("id").isNotNull())
        .select("id", "observed_at")
        .groupBy("id", "observed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("id", "observed_at", utc_date("observed_at").alias("_day"))
    )


def _gap_seconds(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def _day_summaries(times: DataFrame) -> DataFrame:
    return times.groupBy("id", "_day").agg(
        F.min("observed_at").alias("_first"),
        F.max("observed_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )


def _between_days(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy("_day")
    return days.select(
        "id",
        F.lag("_last").over(w).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())


def _within_days(times: DataFrame) -> DataFrame:
    w = Window.partitionBy("id", "_day").orderBy("observed_at")
    return times.select(
        "id",
        F.lag("observed_at").over(w).alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())


def reporting_gaps(readings: DataFrame, min_days: float = 30.0) -> DataFrame:
    """Every silence longer than ``min_days`` between consecutive distinct
    report times of a station. Such a gap always spans a day boundary, so only
    the per-day summaries are windowed."""
    days = _day_summaries(_times(readings))
    g = _between_days(days).withColumn("_s", _gap_seconds("gap_start", "gap_end"))
    return g.where(F.col("_s") > F.lit(min_days * _SECONDS_PER_DAY)).select(
        "id", "gap_start", "gap_end", (F.col("_s") / F.lit(_SECONDS_PER_DAY)).alias("gap_days")
    )


def longest_gap(readings: DataFrame) -> DataFrame:
    """The longest silence per station with at least two distinct report times;
    ties go to the earliest start. Also the station's number of distinct times."""
    group_unions_afresh(readings.sparkSession)
    times = _times(readings)
    days = _day_summaries(times)
    gaps = _between_days(days).unionByName(_within_days(times))
    gaps = gaps.withColumn("_s", _gap_seconds("gap_start", "gap_end"))
    best = gaps.groupBy("id").agg(
        F.max(F.struct(F.col("_s"), F.negative(F.unix_micros("gap_start")).alias("_neg"), "gap_start", "gap_end")).alias("_b")
    )
    counts = days.groupBy("id").agg(F.sum("_n").alias("n_times"))
    return best.join(counts, "id", "inner").select(
        "id",
        F.col("_b.gap_start").alias("gap_start"),
        F.col("_b.gap_end").alias("gap_end"),
        (F.col("_b._s") / F.lit(_SECONDS_PER_DAY)).alias("gap_days"),
        "n_times",
    )
