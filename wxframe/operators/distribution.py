"""Distribution statistics: exact medians, approximate percentiles and
approximate distinct counts, all as mergeable aggregates.

* ``percentile`` (exact) keeps a value -> count map per group; a group's size
  is bounded by the distinct temperatures (one decimal), not by its rows.
* ``percentile_approx`` keeps a Greenwald-Khanna summary of bounded size.
* ``hll_sketch_agg`` keeps an HLL sketch whose small-cardinality modes count
  exactly, so small groups are exact and large ones are within a few percent.
All three combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import utc_date
from wxframe.functions.text import split_words
from wxframe.functions.measures import valid_value
from wxframe.operators.climate import valid_temps
from wxframe.operators.current import current_reports

PERCENTILE_ACCURACY = 1_000
HLL_LG_K = 12


def temp_percentiles(readings: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperature per
    (station, year); rank error at most 1/``PERCENTILE_ACCURACY`` of n."""
    t = valid_temps(readings)
    p = F.percentile_approx("t", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        t.groupBy("id", "year")
        .agg(F.count("t").alias("n_valid"), p.alias("_p"))
        .select("id", "year", "n_valid", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])
    )


def monthly_median(readings: DataFrame) -> DataFrame:
    """Exact median of valid temperature per (station, year, month); the mean of
    the two middle values when the count is even."""
    t = valid_temps(readings, ("year", "month"))
    return t.groupBy("id", "year", "month").agg(
        F.count("t").alias("n_valid"),
        F.percentile("t", 0.5).alias("median_temp"),
    )


def approx_distinct(col, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def stations_per_day(readings: DataFrame) -> DataFrame:
    """Per UTC day of observation: rows (exact) and distinct station codes
    (approximate, exact for small counts)."""
    r = readings.where(F.col("id").isNotNull()).select(utc_date("observed_at").alias("obs_date"), "id")
    return r.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct(F.col("id")).alias("n_stations"),
    )


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Per notes file: word occurrences (exact) and distinct words (approximate)."""
    words = lines.select("file_name", F.explode_outer(split_words("value")).alias("word"))
    return words.groupBy("file_name").agg(
        F.count("word").alias("n_words"),
        approx_distinct(F.col("word")).alias("n_distinct"),
    )


def reporting_latency(readings: DataFrame) -> DataFrame:
    """Median and 95th percentile of the hours between observation and arrival
    per (station, year, month), interpolated between neighbouring rows.

    Lags are nearly all different, so the rows are ranked by a window, which
    spills to disk, instead of gathering a month's lags in memory.
    """
    keys = ["id", "year", "month"]
    lag = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) / F.lit(3.6e9)
    month = Window.partitionBy(*keys)
    ranked = readings.dropna(subset=keys).select(*keys, lag.alias("lag"))
    ranked = ranked.withColumns({"at": F.row_number().over(month.orderBy("lag")), "n": F.count(F.lit(1)).over(month)})

    def percentile(q: float):
        place = 1 + F.lit(q) * (F.col("n") - 1)
        below = F.max(F.when(F.col("at") == F.floor(place), F.col("lag")))
        above = F.max(F.when(F.col("at") == F.ceil(place), F.col("lag")))
        return below + (above - below) * F.max(place - F.floor(place))

    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), percentile(0.5).alias("median_lag_hours"), percentile(0.95).alias("p95_lag_hours")
    )


def suspect_temperatures(readings: DataFrame, min_reports: int = 10, deviations: float = 5.0, tolerance: float = 0.01) -> DataFrame:
    """Current reports whose temperature lies more than ``deviations`` median
    absolute deviations from the station's median for the calendar month.

    Medians come from counts per distinct temperature; only the few suspect
    temperatures are joined back to the reports.
    """
    t = valid_value("temp")
    reports = current_reports(readings, ["month", "temp"]).where(F.col("month").isNotNull() & t.isNotNull()).select("id", "observed_at", "month", "temp")
    month = Window.partitionBy("id", "month")
    counts = reports.groupBy("id", "month", "temp").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumns({"median_temp": F.percentile("temp", 0.5, F.col("n")).over(month), "n_month": F.sum("n").over(month)})
    distance = F.abs(F.col("temp") - F.col("median_temp"))
    counts = counts.withColumn("distance", distance).withColumn("mad", F.percentile("distance", 0.5, F.col("n")).over(month))
    odd = (F.col("n_month") >= min_reports) & (F.col("mad") > 0) & (F.col("distance") > deviations * F.col("mad") + tolerance)
    suspects = counts.where(odd).select("id", "month", "temp", "median_temp", "mad")
    return reports.join(suspects, ["id", "month", "temp"]).select("id", "observed_at", "month", "temp", "median_temp", "mad")
