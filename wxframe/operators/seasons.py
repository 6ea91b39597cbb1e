"""The yearly course of a station's temperatures: trend and cycle, and runs of
days that are hot for the time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import utc_date
from wxframe.functions.measures import valid_value
from wxframe.operators import daily
from wxframe.operators.current import current_reports

YEAR_SECONDS = 365.25 * 86_400
NEAR_DAYS, MIN_RUN = 7, 3


def seasonal_cycle(readings: DataFrame) -> DataFrame:
    """(id, n_obs, level, trend_per_year, cycle_cos, cycle_sin, amplitude) of
    stations with reports in all calendar months.

    Least squares on 1, t, cos and sin need the sums of their products only, so
    reports are combined before the shuffle, and the four equations of a station are
    solved by elimination."""
    t = (F.unix_micros("observed_at") / 1e6 - 946_684_800) / YEAR_SECONDS
    rows = current_reports(readings, ["temp"]).select("id", valid_value("temp").alias("y"), t.alias("t"), F.month(utc_date("observed_at")).alias("month")).where("y is not null")
    terms = [F.lit(1.0), F.col("t"), F.cos(2 * F.pi() * F.col("t")), F.sin(2 * F.pi() * F.col("t"))]
    sums = {f"a{i}{j}": F.sum(terms[i] * terms[j]) for i in range(4) for j in range(i, 4)} | {f"a{i}4": F.sum(terms[i] * F.col("y")) for i in range(4)}
    fit = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_obs"), F.bit_or(F.pow(F.lit(2), F.col("month")).cast("int")).alias("months"), *[c.alias(n) for n, c in sums.items()])
    fit = fit.where(F.bit_count("months") == 12)
    for k in range(3):  # the matrix stays symmetric below row k
        fit = fit.withColumns({f"a{i}{j}": F.col(f"a{i}{j}") - F.col(f"a{k}{i}") * F.col(f"a{k}{j}") / F.nullif(f"a{k}{k}", F.lit(0.0)) for i in range(k + 1, 4) for j in range(i, 5)})
    for i in range(3, -1, -1):
        rest = sum((F.col(f"a{i}{j}") * F.col(f"b{j}") for j in range(i + 1, 4)), F.lit(0.0))
        fit = fit.withColumn(f"b{i}", (F.col(f"a{i}4") - rest) / F.nullif(f"a{i}{i}", F.lit(0.0)))
    names = {"b0": "level", "b1": "trend_per_year", "b2": "cycle_cos", "b3": "cycle_sin"}
    return fit.select("id", "n_obs", *[F.col(b).alias(n) for b, n in names.items()], F.sqrt(F.col("b2") * F.col("b2") + F.col("b3") * F.col("b3")).alias("amplitude"))


def heat_waves(readings: DataFrame) -> DataFrame:
    """(id, start_date, end_date, n_days, peak_temp) of runs of MIN_RUN or more
    days above the 90th percentile of the station's daily maxima within NEAR_DAYS
    days of the year. 29 February counts as the 28th.

    Everything after the daily maxima happens within a station, so these move once."""
    reports = daily.dated(current_reports(readings, ["year", "month", "day", "temp"])).withColumn("high", valid_value("temp"))
    days = reports.where("high is not null").groupBy("id", "date").agg(F.max("high").alias("high")).repartition("id")
    leap = F.dayofyear(F.last_day(F.make_date(F.year("date"), F.lit(12), F.lit(1)))) == 366
    days = days.withColumn("day", F.dayofyear("date") - F.when(leap & (F.dayofyear("date") >= 60), 1).otherwise(0))
    # One row per calendar day; those at either end of the year also stand beyond the other.
    yearly = days.groupBy("id", "day").agg(F.collect_list(F.struct("date", "high")).alias("days"))
    beyond = F.when(F.col("day") <= NEAR_DAYS, 365).when(F.col("day") > 365 - NEAR_DAYS, -365)
    yearly = yearly.withColumn("by", F.explode(F.array_compact(F.array(F.lit(0), beyond)))).withColumn("at", F.col("day") + F.col("by"))
    around = Window.partitionBy("id").orderBy("at").rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    # 15 values per year of the record.
    yearly = yearly.withColumn("highs", F.flatten(F.collect_list("days.high").over(around))).where("by = 0")
    usual = F.get(F.sort_array("highs"), F.floor((9 * F.size("highs") + 9) / 10).cast("int") - 1)
    hot = yearly.select("id", usual.alias("usual"), F.inline("days")).where("high > usual")
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("id").orderBy("date")))
    found = hot.withColumn("run", run).groupBy("id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days"), F.max("high").alias("peak_temp")
    )
    return found.where(F.col("n_days") >= MIN_RUN).drop("run")
