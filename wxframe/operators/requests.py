"""Users' statistic requests: validation, resubmission detection, demand and
answering them from the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.dates import utc_date
from wxframe.functions.measures import MEASURES
from wxframe.functions.precip import plain_number
from wxframe.functions.text import strip_ws
from wxframe.operators.joins import broadcast_if_small

STATISTICS = ("avg", "stdev", "least_squares")
GRAINS = ("year", "month")
FIRST_YEAR, LAST_YEAR = 1995, 2024
RESUBMIT_SECONDS = 300


def _measure_list():
    return F.array(*[F.lit(m) for m in MEASURES])


def normalised(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "station": strip_ws("station_id"),
            "col": F.lower(strip_ws("column_name")),
            "aux": F.lower(strip_ws("aux_column")),
        }
    )


def validate(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Requests with normalised ``station``, ``col``, ``aux`` and ``status``:
    the first rule broken, or 'ok'."""
    r = normalised(requests)
    known = broadcast_if_small(stations.select(F.col("station_id").alias("station"), F.lit(True).alias("_known")))
    r = r.join(known, "station", "left")
    measures = _measure_list()
    years = F.filter(F.coalesce(F.col("years"), F.array().cast("array<int>")), lambda y: y.isNotNull())
    in_range = F.exists(years, lambda y: y.between(FIRST_YEAR, LAST_YEAR))
    status = (
        F.when(F.col("station").isNull() | (F.col("station") == ""), "no_station")
        .when(F.col("_known").isNull(), "unknown_station")
        .when(~F.coalesce(F.array_contains(measures, F.col("col")), F.lit(False)), "bad_column")
        .when(~F.coalesce(F.col("statistic").isin(*STATISTICS), F.lit(False)), "bad_statistic")
        .when(~F.coalesce(F.col("grain").isin(*GRAINS), F.lit(False)), "bad_grain")
        .when(
            (F.col("statistic") == "least_squares")
            & (
                F.col("aux").isNull()
                | ~F.coalesce(F.array_contains(measures, F.col("aux")), F.lit(False))
                | (F.col("aux") == F.col("col"))
            ),
            "bad_aux",
        )
        .when(F.size(years) == 0, "no_years")
        .when(~in_range, "years_out_of_range")
        .otherwise("ok")
    )
    return r.withColumn("status", status).drop("_known")


def resubmissions(requests: DataFrame) -> DataFrame:
    """(request_id, original_id) for every request whose identical predecessor
    in its content group came at most 300 seconds earlier. The original is the
    nearest earlier request of the group that is not itself a resubmission.
    Content is compared as stored; NULL equals NULL."""
    content = ["station_id", "column_name", "statistic", "grain", "aux_column", "years"]
    w = Window.partitionBy(*content).orderBy("submitted_at", "request_id")
    gap = F.unix_micros("submitted_at") - F.lag(F.unix_micros("submitted_at")).over(w)
    r = requests.withColumn("_resub", F.coalesce(gap <= F.lit(RESUBMIT_SECONDS * 1_000_000), F.lit(False)))
    anchor = F.last(F.when(~F.col("_resub"), F.col("request_id")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return r.withColumn("original_id", anchor).where(F.col("_resub")).select("request_id", "original_id")


def demand(requests: DataFrame) -> DataFrame:
    """Requests per (submission month, station, measure), split by grain."""
    month = F.trunc(utc_date("submitted_at"), "month")
    return (
        requests.select(
            month.alias("submit_month"),
            strip_ws("station_id").alias("station"),
            F.lower(strip_ws("column_name")).alias("col"),
            "grain",
        )
        .groupBy("submit_month", "station", "col")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("grain") == "year", 1)).alias("n_year_grain"),
            F.count(F.when(F.col("grain") == "month", 1)).alias("n_month_grain"),
        )
    )


def _measure_columns(readings: DataFrame) -> dict[str, F.Column]:
    return {m: (plain_number(F.col(m)) if m == "prcp" else F.col(m).cast("double")) for m in MEASURES}


def answer(valid: DataFrame, readings: DataFrame) -> DataFrame:
    """Answers of valid mean and deviation requests, as the original jobs
    compute them (all delivered rows, markers averaged, NaN propagates).

    The readings are aggregated once per (station, year, month) and per
    (station, year) for every measure, restricted to the requested stations
    and years; each request then picks its rows from that small table. The
    cost does not grow with the number of requests, and a station named by
    many requests is not joined to the readings many times.
    """
    req = valid.where((F.col("status") == "ok") & F.col("statistic").isin("avg", "stdev"))
    req = req.select(
        "request_id", "station", "col", "statistic", "grain", F.explode(F.array_distinct(F.col("years"))).alias("y")
    ).where(F.col("y").isNotNull())
    wanted = broadcast_if_small(req.select(F.col("station").alias("id"), F.col("y").alias("year")).distinct())
    r = readings.join(wanted, ["id", "year"], "left_semi")
    cols = _measure_columns(readings)
    aggs = []
    for m, c in cols.items():
        aggs += [F.avg(c).alias(f"avg_{m}"), F.stddev_samp(c).alias(f"stdev_{m}")]
    per = r.groupingSets([["id", "year", "month"], ["id", "year"]], "id", "year", "month").agg(
        F.grouping_id().alias("_g"), *aggs
    )
    per = per.withColumn("grain", F.when(F.col("_g") == 0, "month").otherwise("year"))
    stacked = per.select(
        "id",
        "year",
        "month",
        "grain",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("col"), F.lit(s).alias("statistic"), F.col(f"{s}_{m}").alias("value"))
                    for m in MEASURES
                    for s in ("avg", "stdev")
                ]
            )
        ),
    )
    keyed = req.select("request_id", F.col("station").alias("id"), F.col("y").alias("year"), "col", "statistic", "grain")
    j = keyed.join(stacked, ["id", "year", "col", "statistic", "grain"], "inner")
    return j.select("request_id", "year", "month", "value")


def _valid_measure(m: str) -> F.Column:
    """A measure's valid value: NULL, NaN and missing markers removed; the
    precipitation text read as a readable amount."""
    from wxframe.functions.measures import valid_value
    from wxframe.functions.precip import prcp_amount

    return prcp_amount("prcp") if m == "prcp" else valid_value(m)


def answer_least_squares(valid: DataFrame, readings: DataFrame) -> DataFrame:
    """Least-squares lines for valid ``least_squares`` requests: the chosen
    measure regressed on the auxiliary measure per requested year (and month
    for the month grain), over the station's reports where both values are
    valid. Returns (request_id, year, month, n_pairs, slope, intercept);
    slope and intercept are NULL for fewer than two pairs or a constant
    auxiliary value.

    Only the (measure, auxiliary) pairs some request asks for are computed:
    that list is bounded by the measure list, so it is read on the driver to
    build one stacked projection. Each report is expanded once per requested
    pair, restricted to the requested stations and years, and aggregated with
    mergeable regression aggregates for both grains in one pass.
    """
    req = valid.where((F.col("status") == "ok") & (F.col("statistic") == "least_squares"))
    req = req.select("request_id", "station", "col", "aux", "grain", F.explode(F.array_distinct(F.col("years"))).alias("y")).where(
        F.col("y").isNotNull()
    )
    pairs = [(r.col, r.aux) for r in req.select("col", "aux").distinct().collect()]
    schema = "request_id bigint, year int, month int, n_pairs bigint, slope double, intercept double"
    if not pairs:
        return readings.sparkSession.createDataFrame([], schema)
    wanted = broadcast_if_small(req.select(F.col("station").alias("id"), F.col("y").alias("year")).distinct())
    r = readings.join(wanted, ["id", "year"], "left_semi")
    stacked = r.select(
        "id",
        "year",
        "month",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("col"), F.lit(a).alias("aux"), _valid_measure(c).alias("yv"), _valid_measure(a).alias("xv"))
                    for c, a in pairs
                ]
            )
        ),
    ).where(F.col("yv").isNotNull() & F.col("xv").isNotNull())
    fits = stacked.groupingSets(
        [["id", "year", "month", "col", "aux"], ["id", "year", "col", "aux"]], "id", "year", "month", "col", "aux"
    ).agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("yv", "xv").alias("slope"),
        F.regr_intercept("yv", "xv").alias("intercept"),
    )
    fits = fits.withColumn("grain", F.when(F.col("_g") == 0, "month").otherwise("year"))
    keyed = req.select("request_id", F.col("station").alias("id"), F.col("y").alias("year"), "col", "aux", "grain")
    j = keyed.join(fits, ["id", "year", "col", "aux", "grain"], "inner")
    return j.select("request_id", "year", "month", "n_pairs", "slope", "intercept")
