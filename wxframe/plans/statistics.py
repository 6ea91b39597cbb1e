"""The statistic jobs: per-station means and deviations stored in results
tables, the feature table, and summaries for publishing."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxframe.operators import features as feat
from wxframe.operators import stats
from wxframe.operators.registry import station_details
from wxframe.session import new_location
from wxframe.sinks.files import append_table, replace_partitions
from wxframe.sinks.keyed import add_batch, read_newest
from wxframe.sources.files import read_columns, read_csv, read_observations
from wxframe.sources.tables import read_table

logger = logging.getLogger(__name__)

RESULT_KEYS = ("measure", "statistic", "grain", "year", "month", "inventoryId")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def load_observations(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """All listed observation files as one table; a missing path fails.
    ``schema`` declares the columns of headered CSV files other than station
    reports; it must name the station ``id``, ``year`` and, for monthly
    statistics, ``month``, in any case."""
    if schema is not None:
        own = read_csv(spark, paths, schema)
        return own.toDF(*[c.lower() if c.lower() in ("id", "year", "month") else c for c in own.columns])
    if fmt == "parquet":
        if isinstance(paths, str):
            paths = [paths]
        if not paths:
            raise ValueError("no input paths given")
        return spark.read.parquet(*paths)
    return read_observations(spark, paths, fmt)


def run_period_statistic(
    spark: SparkSession,
    paths: str | Sequence[str],
    measure: str,
    stat: str,
    grain: str,
    results_target: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    results_fmt: str = "parquet",
    **results_options: str,
) -> DataFrame:
    """Compute ``stat`` of ``measure`` per station and ``grain`` over the listed
    observation files and append the rows, in period order, to the results
    table at ``results_target``, written by Spark's ``results_fmt`` writer with
    ``results_options``; several jobs may add to one table. ``schema`` declares
    CSV files with columns of their own. Returns the rows as computed. Unknown
    measures, statistics or grains and unreadable input raise."""
    obs = load_observations(spark, paths, fmt, schema)
    result = stats.period_stat(obs, measure, stat, grain)
    append_table(result, results_target, results_fmt, **results_options)
    return result


def _own_columns(spark: SparkSession, paths: str | Sequence[str], periods: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Station id, periods and measures of any headered CSV files; unreadable numbers are NULL."""
    text = read_columns(spark, paths, ["id", *periods, *measures])
    number = lambda c, kind: F.col(f"`{c}`").try_cast(kind).alias(c)
    return text.select("id", *[number(c, "int") for c in periods], *[number(c, "double") for c in measures])


def file_statistics(
    spark: SparkSession,
    paths: str | Sequence[str],
    measure: str,
    averages_target: str,
    deviations_target: str,
    grains: Sequence[str] = ("year", "month"),
    results_fmt: str = "parquet",
    **results_options: str,
) -> DataFrame:
    """The mean and deviation jobs over any headered CSV files with the columns
    id, year, (for monthly statistics) month and ``measure``.

    Yearly rows (month NULL) and monthly rows are appended to one table per
    statistic at the two targets, in the format the caller chooses. Returns both
    tables as (statistic, year, month, inventoryId, value).
    """
    obs = _own_columns(spark, paths, ["year", *(["month"] if "month" in grains else [])], [measure])
    tables = []
    for stat, target in (("avg", averages_target), ("stdev", deviations_target)):
        for grain in grains:
            append_table(_result_rows(obs, measure, stat, grain).select("year", "month", "inventoryId", "value"), target, results_fmt, **results_options)
        written = spark.read.format(results_fmt).options(**results_options).schema("year int, month int, inventoryId string, value double").load(target)
        tables.append(written.select(F.lit(stat).alias("statistic"), "year", "month", "inventoryId", "value"))
    return tables[0].unionByName(tables[1])


def predicted_averages(spark: SparkSession, data_dir: str, measure: str = "temp", aux: str = "dewp", target: str | None = None) -> DataFrame:
    """Predict each station's means of ``measure`` per ``aux`` value from earlier
    years, append them to the table at ``target`` (a new one by default) and
    return that table."""
    target = target or new_location(spark, "predicted_averages")
    append_table(feat.predicted_means(_readings(spark, data_dir), measure, aux), target)
    return spark.read.parquet(target)


def _stat_job(spark: SparkSession, data_dir: str, measure: str, stat: str, grain: str) -> DataFrame:
    target = new_location(spark, "averages" if stat == "avg" else "stdev")
    run_period_statistic(spark, f"{data_dir}/readings.parquet", measure, stat, grain, target)
    order = [F.col(c).asc_nulls_first() for c in stats.GRAINS[grain]]
    return spark.read.parquet(target).orderBy(*order)


def station_yearly_mean(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Mean of ``measure`` per station and year, appended to an averages table."""
    return _stat_job(spark, data_dir, measure, "avg", "year")


def station_monthly_mean(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Mean of ``measure`` per station, year and month, appended to an averages table."""
    return _stat_job(spark, data_dir, measure, "avg", "month")


def station_yearly_stdev(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Sample standard deviation per station and year, appended to a stdev table."""
    return _stat_job(spark, data_dir, measure, "stdev", "year")


def station_monthly_stdev(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Sample standard deviation per station, year and month, appended to a stdev table."""
    return _stat_job(spark, data_dir, measure, "stdev", "month")


def text_measure_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean per station of the precipitation text, read as a plain
    number; unreadable text counts as missing."""
    return stats.period_stat(_readings(spark, data_dir), "prcp", "avg", "year", ordered=False)


def station_year_aux_mean(spark: SparkSession, data_dir: str, measure: str = "temp", aux: str = "dewp") -> DataFrame:
    """Mean of ``measure`` per station, year and exact ``aux`` value, in year order."""
    return feat.aux_mean(_readings(spark, data_dir), measure, aux)


def station_month_aux_mean(spark: SparkSession, data_dir: str, measure: str = "temp", aux: str = "dewp") -> DataFrame:
    """Mean of ``measure`` per station, year, month and exact ``aux`` value, in period order."""
    return feat.monthly_aux_mean(_readings(spark, data_dir), measure, aux)


def feature_vectors(spark: SparkSession, data_dir: str, measure: str = "temp", aux: str = "dewp") -> DataFrame:
    """The feature table with its vector as ``array<double>``."""
    return feat.features_as_array(feat.feature_table(_readings(spark, data_dir), measure, aux))


def feature_table_row_count(
    spark: SparkSession, data_dir: str, measure: str = "temp", aux: str = "dewp", paths: Sequence[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Row count of the feature table built from the listed observation files
    (by default the readings table). With ``fmt="csv"`` these are any headered files
    with the columns id, year, ``measure`` and ``aux``. Nothing is stored."""
    if paths and fmt == "csv":
        obs = _own_columns(spark, paths, ["year"], [measure, aux])
    else:
        obs = load_observations(spark, list(paths) if paths else [f"{data_dir}/readings.parquet"], fmt)
    return feat.row_count(feat.feature_table(obs, measure, aux))


def file_feature_table(spark: SparkSession, paths: str | Sequence[str], measure: str, aux: str) -> DataFrame:
    """The feature table of any headered CSV files with the columns id, year,
    ``measure`` and ``aux``, its vector as an array. The row count is logged,
    nothing is stored."""
    table = feat.feature_table(_own_columns(spark, paths, ["year"], [measure, aux]), measure, aux)
    logger.info("feature table of %s on %s: %d rows", measure, aux, feat.row_count(table).first().n_rows)
    return feat.features_as_array(table)


def period_results_append(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Append the yearly and then the monthly means to one results table and
    read the mixed-grain table back under one schema (``mergeSchema``)."""
    target = new_location(spark, "averages")
    path = f"{data_dir}/readings.parquet"
    run_period_statistic(spark, path, measure, "avg", "year", target)
    run_period_statistic(spark, path, measure, "avg", "month", target)
    return spark.read.option("mergeSchema", "true").parquet(target).select("year", "month", "inventoryId", "avg")


def _result_rows(obs: DataFrame, measure: str, stat: str, grain: str) -> DataFrame:
    r = stats.period_stat(obs, measure, stat, grain, ordered=False)
    month = F.col("month") if grain == "month" else F.lit(None).cast("int")
    return r.select(
        F.lit(measure).alias("measure"),
        F.lit(stat).alias("statistic"),
        F.lit(grain).alias("grain"),
        "year",
        month.alias("month"),
        "inventoryId",
        F.col(stat).cast("double").alias("value"),
    )


def upsert_statistic(spark: SparkSession, obs: DataFrame, measure: str, stat: str, grain: str, target: str) -> DataFrame:
    """Merge one statistic job's rows into the keyed results table: a row
    replaces the one with its measure, statistic, grain, year, month and station."""
    add_batch(_result_rows(obs, measure, stat, grain), target)
    return read_newest(spark, target, RESULT_KEYS)


def results_upsert(spark: SparkSession, data_dir: str, measure: str = "temp", runs: int = 2) -> DataFrame:
    """Run the four statistic jobs ``runs`` times, merging each run into one
    keyed results table; reruns replace rows instead of duplicating them."""
    obs = _readings(spark, data_dir)
    target = new_location(spark, "results")
    out = None
    for _ in range(runs):
        for stat in ("avg", "stdev"):
            for grain in ("year", "month"):
                out = upsert_statistic(spark, obs, measure, stat, grain, target)
    return out


def station_year_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of valid temperatures per station and year."""
    return stats.clean_summary(_readings(spark, data_dir))


def station_month_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of every numeric measure per station, each over its valid values."""
    return stats.all_measures_monthly(_readings(spark, data_dir))


def station_period_rollup(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Means per (station, year, month), (station, year) and station in one pass."""
    return stats.period_rollup(_readings(spark, data_dir), measure)


def station_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly valid-temperature statistics of registered stations with their
    registry details, written partitioned by year and read back."""
    summary = stats.clean_summary(_readings(spark, data_dir)).withColumnRenamed("inventoryId", "station_id")
    details = station_details(read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "countries"))
    report = summary.join(details, "station_id", "inner").select(
        "year",
        "station_id",
        "name",
        "country_name",
        "lat",
        "lon",
        "elev_m",
        "n_valid",
        "temp_mean",
        "temp_min",
        "temp_max",
    )
    target = new_location(spark, "station_yearly_report")
    return replace_partitions(report, target, "year")


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports with their keys under the result names: ``inventoryId``
    (station code as stored), ``year`` and ``month``; other columns unchanged."""
    return stats.key_projection(_readings(spark, data_dir))
