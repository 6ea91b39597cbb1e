"""Data-quality checks and audits of the delivered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.dates import local_date, utc_date
from wxframe.functions.measures import MARKERS, is_missing
from wxframe.functions.precip import prcp_amount, prcp_flag
from wxframe.operators.joins import broadcast_if_small

_MICROS_PER_HOUR = 3.6e9


def parse_precipitation(readings: DataFrame) -> DataFrame:
    """Each report's precipitation text split into amount and flag."""
    amount = prcp_amount("prcp")
    return readings.select(
        "id",
        "observed_at",
        "ingested_at",
        amount.alias("prcp_amount"),
        prcp_flag("prcp").alias("prcp_flag"),
        amount.isNotNull().alias("prcp_ok"),
    )


def reject_reason(known_ids: DataFrame) -> tuple[DataFrame, F.Column]:
    """The ordered validation rules of a report; returns the station lookup to
    left-join on ``id`` and the expression naming the first broken rule."""
    lookup = broadcast_if_small(known_ids.select(F.col("station_id").alias("id"), F.lit(True).alias("_known")))
    date = local_date("year", "month", "day")
    day_diff = F.abs(F.datediff(date, utc_date("observed_at")))
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(~F.col("id").rlike(r"^[0-9]{11}\z"), "bad_id")
        .when(F.col("_known").isNull(), "unknown_station")
        .when(date.isNull(), "bad_date")
        .when(day_diff > 1, "date_mismatch")
    )
    return lookup, reason


def validate_reports(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every report with ``reject_reason``: the first rule it breaks, NULL when
    it passes. Rules in order: null_id, bad_id, unknown_station, bad_date,
    date_mismatch (local date more than one day from the UTC date)."""
    lookup, reason = reject_reason(stations)
    j = readings.join(lookup, "id", "left")
    return j.select("id", "observed_at", "report_type", "source_file", "ingested_at", reason.alias("reject_reason"))


def missing_profile(readings: DataFrame) -> DataFrame:
    """Share of missing values (NULL, NaN, marker; unreadable for prcp) of every
    measure per (station, year), over all rows."""
    r = readings.where(F.col("id").isNotNull() & F.col("year").isNotNull())
    shares = [F.avg(F.when(is_missing(m, mk), 1.0).otherwise(0.0)).alias(f"{m}_missing") for m, mk in MARKERS.items()]
    prcp = F.avg(F.when(prcp_amount("prcp").isNull(), 1.0).otherwise(0.0)).alias("prcp_missing")
    return r.groupBy("id", "year").agg(F.count(F.lit(1)).alias("n_rows"), *shares, prcp)


def redelivery_audit(readings: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, repeats, corrections and the
    ingestion time range. Distinct rows are counted by first collapsing equal
    rows (NULL equals NULL, NaN equals NaN) with a count, then summing per file."""
    cols = readings.columns
    distinct = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy("source_file").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum(F.when(F.col("report_type") == "COR", F.col("_copies")).otherwise(0)).alias("n_corrections"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def orphans(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes of reports that match no registered station, with their
    row count and observation time range. Reports are aggregated per code
    first, so the anti-join runs over one row per code."""
    per_id = (
        readings.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
        )
    )
    known = broadcast_if_small(stations.select(F.col("station_id").alias("id")))
    return per_id.join(known, "id", "left_anti")


def activity_vs_registry(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Each registered station's first and last report date (UTC) against its
    declared period of record."""
    per_id = (
        readings.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.min("observed_at").alias("_first"),
            F.max("observed_at").alias("_last"),
        )
    )
    j = stations.select("station_id", "begin_date", "end_date").join(per_id, "station_id", "left")
    first = utc_date("_first")
    last = utc_date("_last")
    return j.select(
        "station_id",
        F.coalesce(F.col("n_reports"), F.lit(0)).alias("n_reports"),
        first.alias("first_report"),
        last.alias("last_report"),
        F.coalesce(first < F.col("begin_date"), F.lit(False)).alias("before_begin"),
        F.coalesce(F.col("end_date").isNotNull() & (last > F.col("end_date")), F.lit(False)).alias("after_end"),
    )


def late_arrivals(readings: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per UTC arrival day: rows, rows more than ``late_hours`` after their
    observation, and the largest lag in hours."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    r = readings.select(utc_date("ingested_at").alias("ingest_date"), lag.alias("_lag"))
    return r.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_lag") > F.lit(int(late_hours * _MICROS_PER_HOUR)), 1)).alias("n_late"),
        (F.max("_lag") / F.lit(_MICROS_PER_HOUR)).alias("max_lag_hours"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL, NaN equals NaN); idempotent.

    Rows are shuffled before they are compared. Few are repeats, so comparing them
    where they are read would only hold a whole input split in memory."""
    return df.repartition(*df.columns).dropDuplicates()
