"""What was known at a point in time: the newest report that had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.session import group_unions_afresh


def known_at_request(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """(request_id, observed_at, ingested_at, temp, age_hours) per request: the
    latest observed report of its station that had arrived when it was submitted,
    NULL if none had.

    Reports and requests of a station are put in one line by time, along which
    the newest report so far is carried. The line is cut by month: months are
    first summed up by their newest report, so that a busy station is spread over
    as many tasks as it has months."""
    group_unions_afresh(requests.sparkSession)
    # Of reports that tie, the lowest temp, NaN and then NULL last.
    order = F.struct(F.when(F.col("temp").isNull(), 0).when(F.isnan("temp"), 1).otherwise(2).alias("kind"), F.when(~F.isnan("temp"), -F.col("temp")).alias("low"))
    report = F.struct("observed_at", "ingested_at", order.alias("order"), "temp")
    station = F.regexp_replace("station_id", r"^\s+|\s+$", "")
    asked = requests.select("request_id", "submitted_at", station.alias("id"))
    events = readings.where("id <> ''").select("id", F.col("ingested_at").alias("at"), report.alias("report"), F.lit(None).cast("long").alias("request_id"))
    wanted = asked.where("id <> ''").select("id", F.col("submitted_at").alias("at"), F.lit(None).cast(events.schema["report"].dataType).alias("report"), "request_id")
    line = events.unionByName(wanted).withColumn("month", F.date_trunc("month", "at"))
    months = line.groupBy("id", "month").agg(F.max("report").alias("newest"))
    earlier = months.select("id", "month", F.max("newest").over(Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    # By range: reports that arrived at the very time of a request were known.
    so_far = F.max("report").over(Window.partitionBy("id", "month").orderBy("at"))
    within = line.withColumn("so_far", so_far).where("request_id is not null").select("request_id", "id", "month", "so_far")
    known = within.join(earlier, ["id", "month"]).select("request_id", F.greatest("so_far", "earlier").alias("r"))
    age = (F.unix_micros("submitted_at") - F.unix_micros("r.observed_at")) / 3.6e9
    return asked.join(known, "request_id", "left").select("request_id", "r.observed_at", "r.ingested_at", "r.temp", age.alias("age_hours"))
