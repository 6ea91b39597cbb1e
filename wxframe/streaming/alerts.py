"""Live lists kept from the report stream: silent stations, storms, corrections.

State lives in keyed tables (``wxframe.sinks.keyed``). A batch only looks at what
earlier batches stored, so replaying it gives the same rows, and batch sizes make
no difference to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.functions.dates import utc_date
from wxframe.functions.measures import valid_value
from wxframe.operators.current import KEY
from wxframe.session import group_unions_afresh
from wxframe.sinks.keyed import BATCH, add_batch, latest_per_key, read_batches, read_newest
from wxframe.streaming.jobs import start

SILENT_DAYS = 30
# Sessions meet when the gap is reached exactly; three hours apart is two storms.
STORM_GAP = "10799 seconds 999999 microseconds"


def silent_stations(stream: DataFrame, arrivals: str, alarms: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise an alarm when nothing came from a station for SILENT_DAYS days, by the
    clock of the feed (its latest arrival), and note when the station resumes
    (``read_alarms``). ``arrivals`` keeps each station's latest arrival, and
    under a NULL id that of the whole feed."""
    spark = stream.sparkSession
    group_unions_afresh(spark)
    silence = F.expr(f"interval {SILENT_DAYS * 24} hours")

    def update(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("id", utc_date("ingested_at").alias("day")).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).persist()
        clock = days.agg(F.max("last")).first()[0]
        if clock is None:
            return
        own = days.where("id is not null").select("id", "first", "last")
        before, known = None, own
        if batch_id:
            stored = read_batches(spark, arrivals, batch_id - 1).groupBy("id").agg(F.max("last").alias("last"))
            before = stored.where("id is null").first()["last"]
            clock = max(clock, before)
            known = own.unionByName(stored.where("id is not null").select("id", F.col("last").alias("first"), "last"))
        previous = F.max("last").over(Window.partitionBy("id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
        ended = known.withColumn("last_arrival", previous).where(F.col("first") > F.col("last_arrival") + silence).select("id", "last_arrival", F.col("first").alias("resumed_at"))
        now = known.groupBy("id").agg(F.max("last").alias("last_arrival"))
        silent = now.where(F.lit(clock) > F.col("last_arrival") + silence)
        if before is not None:  # others have their alarm
            silent = silent.where(F.lit(before) <= F.col("last_arrival") + silence)
        found = ended.unionByName(silent.withColumn("resumed_at", F.lit(None).cast("timestamp")))
        add_batch(found.select("id", "last_arrival", (F.col("last_arrival") + silence).alias("alarm_at"), "resumed_at"), alarms, batch_id)
        whole = spark.range(1).select(F.lit(None).cast("string").alias("id"), F.lit(clock).alias("last"))
        add_batch(own.groupBy("id").agg(F.max("last").alias("last")).unionByName(whole), arrivals, batch_id)
        days.unpersist()

    return start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_alarms(spark: SparkSession, alarms: str) -> DataFrame:
    """(id, last_arrival, alarm_at, resumed_at), the last NULL while a station is silent."""
    return read_newest(spark, alarms, ["id", "last_arrival"])


def storm_episodes(stream: DataFrame, reports: str, episodes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Join a station's thunder reports less than three hours apart into episodes
    (``read_episodes``). Late reports and corrections may extend, join, split or
    remove episodes, so a station's list is written anew when a batch
    changes one of its thunder reports."""
    spark = stream.sparkSession
    thunder = F.coalesce(F.col("frshtt").rlike("^[01]{4}1[01]$"), F.lit(False))

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("id is not null").select(*KEY, "ingested_at", thunder.alias("thunder"), valid_value("gust").alias("gust"))
        add_batch(latest_per_key(rows, KEY, ["ingested_at"]), reports, batch_id)
        stored = read_batches(spark, reports, batch_id)
        mine = stored.where(F.col(BATCH) == batch_id)
        replaced = stored.where("thunder").join(mine.select(*KEY), list(KEY), "left_semi").select("id")
        changed = replaced.distinct().persist()
        # Every version of a report that was ever taken for thunder.
        once = stored.where("thunder").join(changed, "id", "left_semi").select(*KEY).distinct()
        now = latest_per_key(stored.join(once, list(KEY), "left_semi"), KEY, ["ingested_at", BATCH]).where("thunder")
        found = now.groupBy("id", F.session_window("observed_at", STORM_GAP)).agg(
            F.min("observed_at").alias("start_at"), F.max("observed_at").alias("end_at"), F.count(F.lit(1)).alias("n_reports"), F.max("gust").alias("max_gust")
        )
        # A station without any episode left keeps an empty row.
        add_batch(changed.join(found.drop("session_window"), "id", "left"), episodes, batch_id)
        changed.unpersist()

    return start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_episodes(spark: SparkSession, episodes: str) -> DataFrame:
    """(id, start_at, end_at, n_reports, max_gust) per episode."""
    rows = read_batches(spark, episodes)
    newest = F.max(BATCH).over(Window.partitionBy("id"))
    return rows.withColumn("newest", newest).where(f"{BATCH} = newest and start_at is not null").drop(BATCH, "newest")


def correction_pairs(stream: DataFrame, reports: str, pairs: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pair each correction with the report it replaces: the one of its station and
    time that had arrived last before it (``read_pairs``). The feed comes in order
    of arrival, so that report is in an earlier batch or in the same one."""
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        digest = F.md5(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}))
        slim = batch.where(F.col("id").isNotNull() | (F.col("report_type") == "COR")).select(*KEY, "ingested_at", "temp", (F.col("report_type") == "COR").alias("correction"), digest.alias("digest"))
        add_batch(slim.dropDuplicates(["digest"]), reports, batch_id)
        stored = read_batches(spark, reports, batch_id)
        new = stored.where((F.col(BATCH) == batch_id) & F.col("correction"))
        if batch_id:  # repeats of earlier rows give no further pair
            new = new.join(read_batches(spark, reports, batch_id - 1).where("correction").select("digest"), "digest", "left_anti")
        kind = F.when(F.col("temp").isNull(), 0).when(F.isnan("temp"), 1).otherwise(2)
        old = F.struct(F.col("ingested_at").alias("replaced_at"), kind.alias("kind"), F.when(~F.isnan("temp"), -F.col("temp")).alias("low"), F.col("temp").alias("old_temp"))
        earlier = stored.select(*KEY, old.alias("old"))
        new = new.select(*KEY, "digest", F.col("ingested_at").alias("corrected_at"), F.col("temp").alias("new_temp"))
        match = new.join(earlier, list(KEY)).where("old.replaced_at < corrected_at").groupBy("digest").agg(F.max("old").alias("old"))
        found = new.join(match, "digest", "left").select(*KEY, "corrected_at", "old.replaced_at", "old.old_temp", "new_temp")
        change = valid_value("temp", F.col("new_temp")) - valid_value("temp", F.col("old_temp"))
        add_batch(found.withColumn("temp_change", change), pairs, batch_id)

    return start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_pairs(spark: SparkSession, pairs: str) -> DataFrame:
    return read_batches(spark, pairs).drop(BATCH)
