"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a file stream, keeps its progress (and, where
needed, its state) in a checkpoint folder, and writes either through the
exactly-once file sink or as batch ``batch_id`` of a keyed table
(``wxframe.sinks.keyed``). A stopped job restarts from its checkpoint without
losing or repeating rows, and a replayed batch replaces its own folder. Late rows
are never dropped: these jobs keep revising their results however late a row
arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxframe.functions.dates import local_date
from wxframe.functions.measures import measure_value
from wxframe.operators import daily, quality, words
from wxframe.operators.current import KEY, current_reports
from wxframe.schema import READINGS_COLUMNS, READINGS_SCHEMA, VALIDATED_SCHEMA
from wxframe.sinks.files import keep_folders_open
from wxframe.sinks.keyed import BATCH, add_batch, latest_per_key, read_batches, read_newest

# What the daily summary keeps of a report.
_SUMMARISED = [*READINGS_COLUMNS[: READINGS_COLUMNS.index("prcp") + 1], "ingested_at"]

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def _file_stream(
    spark: SparkSession,
    schema: T.StructType,
    folder: str,
    pattern: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def report_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered report files in ``folder`` (those matching ``pattern`` when
    given) as a stream under the declared schema."""
    return _file_stream(spark, READINGS_SCHEMA, folder, pattern, max_files_per_trigger)


def lines_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Station-note line files (file_name, line_no, value) in ``folder`` as a stream."""
    return _file_stream(spark, TEXT_LINES_SCHEMA, folder, pattern, max_files_per_trigger)


def start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def yearly_means(stream: DataFrame, target: str, checkpoint: str, measure: str = "temp", available_now: bool = True) -> StreamingQuery:
    """Running yearly mean of ``measure`` per (year, station) kept in the keyed
    table ``target`` (``read_yearly_means``). The sums and counts live in the
    stream's state store; each batch adds the groups it changed."""
    agg = stream.groupBy(F.col("year"), F.col("id").alias("inventoryId")).agg(
        F.avg(measure_value(stream.schema, measure)).alias("avg")
    )
    add = lambda batch, batch_id: add_batch(batch, target, batch_id)
    return start(agg.writeStream.outputMode("update").foreachBatch(add), checkpoint, available_now)


def read_yearly_means(spark: SparkSession, target: str) -> DataFrame:
    return read_newest(spark, target, ["year", "inventoryId"])


def _fingerprint(cols: list[str]):
    """128 bits of hash plus a NULL mask identifying a whole row; Spark's
    hashes treat all NaNs alike, so NaN matches NaN as in grouping."""
    mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.struct(
        F.xxhash64(*[F.col(c) for c in cols]).alias("h1"),
        F.xxhash64(*[F.col(c) for c in reversed(cols)]).alias("h2"),
        mask.alias("nulls"),
    )


def distinct_rows(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct row on once, however late a repeat arrives. The
    state store keeps only a fixed-size fingerprint per distinct row; the
    parquet file sink commits each batch exactly once."""
    cols = stream.columns
    out = stream.withColumn("_fp", _fingerprint(cols)).dropDuplicates(["_fp"]).select(*cols)
    return start(out.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint, available_now)


def current_state(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the current-state table keyed by (id,
    observed_at), see ``read_current``; a row replaces the stored one when its
    ``ingested_at`` is greater or equal."""
    add = lambda batch, batch_id: add_batch(current_reports(batch).select(*READINGS_COLUMNS), target, batch_id)
    return start(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return read_newest(spark, target, KEY, ["ingested_at"])


def word_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts of arriving lines in the keyed table ``target``
    (``read_word_counts``), one row per word."""
    counts = words.tokens(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    add = lambda batch, batch_id: add_batch(batch, target, batch_id)
    return start(counts.writeStream.outputMode("update").foreachBatch(add), checkpoint, available_now)


def read_word_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_newest(spark, target, ["word"])


def validated(stream: DataFrame, stations: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving reports against the station registry (a static
    table). Rows go to the file sink ``target`` partitioned by ``outcome``:
    ``clean`` rows with a NULL reason, ``quarantine`` rows with the first rule
    they break. The file sink commits each batch exactly once; read the two
    outputs with ``read_validated``."""
    lookup, reason = quality.reject_reason(stations)
    checked = stream.join(lookup, "id", "left").withColumn("reject_reason", reason).drop("_known")
    checked = checked.withColumn("outcome", F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine"))
    writer = checked.writeStream.format("parquet").outputMode("append").option("path", target).partitionBy("outcome")
    keep_folders_open(stream.sparkSession, 2)
    return start(writer, checkpoint, available_now)


def read_validated(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` output of ``validated`` (committed files only)."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(target).where(F.col("outcome") == outcome).drop("outcome")


def daily_summaries(stream: DataFrame, current_target: str, summary_target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the per-station daily summary (``read_daily_summaries``) while
    reports, late rows and corrections arrive.

    Each batch is added to a current-state table of the summarised measures. The
    days it touches, those of the new rows and of the versions they replace, are
    summarised anew from all reports that ever had a version on them. A day left
    without reports gets a row without a count. The first batch has nothing to
    replace, so its own reports are all there is to summarise."""
    spark = stream.sparkSession
    day = local_date("year", "month", "day")

    def update(batch: DataFrame, batch_id: int) -> None:
        add_batch(current_reports(batch, _SUMMARISED).select(*_SUMMARISED), current_target, batch_id)
        stored = read_batches(spark, current_target, batch_id).withColumn("date", day)
        latest = stored.where(F.col(BATCH) == batch_id)
        if not batch_id:
            add_batch(daily.summarise_days(latest), summary_target, batch_id)
            return
        # Narrows the scan to the files and row groups of these times.
        first, last = latest.agg(F.min("observed_at"), F.max("observed_at")).first()
        near = stored.where(F.col("observed_at").between(first, last))
        touched = near.join(latest.select(*KEY), list(KEY), "left_semi").select("id", "date").where("date is not null").distinct().persist()
        first, last = touched.agg(F.min("date"), F.max("date")).first()
        keys = stored.where(F.col("date").between(first, last)).join(touched, ["id", "date"], "left_semi").select(*KEY).distinct()
        now = latest_per_key(stored.join(keys, list(KEY), "left_semi"), KEY, ["ingested_at", BATCH]).drop(BATCH)
        days = daily.summarise_days(now.join(touched, ["id", "date"], "left_semi").drop("date"))
        add_batch(touched.join(days, ["id", "date"], "left"), summary_target, batch_id)
        touched.unpersist()

    return start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_daily_summaries(spark: SparkSession, target: str) -> DataFrame:
    return read_newest(spark, target, ["id", "date"]).where("n_reports is not null")


def load_new_units(
    stream: DataFrame,
    target: str,
    ledger: str,
    checkpoint: str,
    unit_col: str = "source_file",
    available_now: bool = True,
) -> StreamingQuery:
    """Load delivered files into ``target`` incrementally, each delivery unit
    (a ``source_file`` value) exactly once.

    The file stream remembers which files it has read in its checkpoint. A
    unit may be spread over several files and batches; it may also be delivered
    again under new paths. The two are told apart by content: the ledger keeps row
    count and digest of every (unit, file) loaded. Equal files of one unit are
    all loaded when they come in one batch; later ones count as delivered again,
    up to the number loaded before.

    A batch writes its rows to a folder of its own, then its ledger entries. A
    replayed batch replaces both, so a stop between the two neither loses nor
    repeats rows.
    """
    spark = stream.sparkSession
    cols = stream.columns
    content = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(20,0)")).alias("digest")]
    same = Window.partitionBy("unit", "rows", "digest").orderBy("file")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = batch.groupBy(F.col(unit_col).alias("unit"), F.col("_file").alias("file")).agg(*content)
        files = files.withColumn("copy", F.row_number().over(same))
        if batch_id:
            earlier = read_batches(spark, ledger, batch_id - 1).groupBy("unit", "rows", "digest").agg(F.max("copy").alias("loaded"))
            matches = [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("unit", "rows", "digest")]
            files = files.alias("n").join(earlier.alias("e"), matches, "left").where("loaded is null or copy > loaded").select("n.*")
        new = files.persist()
        rows = batch.join(new, F.col(unit_col).eqNullSafe(F.col("unit")) & (F.col("_file") == F.col("file")), "left_semi")
        add_batch(rows.select(*cols), target, batch_id)
        add_batch(new, ledger, batch_id)
        new.unpersist()
        batch.unpersist()

    named = stream.withColumn("_file", F.input_file_name())
    return start(named.writeStream.foreachBatch(load), checkpoint, available_now)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The rows loaded by ``load_new_units`` so far."""
    return read_batches(spark, target).drop(BATCH)
