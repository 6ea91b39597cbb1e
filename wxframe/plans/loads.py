"""Loading jobs: typed, deduplicated, current-state, validated and partitioned
tables built from the delivered reports, and the word-count report of the
station notes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.operators import quality, sketches, words
from wxframe.operators.current import KEY, current_reports
from wxframe.operators.registry import repaired_codes
from wxframe.schema import INVENTORY_SCHEMA, READINGS_COLUMNS, REPAIRED_SCHEMA, VALIDATED_SCHEMA
from wxframe.session import new_location
from wxframe.sinks.files import keep_folders_open, replace_partitions, replace_table, write_text_report
from wxframe.sinks.keyed import add_batch, read_newest
from wxframe.sources.files import read_csv, read_lines
from wxframe.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


# Deduplication and current state.


def deduplicate(readings: DataFrame, target: str) -> DataFrame:
    """Write each distinct report row once to the new table ``target`` and
    return the table as read back."""
    quality.distinct_rows(readings).write.mode("errorifexists").parquet(target)
    return readings.sparkSession.read.parquet(target)


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered reports without exact repeats, as a written table."""
    return deduplicate(_readings(spark, data_dir), new_location(spark, "readings_dedup"))


def merge_current(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of reports into the current-state table keyed by (id,
    observed_at): per key the row with the greatest ``ingested_at`` wins, an
    arriving row replacing a stored one on equal ``ingested_at``. The batch is
    reduced to its own latest versions first, so at most one row per key and
    batch is stored."""
    add_batch(current_reports(batch).select(*READINGS_COLUMNS), target)
    return read_newest(spark, target, KEY, ["ingested_at"])


def latest_reading_version(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Upsert all delivered reports into a current-state table ``runs`` times
    (a rerun changes nothing) and return the table."""
    target = new_location(spark, "current_reports")
    out = None
    for _ in range(runs):
        out = merge_current(spark, _readings(spark, data_dir), target)
    return out


# Validation.


def quarantine(readings: DataFrame, stations: DataFrame, target: str) -> tuple[str, str]:
    """Validate reports in one pass and write them to ``target`` split by
    outcome: rows passing every rule land in the clean table
    ``<target>/outcome=clean`` and rejected rows, with the first rule broken
    in ``reject_reason``, in the quarantine table
    ``<target>/outcome=quarantine``. Rejections do not fail the job. Returns
    the two table locations."""
    lookup, reason = quality.reject_reason(stations)
    checked = readings.join(lookup, "id", "left").withColumn("reject_reason", reason).drop("_known")
    outcome = F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine")
    keep_folders_open(readings.sparkSession, 2)
    checked.withColumn("outcome", outcome).write.mode("append").partitionBy("outcome").parquet(target)
    return f"{target}/outcome=clean", f"{target}/outcome=quarantine"


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered reports into clean and quarantine tables and
    return both as one list with ``reject_reason`` (NULL for clean rows)."""
    target = new_location(spark, "readings_validated")
    quarantine(_readings(spark, data_dir), read_table(spark, data_dir, "stations"), target)
    # Read from the root under a declared schema: without rejected (or without
    # valid) rows one of the two folders doesn't exist.
    validated = spark.read.schema(VALIDATED_SCHEMA).parquet(target)
    return validated.select("id", "observed_at", "report_type", "source_file", "ingested_at", "reject_reason")


# Repaired station codes.


def load_repaired(readings: DataFrame, stations: DataFrame, target: str) -> tuple[str, str]:
    """Add reports to the observation table ``<target>/matched=true`` under their
    registered ``station_id`` (the delivered ``id`` and all measures stay) and
    those that match no station to ``<target>/matched=false``, in one pass.
    Returns the two table locations."""
    found = repaired_codes(readings, stations)
    keep_folders_open(readings.sparkSession, 2)
    found.withColumn("matched", F.col("station_id").isNotNull()).write.mode("append").partitionBy("matched").parquet(target)
    return f"{target}/matched=true", f"{target}/matched=false"


def repaired_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered reports under repaired station codes and return both
    tables as one list with the outcome of every report."""
    target = new_location(spark, "readings_repaired")
    load_repaired(_readings(spark, data_dir), read_table(spark, data_dir, "stations"), target)
    loaded = spark.read.schema(REPAIRED_SCHEMA).parquet(target)
    return loaded.select("id", "station_id", "outcome", "observed_at", "report_type", "source_file", "ingested_at")


# Partitioned load.


def load_partitioned(spark: SparkSession, readings: DataFrame, target: str) -> DataFrame:
    """Load reports into the table ``target`` partitioned into folders by
    delivered year and month (NULL in its own folder), replacing only the
    (year, month) partitions present in ``readings``. Returns the table."""
    return replace_partitions(readings.select(*READINGS_COLUMNS), target, "year", "month")


def readings_partitioned_load(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Load all reports into an empty partitioned table ``runs`` times (the
    rerun replaces the same partitions) and read it back."""
    target = new_location(spark, "readings_by_month")
    out = None
    for _ in range(runs):
        out = load_partitioned(spark, _readings(spark, data_dir), target)
    return out


# Inventory.


def load_inventory(spark: SparkSession, csv_paths: str | Sequence[str], target: str) -> DataFrame:
    """Read the headered inventory file under its declared types (station
    halves as text, so leading zeros stay) and replace the inventory table's
    content with it. Returns the table as read back."""
    return replace_table(read_csv(spark, csv_paths, INVENTORY_SCHEMA), target)


# Word count of the station notes.


def count_words(lines: DataFrame, report_target: str) -> DataFrame:
    """Count words over ``lines`` (column ``value``), write the 'word: count'
    report to ``report_target`` and return the counts. The counts are
    checkpointed once, so the report and the returned table share one pass."""
    counts = words.word_count(lines).checkpoint()
    write_text_report(words.report_lines(counts), report_target)
    return counts


def store_temperature_sketches(readings: DataFrame, target: str) -> DataFrame:
    """Replace the sketches of all years in ``readings`` in the table at ``target``
    and return the table. ``readings`` must hold these years whole."""
    return replace_partitions(sketches.daily_sketches(readings), target, "year")


def stored_temperature_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles per station and year, merged from stored daily sketches."""
    stored = store_temperature_sketches(read_table(spark, data_dir, "readings"), new_location(spark, "temperature_sketches"))
    return sketches.percentiles(stored, ["id", "year"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every line of the station notes; the report is
    written alongside."""
    lines = read_table(spark, data_dir, "text_lines").select("value")
    return count_words(lines, new_location(spark, "word_report"))


def word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written 'word: count' report, read back line by line. Only ``\\n``
    ends a line, because words may hold carriage returns."""
    target = new_location(spark, "word_report")
    count_words(read_table(spark, data_dir, "text_lines").select("value"), target)
    return read_lines(spark, target, line_sep="\n")
