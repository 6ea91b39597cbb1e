"""Streaming jobs run over the delivered tables until all available input is
processed (``availableNow``), then read back. On a live feed the same
functions in ``wxframe.streaming.jobs`` run with a processing-time trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.session import new_location
from wxframe.sources.tables import read_table, stream_source
from wxframe.streaming import alerts, jobs


def _readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.report_stream(spark, stream_source(spark, data_dir, "readings"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_yearly_means(spark: SparkSession, data_dir: str, measure: str = "temp") -> DataFrame:
    """Yearly mean per station maintained from the report stream."""
    target, ckpt = new_location(spark, "yearly_means"), new_location(spark, "yearly_means_ckpt")
    _run(jobs.yearly_means(_readings_stream(spark, data_dir), target, ckpt, measure))
    return jobs.read_yearly_means(spark, target)


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report rows passed on from the report stream."""
    target, ckpt = new_location(spark, "distinct_reports"), new_location(spark, "distinct_reports_ckpt")
    _run(jobs.distinct_rows(_readings_stream(spark, data_dir), target, ckpt))
    return spark.read.parquet(target)


def streaming_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table maintained from the report stream."""
    target, ckpt = new_location(spark, "current_reports"), new_location(spark, "current_reports_ckpt")
    _run(jobs.current_state(_readings_stream(spark, data_dir), target, ckpt))
    return jobs.read_current(spark, target)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained from the stream of note lines."""
    target, ckpt = new_location(spark, "word_counts"), new_location(spark, "word_counts_ckpt")
    stream = jobs.lines_stream(spark, stream_source(spark, data_dir, "text_lines"))
    _run(jobs.word_counts(stream, target, ckpt))
    return jobs.read_word_counts(spark, target)


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantined reports from the report stream, as one list."""
    target, ckpt = new_location(spark, "validated_stream"), new_location(spark, "validated_ckpt")
    stations = read_table(spark, data_dir, "stations")
    _run(jobs.validated(_readings_stream(spark, data_dir), stations, target, ckpt))
    cols = ["id", "observed_at", "report_type", "source_file", "ingested_at", "reject_reason"]
    good = jobs.read_validated(spark, target, "clean").select(*cols)
    return good.unionByName(jobs.read_validated(spark, target, "quarantine").select(*cols))


def streaming_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station daily summary maintained from the report stream."""
    current, summary = new_location(spark, "current_daily"), new_location(spark, "daily_summary")
    ckpt = new_location(spark, "daily_summary_ckpt")
    _run(jobs.daily_summaries(_readings_stream(spark, data_dir), current, summary, ckpt))
    return jobs.read_daily_summaries(spark, summary)


def silent_station_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms for stations that fell silent, raised from the report stream."""
    state, target, ckpt = (new_location(spark, f"silent_station_alarms{part}") for part in ("_state", "", "_ckpt"))
    _run(alerts.silent_stations(_readings_stream(spark, data_dir), state, target, ckpt))
    return alerts.read_alarms(spark, target)


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thunderstorms per station, kept from the report stream."""
    state, target, ckpt = (new_location(spark, f"storm_episodes{part}") for part in ("_state", "", "_ckpt"))
    _run(alerts.storm_episodes(_readings_stream(spark, data_dir), state, target, ckpt))
    return alerts.read_episodes(spark, target)


def correction_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections and the reports they replace, from the report stream."""
    state, target, ckpt = (new_location(spark, f"correction_pairs_stream{part}") for part in ("_state", "", "_ckpt"))
    _run(alerts.correction_pairs(_readings_stream(spark, data_dir), state, target, ckpt))
    return alerts.read_pairs(spark, target)
