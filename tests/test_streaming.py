"""Streaming jobs over several files, stopped and restarted, against the
batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import diff_rows
from wxframe.operators import daily, quality, stats, words
from wxframe.operators.current import current_reports
from wxframe.schema import READINGS_COLUMNS
from wxframe.streaming import jobs

N_FILES = 4


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The odd readings as four files in arrival order (two now, two later)."""
    src = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "readings.parquet"))
    root = tmp_path_factory.mktemp("landing")
    bucket = F.ntile(N_FILES).over(Window.orderBy("ingested_at"))
    staged = src.withColumn("_b", bucket)
    for b in range(1, N_FILES + 1):
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(str(root / f"part{b}"))
    return src, root


def _offer(root, n: int, dest):
    """Move the first ``n`` delivered files into the folder the stream watches."""
    dest.mkdir(exist_ok=True)
    for b in range(1, n + 1):
        folder = root / f"part{b}"
        for f in folder.glob("*.parquet"):
            target = dest / f"part{b}-{f.name}"
            if not target.exists():
                target.write_bytes(f.read_bytes())


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _same(a, b):
    err = diff_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert err is None, err


def _twice(spark, landing, tmp_path, start):
    """Run a stream over half the files, stop, offer the rest, restart."""
    src, root = landing
    watched = tmp_path / "in"
    _offer(root, N_FILES // 2, watched)
    _run(start(jobs.report_stream(spark, str(watched), max_files_per_trigger=1)))
    _offer(root, N_FILES, watched)
    _run(start(jobs.report_stream(spark, str(watched), max_files_per_trigger=1)))
    return src


def test_yearly_means_after_restart(spark, landing, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    src = _twice(spark, landing, tmp_path, lambda s: jobs.yearly_means(s, target, ckpt))
    _same(jobs.read_yearly_means(spark, target), stats.period_stat(src, "temp", "avg", "year", ordered=False))


def test_dedup_after_restart(spark, landing, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    src = _twice(spark, landing, tmp_path, lambda s: jobs.distinct_rows(s, target, ckpt))
    _same(spark.read.parquet(target), quality.distinct_rows(src))


def test_current_state_after_restart(spark, landing, tmp_path):
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    src = _twice(spark, landing, tmp_path, lambda s: jobs.current_state(s, target, ckpt))
    got = jobs.read_current(spark, target)
    want = current_reports(src).select(*READINGS_COLUMNS)
    # Distinct versions tied on the latest arrival may differ; keys and
    # arrival times may not.
    _same(got.select("id", "observed_at", "ingested_at"), want.select("id", "observed_at", "ingested_at"))


def test_quarantine_after_restart(spark, landing, tmp_path):
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "c")
    stations = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "stations.parquet"))
    src = _twice(spark, landing, tmp_path, lambda s: jobs.validated(s, stations, target, ckpt))
    cols = ["id", "observed_at", "report_type", "source_file", "ingested_at", "reject_reason"]
    clean = jobs.read_validated(spark, target, "clean").select(*cols)
    assert clean.where(F.col("reject_reason").isNotNull()).count() == 0
    got = clean.unionByName(jobs.read_validated(spark, target, "quarantine").select(*cols))
    _same(got, quality.validate_reports(src, stations))


def test_daily_summary_after_restart(spark, landing, tmp_path):
    cur, summ, ckpt = str(tmp_path / "cur"), str(tmp_path / "sum"), str(tmp_path / "c")
    src = _twice(spark, landing, tmp_path, lambda s: jobs.daily_summaries(s, cur, summ, ckpt))
    got = jobs.read_daily_summaries(spark, summ)
    want = daily.daily_summary(src)
    _same(got.select("id", "date", "n_reports"), want.select("id", "date", "n_reports"))


def test_word_counts_after_restart(spark, tmp_path):
    lines_src = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "text_lines.parquet"))
    watched = tmp_path / "lines"
    halves = lines_src.withColumn("_h", F.when(F.col("line_no") % 2 == 0, 0).otherwise(1))
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    watched.mkdir()
    for h in (0, 1):
        staged = tmp_path / f"h{h}"
        halves.where(F.col("_h") == h).drop("_h").write.parquet(str(staged))
        for f in staged.glob("*.parquet"):
            (watched / f"h{h}-{f.name}").write_bytes(f.read_bytes())
        _run(jobs.word_counts(jobs.lines_stream(spark, str(watched), max_files_per_trigger=1), target, ckpt))
    _same(jobs.read_word_counts(spark, target), words.word_count(lines_src))


def test_daily_summary_moves_a_corrected_report_to_its_new_day(spark, tmp_path):
    # Made-up reports: the correction of the 10:00 report moves it to the next local day.
    from wxframe.schema import READINGS_SCHEMA

    def row(day, temp, ingested):
        return ("01234599999", 2020, 1, day, dt.datetime(2020, 1, 1, 10), "SYN", temp, 30.0, 1010.0, 5.0, 3.0,
                999.9, "0.00", 999.9, "000000", "f", ingested)

    first = [row(1, 40.0, dt.datetime(2020, 1, 1, 12))]
    second = [row(2, 41.0, dt.datetime(2020, 1, 5, 12))]
    watched = tmp_path / "in"
    cur, summ, ckpt = str(tmp_path / "cur"), str(tmp_path / "sum"), str(tmp_path / "c")
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"f{i}"))
        _offer_folder(tmp_path / f"f{i}", watched, f"f{i}")
        _run(jobs.daily_summaries(jobs.report_stream(spark, str(watched)), cur, summ, ckpt))
    got = [(r.date, r.n_reports, r.temp_mean) for r in jobs.read_daily_summaries(spark, summ).collect()]
    assert got == [(dt.date(2020, 1, 2), 1, 41.0)]


def _offer_folder(src, dest, prefix):
    dest.mkdir(exist_ok=True)
    for f in src.glob("*.parquet"):
        (dest / f"{prefix}-{f.name}").write_bytes(f.read_bytes())
