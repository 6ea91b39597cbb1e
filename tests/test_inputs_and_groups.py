"""Tables stored as folders of part files, loads that end half way, one-sided
validation, ranks with NULL partitions, and long chains of links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcompare import diff_rows
from wxframe.operators.components import connected_components
from wxframe.operators.topk import rank_with_ties
from wxframe.plans import loads, statistics, streams
from wxframe.schema import READINGS_COLUMNS
from wxframe.streaming import jobs


def _same(a, b):
    err = diff_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert err is None, err


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    """The small tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("readings", "text_lines", "stations"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streams.streaming_yearly_means, statistics.station_yearly_mean),
        (streams.streaming_dedup, loads.reading_dedup),
        (streams.streaming_current_reports, loads.latest_reading_version),
        (streams.streaming_word_count, loads.word_count),
        (streams.streaming_quarantine, loads.reading_quarantine),
    ],
)
def test_streams_read_folder_tables(spark, small_dir, folders, stream, batch):
    want = batch(spark, small_dir)
    _same(stream(spark, folders).select(want.columns), want)


def test_missing_stream_input_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.streaming_dedup(spark, str(tmp_path))


def test_quarantine_without_clean_or_rejected_rows(spark, small_dir, tmp_path):
    checked = loads.reading_quarantine(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/readings.parquet")
    bad = checked.where("reject_reason is not null").select("id", "observed_at")
    for name, keep in (("good", "left_anti"), ("bad", "left_semi"), ("none", None)):
        part = raw.limit(0) if keep is None else raw.where("id is not null").join(bad, ["id", "observed_at"], keep).select(raw.columns)
        part.write.parquet(f"{tmp_path}/{name}/readings.parquet")
        spark.read.parquet(f"{small_dir}/stations.parquet").write.parquet(f"{tmp_path}/{name}/stations.parquet")
        assert loads.reading_quarantine(spark, f"{tmp_path}/{name}").count() == part.count()


def test_unit_spread_over_batches_arrives_whole(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/readings.parquet").limit(40).withColumn("source_file", F.lit("one")).checkpoint()
    landing, paths = str(tmp_path / "in"), [str(tmp_path / n) for n in ("t", "l", "c")]
    halves = [rows.where(F.xxhash64(*rows.columns) % 2 == 0), rows.where(F.xxhash64(*rows.columns) % 2 != 0)]
    for part in (*halves, halves[0]):  # the first half is delivered again
        part.coalesce(1).write.mode("append").parquet(landing)
        query = jobs.load_new_units(jobs.report_stream(spark, landing), *paths)
        query.awaitTermination()
        assert query.exception() is None
    _same(jobs.read_loaded(spark, paths[0]).select(READINGS_COLUMNS), rows.select(READINGS_COLUMNS))


def test_equal_parts_of_a_unit_load_and_repeated_deliveries_dont(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/readings.parquet").limit(3).withColumn("source_file", F.lit("one")).checkpoint()
    landing, paths = str(tmp_path / "in"), [str(tmp_path / n) for n in ("t", "l", "c")]
    for _ in range(2):  # two equal part files, then both again
        for _ in range(2):
            rows.coalesce(1).write.mode("append").parquet(landing)
        query = jobs.load_new_units(jobs.report_stream(spark, landing), *paths)
        query.awaitTermination()
        assert query.exception() is None
    _same(jobs.read_loaded(spark, paths[0]).select(READINGS_COLUMNS), rows.union(rows).select(READINGS_COLUMNS))


def test_rank_keeps_null_partitions_and_ties(spark):
    rows = [(None, "a", 3.0), (None, "b", 1.0), (1, "c", 5.0), (1, "d", 5.0), (1, "e", 4.0), (1, "f", None)]
    ranked = rank_with_ties(spark.createDataFrame(rows, "year int, id string, m double"), "m", 1, ["year"])
    assert sorted((r.id, r["rank"]) for r in ranked.collect()) == [("a", 1), ("c", 1), ("d", 1)]
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()


def test_long_chain_and_hub_are_one_component_each(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5000 + i) for i in range(1, 300)] + [(7, 7), (None, 3), (9000, 9001)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1001)} | {5000 + i: 5000 for i in range(300)} | {9000: 9000, 9001: 9000}
