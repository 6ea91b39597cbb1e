"""The statistic jobs on hand-computed observation files."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from wxframe.operators import features as feat
from wxframe.operators import stats
from wxframe.plans.statistics import run_period_statistic
from wxframe.sinks.files import append_table
from wxframe.sources.files import read_csv

OBS_2000 = """ID,Year,Month,temp,dewp
S1,2000,1,10.0,1.0
S1,2000,1,20.0,1.0
S1,2000,2,30.0,2.0
S1,2000,2,,2.0
S2,2000,1,5.0,0.0
"""
OBS_2001 = """ID,Year,Month,temp,dewp
S1,2001,1,2.0,3.0
S1,2001,1,4.0,3.0
S1,2001,12,6.0,4.0
S2,2001,2,,5.0
,2001,2,7.0,
"""
SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("dewp", T.DoubleType()),
    ]
)

YEARLY = {
    (2000, "S1"): (20.0, 10.0),
    (2000, "S2"): (5.0, None),
    (2001, "S1"): (4.0, 2.0),
    (2001, "S2"): (None, None),
    (2001, None): (7.0, None),
}
MONTHLY = {
    (2000, 1, "S1"): (15.0, 7.071068),
    (2000, 1, "S2"): (5.0, None),
    (2000, 2, "S1"): (30.0, None),
    (2001, 1, "S1"): (3.0, 1.414214),
    (2001, 2, "S2"): (None, None),
    (2001, 2, None): (7.0, None),
    (2001, 12, "S1"): (6.0, None),
}


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def obs(spark, scratch):
    paths = [_write(scratch, "obs_2000.csv", OBS_2000), _write(scratch, "obs_2001.csv", OBS_2001)]
    return read_csv(spark, paths, SCHEMA), paths


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("stat,idx", [("avg", 0), ("stdev", 1)])
def test_yearly(obs, stat, idx):
    df, _ = obs
    rows = stats.period_stat(df, "temp", stat, "year").collect()
    assert rows[0].__fields__ == ["year", "inventoryId", stat]
    got = {(r.year, r.inventoryId): r[stat] for r in rows}
    assert got.keys() == YEARLY.keys()
    for k, v in YEARLY.items():
        assert _close(got[k], v[idx]), k
    years = [r.year for r in rows]
    assert years == sorted(years)


@pytest.mark.parametrize("stat,idx", [("avg", 0), ("stdev", 1)])
def test_monthly_in_period_order(obs, stat, idx):
    df, _ = obs
    rows = stats.period_stat(df, "temp", stat, "month").collect()
    got = {(r.year, r.month, r.inventoryId): r[stat] for r in rows}
    assert got.keys() == MONTHLY.keys()
    for k, v in MONTHLY.items():
        assert _close(got[k], v[idx]), k
    periods = [(r.year, r.month) for r in rows]
    assert periods == sorted(periods)
    assert periods.index((2001, 2)) < periods.index((2001, 12))


def test_weighted_monthly_means_equal_yearly(obs):
    df, _ = obs
    from pyspark.sql import functions as F

    m = df.groupBy("Year", "Month", "ID").agg(F.avg("temp").alias("a"), F.count("temp").alias("n"))
    w = m.groupBy("Year", "ID").agg((F.sum(F.col("a") * F.col("n")) / F.sum("n")).alias("w"))
    y = {(r.year, r.inventoryId): r.avg for r in stats.period_stat(df, "temp", "avg", "year").collect()}
    for r in w.collect():
        assert _close(r.w, y[(r.Year, r.ID)])


def test_feature_table_and_count(obs):
    df, _ = obs
    ft = feat.features_as_array(feat.feature_table(df, "temp", "dewp")).collect()
    assert len(ft) == 7
    by = {(r.year, r.inventoryId, r.dewp): (r.avg, r.features) for r in ft}
    assert by[(2000, "S1", 1.0)] == (15.0, [1.0])
    assert by[(2001, "S2", 5.0)] == (None, [5.0])
    last = by[(2001, None, None)]
    assert last[0] == 7.0 and math.isnan(last[1][0])
    assert feat.row_count(feat.feature_table(df, "temp", "dewp")).first().n_rows == 7


def test_string_aux_column_is_rejected(spark):
    df = spark.createDataFrame([("S1", 2000, 1.0, "x")], "ID string, Year int, temp double, note string")
    with pytest.raises(Exception):
        feat.feature_table(df, "temp", "note")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_measure_with_bad_values(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("S1", 2000, "1"), ("S1", 2000, "x"), ("S1", 2000, "3")], "id string, year int, temp string")
        assert stats.period_stat(df, "temp", "avg", "year").first().avg == 2.0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_nan_propagates_and_markers_are_averaged(spark):
    df = spark.createDataFrame(
        [("S1", 2000, float("nan")), ("S1", 2000, 1.0), ("S2", 2000, 10.0), ("S2", 2000, 9999.9)],
        "id string, year int, temp double",
    )
    got = {r.inventoryId: (r.avg) for r in stats.period_stat(df, "temp", "avg", "year").collect()}
    assert math.isnan(got["S1"]) and _close(got["S2"], 5004.95)
    sd = {r.inventoryId: r.stdev for r in stats.period_stat(df, "temp", "stdev", "year").collect()}
    assert math.isnan(sd["S1"])


def test_unknown_measure_fails(obs):
    df, _ = obs
    with pytest.raises(ValueError):
        stats.period_stat(df, "tmep", "avg", "year")


def test_same_path_twice_counts_twice(spark, obs):
    _, paths = obs
    once = read_csv(spark, paths, SCHEMA).count()
    assert read_csv(spark, paths + paths[:1], SCHEMA).count() == once + 5


def test_swapped_header_is_a_read_error(spark, scratch, obs):
    _, paths = obs
    swapped = _write(scratch, "swapped.csv", "ID,Year,Month,dewp,temp\nS1,2002,1,1.0,2.0\n")
    with pytest.raises(Exception):
        read_csv(spark, [paths[0], swapped], SCHEMA).collect()


def test_header_only_and_missing_path(spark, scratch):
    empty = _write(scratch, "empty.csv", "ID,Year,Month,temp,dewp\n")
    assert stats.period_stat(read_csv(spark, [empty], SCHEMA), "temp", "avg", "year").count() == 0
    with pytest.raises(Exception):
        read_csv(spark, [os.path.join(scratch, "nope.csv")], SCHEMA).collect()
    with pytest.raises(ValueError):
        read_csv(spark, [], SCHEMA)


def test_short_row_is_padded_and_leading_zeros_kept(spark, scratch):
    p = _write(scratch, "ragged.csv", "ID,Year,Month,temp,dewp\n010010,2000,1,5.0\n10010,2000,1,6.0,1.0,99\n")
    rows = read_csv(spark, [p], SCHEMA).collect()
    assert [r.ID for r in rows] == ["010010", "10010"]
    assert rows[0].dewp is None and rows[1].dewp == 1.0


def test_results_append_twice_doubles(spark, scratch, obs):
    _, paths = obs
    target = os.path.join(scratch, "averages")
    df = read_csv(spark, paths, SCHEMA)
    append_table(stats.period_stat(df, "temp", "avg", "year"), target)
    append_table(stats.period_stat(df, "temp", "avg", "month"), target)
    back = spark.read.option("mergeSchema", "true").parquet(target)
    assert back.count() == len(YEARLY) + len(MONTHLY)
    assert back.where("month IS NULL").count() == len(YEARLY)
    append_table(stats.period_stat(df, "temp", "avg", "year"), target)
    assert spark.read.option("mergeSchema", "true").parquet(target).count() == 2 * len(YEARLY) + len(MONTHLY)


def test_run_period_statistic_over_parquet(spark, scratch, obs):
    df, _ = obs
    src = os.path.join(scratch, "obs.parquet")
    df.write.parquet(src)
    target = os.path.join(scratch, "stdev")
    run_period_statistic(spark, [src], "temp", "stdev", "month", target)
    assert spark.read.parquet(target).count() == len(MONTHLY)


def test_current_state_table_needs_no_selection(spark, small_dir):
    from rowcompare import diff_rows
    from wxframe.operators.current import current_reports
    from wxframe.plans.loads import latest_reading_version

    raw = spark.read.parquet(f"{small_dir}/readings.parquet")
    want = current_reports(raw)
    plan = want._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    table = latest_reading_version(spark, small_dir)
    got = current_reports(table, already_current=True).select(want.columns)
    # Reading the table picks the newest row per key; using it adds nothing to that.
    steps = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Aggregate")
    assert steps(got) == steps(table) < steps(current_reports(table))
    err = diff_rows(got.columns, [tuple(r) for r in got.collect()], want.columns, [tuple(r) for r in want.collect()])
    assert err is None, err


def test_callers_own_csv_columns_and_shared_results(spark, scratch):
    source, target = os.path.join(scratch, "own"), os.path.join(scratch, "results")
    os.makedirs(source)
    with open(os.path.join(source, "a.csv"), "w") as f:  # made-up stations
        f.write("ID,Year,Month,MAX\n007,2001,1,10\n007,2001,2,20\n 8,2001,1,\n")
    schema = "ID string, Year int, Month int, MAX double"
    from pyspark.sql.types import StructType

    for grain in ("year", "month"):
        run_period_statistic(spark, source, "MAX", "avg", grain, target, schema=StructType.fromDDL(schema), results_fmt="json")
    rows = spark.read.json(target).select("year", "month", "inventoryId", "avg").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(2001, None, "007", 15.0), (2001, None, " 8", None), (2001, 1, "007", 10.0), (2001, 2, "007", 20.0), (2001, 1, " 8", None)], key=str
    )


def test_current_versions_are_whole_reports_on_ties(spark, odd_dir):
    from wxframe.operators.current import current_reports

    raw = spark.read.parquet(f"{odd_dir}/readings.parquet")
    for cols in (["year", "month", "day", "temp", "dewp"], ["year", "temp", "prcp", "report_type"]):
        cur = current_reports(raw, cols)
        keys = ["id", "observed_at", "ingested_at", *cols]
        # Every chosen version must equal one delivered row in all its columns.
        orphans = cur.select(*keys).exceptAll(raw.select(*keys).distinct())
        assert orphans.count() == 0, cols
        assert cur.count() == raw.where("id IS NOT NULL").select("id", "observed_at").distinct().count()
