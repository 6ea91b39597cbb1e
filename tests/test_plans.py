"""Physical plan shape: column pruning, shuffles, broadcasts, no Python."""

from __future__ import annotations

import pytest

from wxframe.operators import climate, stats
from wxframe.operators.current import current_reports
from wxframe.plans import analyses, statistics
from wxframe.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_mean_reads_three_columns_and_shuffles_once(spark, small_dir):
    r = read_table(spark, small_dir, "readings")
    plan = _plan(stats.period_stat(r, "temp", "avg", "year", ordered=False))
    assert "ReadSchema: struct<id:string,year:int,temp:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    ordered = _plan(stats.period_stat(r, "temp", "avg", "year"))
    assert "rangepartitioning" in ordered


def test_current_reports_shuffle_on_fine_key(spark, small_dir):
    r = read_table(spark, small_dir, "readings")
    plan = _plan(current_reports(r, ["year", "temp"]))
    assert "hashpartitioning(id#" in plan and "observed_at#" in plan.split("hashpartitioning(")[1].split(")")[0]
    assert "partial_max" in plan
    assert "prcp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dimension_side_is_broadcast(spark, small_dir):
    r = read_table(spark, small_dir, "readings")
    df = climate.country_yearly_mean(r, read_table(spark, small_dir, "stations"), read_table(spark, small_dir, "countries"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BuildRight" in plan


@pytest.mark.parametrize(
    "job",
    [
        statistics.station_year_clean_summary,
        statistics.station_period_rollup,
        statistics.feature_vectors,
        analyses.daily_station_summary,
        analyses.reporting_gaps,
        analyses.longest_reporting_gap,
        analyses.rolling_30_day_temp,
        analyses.top_words,
        analyses.serve_requests,
        analyses.nearest_station,
        analyses.inventory_reconciliation,
        analyses.duplicate_requests,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_gap_window_runs_over_day_summaries(spark, small_dir):
    plan = _plan(analyses.reporting_gaps(spark, small_dir))
    window_input = plan.split("Window")[1]
    assert "HashAggregate" in window_input or "SortAggregate" in window_input
