"""Each job against its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import shutil

import duckdb
import pytest

from rowcompare import diff_rows
from wxframe.plans import analyses, loads, expected_sql, expected_sql_names, statistics, streams

TABLES = ["readings", "stations", "station_inventory", "countries", "text_lines", "requests"]
MODULES = [statistics, analyses, loads, streams]

# Jobs over the current reports pick any one row when distinct versions of a
# key share the latest arrival time; they are compared on odd tables without
# the keys that have such versions.
CURRENT_REPORTS = {
    "approx_temp_percentiles",
    "complete_monthly_series",
    "country_yearly_mean",
    "daily_station_summary",
    "degree_days_monthly",
    "estimated_missing_days",
    "exact_monthly_median",
    "extreme_rain_return_levels",
    "frost_days",
    "global_temperature_index",
    "grid_cell_yearly_mean",
    "heat_waves",
    "hottest_day_per_station_year",
    "latest_reading_version",
    "monthly_climatology",
    "monthly_precipitation_total",
    "monthly_temp_anomaly",
    "regional_climate_bulletin",
    "rolling_30_day_temp",
    "station_linear_fit",
    "station_rank_in_country",
    "station_warming_trend",
    "storm_episodes",
    "streaming_current_reports",
    "streaming_daily_summary",
    "suspect_temperatures",
    "top_hottest_stations",
    "weather_event_days",
    "year_over_year_change",
    "yearly_mean_revisions",
}
UNTIED = """
COPY (
  SELECT * FROM readings ANTI JOIN (
    SELECT id, observed_at FROM (SELECT DISTINCT * FROM readings)
    GROUP BY id, observed_at, ingested_at HAVING count(*) > 1) USING (id, observed_at)
) TO '{folder}/readings.parquet' (FORMAT parquet)
"""


@pytest.fixture(scope="module")
def untied_dir(odd_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("untied")
    for t in TABLES[1:]:
        shutil.copy(f"{odd_dir}/{t}.parquet", folder)
    _duck(odd_dir).execute(UNTIED.format(folder=folder))
    return str(folder)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder, name):
    df = _job(name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cur = _duck(folder).execute(expected_sql(name))
    cols = [d[0] for d in cur.description]
    err = diff_rows(df.columns, rows, cols, cur.fetchall())
    assert err is None, f"{name}: {err}"


@pytest.mark.parametrize("name", expected_sql_names())
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in expected_sql_names() if n not in CURRENT_REPORTS])
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(CURRENT_REPORTS & set(expected_sql_names())))
def test_odd_tables_without_ties(spark, untied_dir, name):
    _check(spark, untied_dir, name)
