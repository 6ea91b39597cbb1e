"""Jobs over headered CSV files with columns of the caller's own."""

from __future__ import annotations

import math

import pytest

from wxframe.plans.statistics import feature_table_row_count, file_feature_table
from wxframe.sources.files import read_columns


@pytest.fixture()
def own_files(tmp_path):
    """200 files with one header, and one whose columns are in another order."""
    for k in range(200):
        (tmp_path / f"{k}.csv").write_text(f"ID,Year,MAX,DEW\n0{k % 7},2001,{k},5.5\n0{k % 7},2001,,\n")
    (tmp_path / "other.csv").write_text("dew,max,extra,year,id\n5.5,1000,x,2001,00\n?,7,x,2001,00\n")
    return [str(p) for p in sorted(tmp_path.glob("*.csv"))]


def test_one_scan_per_header(spark, own_files):
    found = read_columns(spark, own_files, ["id", "year", "MAX"])
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 2
    assert found.count() == 402 and ("00", "2001", "1000") in {tuple(r) for r in found.collect()}


def test_feature_table(spark, own_files):
    rows = {(r.year, r.inventoryId, r.DEW): (r.avg, r.features) for r in file_feature_table(spark, own_files, "MAX", "DEW").collect()}
    values = [k for k in range(200) if k % 7 == 0] + [1000]
    assert len(rows) == 14 and rows[2001, "00", 5.5] == (pytest.approx(sum(values) / len(values)), [5.5])
    assert rows[2001, "00", None][0] == 7 and math.isnan(rows[2001, "00", None][1][0])
    assert feature_table_row_count(spark, "", "MAX", "DEW", own_files, "csv").first().n_rows == 14


def test_missing_inputs_fail(spark, own_files):
    with pytest.raises(ValueError, match="no column WIND"):
        file_feature_table(spark, own_files, "WIND", "DEW")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        file_feature_table(spark, [*own_files, own_files[0] + "x"], "MAX", "DEW")
