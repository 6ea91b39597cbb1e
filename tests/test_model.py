"""The temperature model against a least-squares solve of the same rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

from datadirs import data_root
from wxframe.plans import analyses

ROWS = """
WITH cur AS (
  SELECT * FROM read_parquet('{d}/readings.parquet') WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ingested_at DESC) = 1)
SELECT year, temp, dewp, slp, wdsp FROM cur
WHERE year IS NOT NULL
  AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> 9999.9
  AND dewp IS NOT NULL AND NOT isnan(dewp) AND dewp <> 9999.9
  AND slp IS NOT NULL AND NOT isnan(slp) AND slp <> 9999.9
  AND wdsp IS NOT NULL AND NOT isnan(wdsp) AND wdsp <> 999.9
"""


def test_model_matches_least_squares(spark):
    d = os.path.join(data_root(), "sf0.01")
    data = np.array(duckdb.sql(ROWS.format(d=d)).fetchall(), dtype=float)
    train, test = data[data[:, 0] <= 2019], data[data[:, 0] >= 2020]
    x = np.column_stack([np.ones(len(train)), train[:, 2:]])
    coef, *_ = np.linalg.lstsq(x, train[:, 1], rcond=None)
    pred = np.column_stack([np.ones(len(test)), test[:, 2:]]) @ coef
    rmse = float(np.sqrt(np.mean((pred - test[:, 1]) ** 2)))
    got = {r.term: r.value for r in analyses.temperature_model(spark, d).collect()}
    assert set(got) == {"intercept", "dewp", "slp", "wdsp", "n_train", "n_test", "test_rmse"}
    for term, want in zip(["intercept", "dewp", "slp", "wdsp"], coef):
        assert math.isclose(got[term], want, rel_tol=1e-6, abs_tol=1e-6), term
    assert got["n_train"] == len(train) and got["n_test"] == len(test)
    assert math.isclose(got["test_rmse"], rmse, rel_tol=1e-6)
