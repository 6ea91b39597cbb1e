"""Station neighbourhoods against all-pairs brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from datadirs import data_root
from wxframe.operators.spatial import colocated_groups, nearest_station

SCHEMA = "station_id string, lat double, lon double"

# Made-up stations for the test: a site shared by three codes, a chain of
# stations 0.8 km apart, points across the date line and near a pole, an
# isolated island, and unusable coordinates.
SYNTHETIC = [
    ("S001", 10.0, 20.0),
    ("S002", 10.0, 20.0),
    ("S003", 10.0, 20.0),
    ("C001", 50.0, 5.0),
    ("C002", 50.0072, 5.0),
    ("C003", 50.0144, 5.0),
    ("D001", 0.5, 179.999),
    ("D002", 0.5, -179.999),
    ("P001", 89.99, 0.0),
    ("P002", 89.99, 180.0),
    ("I001", -60.0, -120.0),
    ("Z001", 0.0, 0.0),
    ("N001", None, 12.0),
    ("B001", 95.0, 10.0),
]


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _usable(rows):
    return [
        r
        for r in rows
        if r[1] is not None and r[2] is not None and not (r[1] == 0 and r[2] == 0) and -90 <= r[1] <= 90 and -180 <= r[2] <= 180
    ]


def _brute_nearest(rows):
    u = _usable(rows)
    out = {}
    for i, (sid, la, lo) in enumerate(u):
        best = None
        for j, (oid, la2, lo2) in enumerate(u):
            if i == j:
                continue
            d = float(_hav(la, lo, la2, lo2))
            if best is None or (d, oid) < best:
                best = (d, oid)
        if best:
            out[sid] = (best[1], best[0])
    return out


def _brute_groups(rows, radius=1.0):
    u = _usable(rows)
    parent = list(range(len(u)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(u)):
        for j in range(i + 1, len(u)):
            if _hav(u[i][1], u[i][2], u[j][1], u[j][2]) <= radius:
                parent[find(i)] = find(j)
    comp = {}
    for i in range(len(u)):
        comp.setdefault(find(i), []).append(u[i][0])
    return {sid: (min(m), len(m)) for m in comp.values() for sid in m}


def _table_rows(spark, sf):
    st = spark.read.parquet(os.path.join(data_root(), sf, "stations.parquet")).select("station_id", "lat", "lon")
    return [tuple(r) for r in st.collect()]


@pytest.mark.parametrize("source", ["synthetic", "sf0.1", "odd"])
def test_nearest_matches_brute_force(spark, source):
    rows = SYNTHETIC if source == "synthetic" else _table_rows(spark, source)
    got = {r.station_id: (r.neighbor_id, r.distance_km) for r in nearest_station(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _brute_nearest(rows)
    assert got.keys() == want.keys()
    for k, (nid, d) in want.items():
        assert got[k][0] == nid, k
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("source", ["synthetic", "sf0.1", "odd"])
def test_groups_match_brute_force(spark, source):
    rows = SYNTHETIC if source == "synthetic" else _table_rows(spark, source)
    got = {r.station_id: (r.group_id, r.group_size) for r in colocated_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute_groups(rows)


def test_chain_forms_one_group(spark):
    got = {r.station_id: (r.group_id, r.group_size) for r in colocated_groups(spark, spark.createDataFrame(SYNTHETIC, SCHEMA)).collect()}
    assert got["C003"] == ("C001", 3)
    assert got["S002"] == ("S001", 3)
    assert got["I001"] == ("I001", 1)
