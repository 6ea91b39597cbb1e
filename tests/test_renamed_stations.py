"""Codes of one station, on made-up registry rows and against a plain pairing."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from datetime import date

from wxframe.operators import registry, spatial
from wxframe.plans import analyses


def test_names_places_and_periods(spark):
    day = lambda y, d=1: date(y, 1, d)
    rows = [
        ("a", "Île Vorne ", 50.0, 8.0, day(2000), day(2005, 10)),
        ("b", "ÎLE VORNE", 50.001, 8.0, day(2005, 12), None),  # composed and decomposed accents
        ("c", "ile vorne", 50.0, 8.001, day(2010), day(2011)),
        ("d", "Ile Vorne", 10.0, 8.0, day(2012), None),  # elsewhere
        ("e", "Kelva", 50.0, 8.0, day(2001), day(2002)),  # same place, other name
        ("f", "Kelva", None, None, day(2003), day(2004)),
        ("g", " ", 50.0, 8.0, day(2003), day(2004)),
        ("h", None, 50.0, 8.0, day(2003), day(2004)),
        ("i", "Kelva", 50.0, 8.0, None, day(2004)),
        ("j", "Kelva", 50.0, 8.0, day(2001, 31), None),  # both open for a while
    ]
    stations = spark.createDataFrame(rows, "station_id string, name string, lat double, lon double, begin_date date, end_date date")
    got = sorted(map(tuple, registry.renamed_stations(stations, spatial.colocated_groups(spark, stations)).collect()))
    assert got == [("a", "b", "Île Vorne", 1), ("b", "c", "ÎLE VORNE", None), ("e", "j", "Kelva", -336)]
    assert registry.renamed_stations(stations.limit(0), spatial.colocated_groups(spark, stations)).collect() == []


def test_against_a_plain_pairing(spark, odd_dir):
    stations = spark.read.parquet(f"{odd_dir}/stations.parquet")
    sites = {r["station_id"]: r["group_id"] for r in spatial.colocated_groups(spark, stations).collect()}
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.strip()) if not unicodedata.combining(c)).lower()
    codes = defaultdict(list)
    for r in stations.collect():
        if r["station_id"] in sites and r["name"] and r["name"].strip() and r["begin_date"]:
            codes[sites[r["station_id"]], plain(r["name"])].append((r["begin_date"], r["station_id"]))
    expected = {(a, b) for c in codes.values() for (_, a), (_, b) in zip(sorted(c), sorted(c)[1:])}
    got = analyses.renamed_stations(spark, odd_dir).collect()
    assert {(r["station_id"], r["successor_id"]) for r in got} == expected and len(got) == len(expected)
