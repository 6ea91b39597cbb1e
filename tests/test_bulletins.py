"""Climate groups, return levels and regional bulletins on small made-up figures."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

from wxframe.operators import bulletins, climate_groups
from wxframe.plans import analyses


def check_groups(points: dict, rows: list, groups: int) -> None:
    """All that a settled grouping must fulfil, computed anew."""
    own = {r["id"]: r["climate_group"] for r in rows}
    assert len(rows) == len(own) and own.keys() == points.keys()
    different = len({tuple(p) for p in points.values()})
    assert set(own.values()) == set(range(1, min(groups, different) + 1))
    members = {g: [points[i] for i in own if own[i] == g] for g in set(own.values())}
    centres = {g: [sum(c) / len(m) for c in zip(*m)] for g, m in members.items()}
    for r in rows:
        far = {g: math.dist(points[r["id"]], c) for g, c in centres.items()}
        assert r["group_size"] == len(members[r["climate_group"]])
        assert abs(r["distance"] - far[r["climate_group"]]) < 1e-6
        assert r["distance"] <= min(far.values()) + 0.1


def test_groups_are_settled(spark):
    rng = random.Random(5)
    spread = {f"s{i}": [rng.gauss(60, 20)] * 6 + [rng.gauss(40, 9) for _ in range(6)] for i in range(80)}
    few = {f"s{i}": [float(i % 3)] * 12 for i in range(7)}
    lone = {f"s{i}": [0.1 if i else 99.0] * 12 for i in range(30)}
    for points, groups in ((spread, 5), (few, 5), (lone, 2), ({"a": [1.0] * 12}, 5), (few, 1)):
        df = spark.createDataFrame(list(points.items()), "id string, point array<double>")
        check_groups(points, climate_groups.group_points(df, groups).collect(), groups)
        assert climate_groups.group_points(df.limit(0), groups).collect() == []


def test_groups_of_the_stations(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    points = {r["id"]: r["point"] for r in climate_groups.normal_points(readings).collect()}
    check_groups(points, analyses.climate_groups(spark, odd_dir).collect(), 5)


def test_return_levels(spark):
    most = [1.0, 2.0, 1.5, 3.0, 2.5, 1.0, 2.0, 4.0, 1.0, 2.0]
    at = lambda y, h: datetime(y, 7, 1, h, tzinfo=timezone.utc)
    rows = [("a", 2000 + i, 7, 1, at(2000 + i, h), at(2000 + i, h), f"{v / 2:.2f}") for i, v in enumerate(most) for h in (3, 9)]
    rows += [("a", 2030, 7, 1, at(2030, 1), at(2030, 1), "99.99"), ("b", 2000, 7, 1, at(2000, 1), at(2000, 1), "5.00")]
    rows += [("c", 2000 + i, 7, 1, at(2000 + i, 1), at(2000 + i, 1), "0.50") for i in range(12)]
    readings = spark.createDataFrame(rows, "id string, year int, month int, day int, observed_at timestamp, ingested_at timestamp, prcp string")
    a, c = sorted(bulletins.return_levels(readings).collect())
    assert (a.id, a.n_years, a.mean_max) == ("a", 10, 2.0)
    assert abs(a.level_10 - (2 + 1.304551 * math.sqrt(8.5 / 9))) < 1e-6 and a.level_50 > a.level_10
    assert tuple(c) == ("c", 12, 0.5, 0.5, 0.5)


def test_equal_months_set_no_record(spark):
    rows = [("a", y, 1, datetime(y, 1, 1, tzinfo=timezone.utc), t) for y, t in [(2000, 10.0), (2001, 20.0), (2002, 20.0), (2003, 12.0)]]
    rows.append(("b", 2000, 1, datetime(2000, 1, 1, tzinfo=timezone.utc), 50.0))
    readings = spark.createDataFrame([(*r[:4], r[3], r[4]) for r in rows], "id string, year int, month int, observed_at timestamp, ingested_at timestamp, temp double")
    stations = spark.createDataFrame([("a", " aa "), ("b", "AA"), ("b", "AA"), ("c", None)], "station_id string, country string")
    countries = spark.createDataFrame([("AA", "Aland", "North")], "code string, name string, region string")
    got = sorted(map(tuple, bulletins.regional_bulletin(readings, stations, countries).collect()))
    assert got == [
        ("North", 2000, 1, 2, -2.75, 4, 3, 0, 1),
        ("North", 2001, 1, 1, 4.5, 4, 1, 0, 0),
        ("North", 2002, 1, 1, 4.5, 4, 1, 0, 0),
        ("North", 2003, 1, 1, -3.5, 4, 4, 0, 0),
    ]
