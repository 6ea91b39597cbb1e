"""Stations grouped by climate: k-means over their normal temperatures.

Each station is one point of twelve monthly normals. The first groups are equal
shares of the stations by mean temperature; means and assignment then alternate
until the centres rest. A step is one aggregation, and only the centres reach the
driver. (Spark ML's KMeans fails on fewer different points than groups.)
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.operators.climate import climatology
from wxframe.session import checkpoint_root

MONTHS = range(1, 13)
# Centres rest when none moves further than this (°F). A station may then be
# nearer to another centre than to its own by twice as much at most.
AT_REST = 0.04
SAME_POINT = 1e-9


def normal_points(readings: DataFrame) -> DataFrame:
    """(id, point): the normals of January to December of the stations that have all twelve."""
    normals = climatology(readings)
    wide = normals.groupBy("id").agg(*[F.max(F.when(F.col("month") == m, F.col("normal_temp"))).alias(f"m{m}") for m in MONTHS])
    return wide.dropna().select("id", F.array(*[f"m{m}" for m in MONTHS]).alias("point"))


def _distance(centre: Column) -> Column:
    squares = F.zip_with("point", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _array(centres: list[list[float]]) -> Column:
    return F.array(*[F.array(*map(F.lit, c)) for c in centres])


def _nearest(centres: list[list[float]]) -> Column:
    """Struct (distance, k) of the nearest centre."""
    return F.array_min(F.transform(_array(centres), lambda c, k: F.struct(_distance(c).alias("distance"), k.alias("k"))))


def _means(assigned: DataFrame) -> list:
    """One row per group k, coldest first: its centre, size and farthest point."""
    centre = F.array(*[F.avg(F.col("point")[i]) for i in range(len(MONTHS))])
    groups = assigned.groupBy("near.k").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("near.distance", "id", "point")).alias("far"), centre.alias("centre"))
    return sorted(groups.collect(), key=lambda r: (sum(r["centre"]), r["k"]))


def group_points(points: DataFrame, groups: int = 5) -> DataFrame:
    """(id, climate_group, group_size, distance) for the rows (id, point).

    Groups are numbered from the coldest, from 1, and ``distance`` leads to the mean of
    the group's points. A group that loses all its points starts again at the
    point farthest from its centre; fewer different points than ``groups``
    give one group each. An empty table gives an empty result."""
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    level = F.aggregate("point", F.lit(0.0), lambda total, x: total + x)
    cuts = points.select(F.percentile_approx(level, [k / groups for k in range(1, groups + 1)])).first()[0]
    if cuts is None:
        return points.select("id", F.lit(0).alias("climate_group"), F.lit(0).cast("long").alias("group_size"), F.lit(0.0).alias("distance"))
    share = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < level))
    centres = [r["centre"] for r in _means(points.withColumn("near", F.struct(F.lit(0.0).alias("distance"), share.alias("k"))))]
    while True:
        assigned = points.withColumn("near", _nearest(centres))
        found = _means(assigned)
        moved = max(math.dist(r["centre"], centres[r["k"]]) for r in found)
        farthest = max((r["far"] for r in found), key=lambda f: (f["distance"], f["id"]))
        centres = [r["centre"] for r in found]
        if len(found) < groups and farthest["distance"] > SAME_POINT:
            centres.append(farthest["point"])
        elif moved <= AT_REST:
            break
    # Groups are numbered by their place in ``found``.
    place = F.array_position(F.array(*[F.lit(r["k"]) for r in found]), F.col("near.k")).cast("int")
    sizes = F.array(*[F.lit(r["n"]).cast("long") for r in found])
    out = assigned.withColumn("climate_group", place)
    return out.select("id", "climate_group", F.element_at(sizes, F.col("climate_group")).alias("group_size"), _distance(F.element_at(_array(centres), F.col("climate_group"))).alias("distance"))


def climate_groups(readings: DataFrame, groups: int = 5) -> DataFrame:
    """``group_points`` of all stations with a normal for every month."""
    return group_points(normal_points(readings), groups)
