"""Neighbourhoods of registered stations, without comparing all pairs.

Stations are placed on the unit sphere and bucketed into a 3-D grid of cubes.
Candidate pairs come from an equi-join of each station with the 27 cubes
around its own, so the work grows with the number of nearby stations, not
with the square of all stations. Straight-line (chord) distance between
points on the sphere grows with great-circle distance, which makes the grid
exact:

* every point outside a station's 3x3x3 block of cubes is at least as far as
  the nearest face of that block, so a nearest candidate closer than that is
  the true nearest neighbour; stations without such a guarantee retry on a
  coarser grid, the last of which holds every station in one block;
* for a fixed radius, cubes at least as wide as the radius's chord contain
  every linked pair.

Stations at identical coordinates are first collapsed into one site, so a
site reused by many relocated stations does not create a quadratic number of
pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.geo import chord_to_km, haversine_km, km_to_chord, unit_vector, usable_coordinates
from wxframe.operators.components import connected_components

# Cube edge lengths, in chord units of the unit sphere, from fine to the
# global level (about 12 km, 100 km, 800 km, everything).
NEAREST_LEVELS = (2.0**-9, 2.0**-6, 2.0**-3, 2.0)
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _sites(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable stations with site coordinates, sites with x, y, z and the
    smallest station_id ``site`` and station count ``n``)."""
    usable = stations.where(usable_coordinates()).select("station_id", "lat", "lon")
    sites = usable.groupBy("lat", "lon").agg(F.min("station_id").alias("site"), F.count(F.lit(1)).alias("n"))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    sites = sites.select("site", "n", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    return usable, sites


def _cell(c: float, axis: str):
    return F.floor(F.col(axis) / F.lit(c)).cast("long")


def _with_cell(df: DataFrame, c: float) -> DataFrame:
    return df.withColumns({"cx": _cell(c, "x"), "cy": _cell(c, "y"), "cz": _cell(c, "z")})


def _probes(df: DataFrame, c: float) -> DataFrame:
    """Each row once per cube of its 3x3x3 block, as (px, py, pz)."""
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(d).alias("d")) for a, b, d in _OFFSETS])
    e = _with_cell(df, c).withColumn("_o", F.explode(offsets))
    return e.withColumns(
        {"px": F.col("cx") + F.col("_o.a"), "py": F.col("cy") + F.col("_o.b"), "pz": F.col("cz") + F.col("_o.d")}
    ).drop("_o")


def _block_gap(c: float):
    """Chord distance from a point to the nearest face of its 3x3x3 block."""
    gaps = []
    for axis, cell in (("x", "cx"), ("y", "cy"), ("z", "cz")):
        lo = (F.col(cell) - 1) * F.lit(c)
        hi = (F.col(cell) + 2) * F.lit(c)
        gaps += [F.col(axis) - lo, hi - F.col(axis)]
    return F.least(*gaps)


def nearest_station(stations: DataFrame) -> DataFrame:
    """For each usable station with another usable station: the nearest one
    (smallest station_id on ties) and the haversine distance in km."""
    from wxframe.session import checkpoint_root

    checkpoint_root(stations.sparkSession)
    usable, sites = _sites(stations)

    # Stations sharing a site: the nearest is the smallest other id there, at 0 km.
    firsts = sites.select("lat", "lon", "site", "n")
    at_site = usable.join(firsts, ["lat", "lon"], "inner")
    seconds = at_site.where(F.col("station_id") != F.col("site")).groupBy("lat", "lon").agg(
        F.min("station_id").alias("second")
    )
    shared = (
        at_site.where(F.col("n") >= 2)
        .join(seconds, ["lat", "lon"], "inner")
        .select(
            "station_id",
            F.when(F.col("station_id") == F.col("site"), F.col("second")).otherwise(F.col("site")).alias("neighbor_id"),
            F.lit(0.0).alias("distance_km"),
        )
    )

    # Single-station sites: search other sites level by level.
    pending = sites.where(F.col("n") == 1).select("site", "lat", "lon", "x", "y", "z")
    found = []
    for i, c in enumerate(NEAREST_LEVELS):
        last = i == len(NEAREST_LEVELS) - 1
        index = _with_cell(sites, c).select(
            F.col("site").alias("cand"),
            F.col("lat").alias("clat"),
            F.col("lon").alias("clon"),
            F.col("cx").alias("px"),
            F.col("cy").alias("py"),
            F.col("cz").alias("pz"),
        )
        probes = _probes(pending, c)
        pairs = probes.join(index, ["px", "py", "pz"], "inner").where(F.col("cand") != F.col("site"))
        dist = haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"))
        best = pairs.groupBy("site", "cx", "cy", "cz", "x", "y", "z").agg(
            F.min(F.struct(dist.alias("d"), F.col("cand").alias("cand"))).alias("_b")
        )
        gap_km = F.lit(float("inf")) if last else chord_to_km(_block_gap(c))
        # Materialise the level once: it feeds both the answers and the next level.
        best = best.withColumn("_ok", F.col("_b.d") < gap_km).checkpoint()
        found.append(
            best.where("_ok").select(
                F.col("site").alias("station_id"),
                F.col("_b.cand").alias("neighbor_id"),
                F.col("_b.d").alias("distance_km"),
            )
        )
        if last:
            break
        pending = pending.join(best.where("_ok").select("site"), "site", "left_anti")
        if pending.isEmpty():
            break
    out = shared
    for f in found:
        out = out.unionByName(f)
    return out


def colocated_groups(spark: SparkSession, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Connected components of usable stations linked when within ``radius_km``
    (chains count). One row per usable station: ``group_id`` = smallest
    station_id of its group, ``group_size`` = stations in the group.

    The number of rounds grows with the logarithm of the longest chain.
    """
    from wxframe.session import checkpoint_root

    checkpoint_root(spark)
    usable, sites = _sites(stations)
    c = km_to_chord(radius_km) * 1.000001
    index = _with_cell(sites, c).select(
        F.col("site").alias("other"),
        F.col("lat").alias("olat"),
        F.col("lon").alias("olon"),
        F.col("cx").alias("px"),
        F.col("cy").alias("py"),
        F.col("cz").alias("pz"),
    )
    pairs = _probes(sites.select("site", "lat", "lon", "x", "y", "z"), c).join(index, ["px", "py", "pz"], "inner")
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon"))
    edges = pairs.where((F.col("site") != F.col("other")) & (dist <= F.lit(radius_km))).select(
        F.col("site").alias("src"), F.col("other").alias("dst")
    )
    groups = connected_components(edges)
    labels = sites.join(groups, sites.site == groups.node, "left").select("site", F.coalesce("component", "site").alias("label"))
    st = usable.join(sites.select("lat", "lon", "site"), ["lat", "lon"], "inner").join(
        labels, "site", "inner"
    )
    sizes = st.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return st.join(sizes, "label", "inner").select("station_id", F.col("label").alias("group_id"), "group_size")
