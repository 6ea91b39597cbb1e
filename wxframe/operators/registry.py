"""The station registry: country resolution and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.geo import usable_coordinates
from wxframe.functions.text import strip_ws
from wxframe.operators.joins import broadcast_if_small

ELEV_MISSING = -999.9


def station_countries(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """(station_id, country, country_name) for stations whose country code,
    trimmed and upper-cased, is a known country; other stations are left out."""
    codes = countries.select(F.col("code").alias("country"), F.col("name").alias("country_name"))
    s = stations.select("station_id", F.upper(strip_ws("country")).alias("country"))
    return s.join(broadcast_if_small(codes), "country", "inner").select("station_id", "country", "country_name")


def station_details(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Publishable registry columns: trimmed name, country name (NULL when the
    code is unknown), coordinates, elevation with its marker as NULL."""
    codes = countries.select(F.col("code").alias("_code"), F.col("name").alias("country_name"))
    s = stations.select(
        "station_id",
        strip_ws("name").alias("name"),
        F.upper(strip_ws("country")).alias("_code"),
        "lat",
        "lon",
        F.when(F.col("elev_m") != F.lit(ELEV_MISSING), F.col("elev_m")).alias("elev_m"),
    )
    return s.join(broadcast_if_small(codes), "_code", "left").drop("_code")


def usable_stations(stations: DataFrame) -> DataFrame:
    """Stations whose coordinates can be placed on the globe."""
    return stations.where(usable_coordinates()).select("station_id", "lat", "lon")


# Registry checks, in report order: name and condition on a stations row.
_ISSUES = [
    ("no_coordinates", lambda: F.col("lat").isNull() | F.col("lon").isNull()),
    ("zero_coordinates", lambda: (F.col("lat") == 0) & (F.col("lon") == 0)),
    ("bad_coordinates", lambda: ~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180)),
    ("no_elevation", lambda: F.col("elev_m").isNull() | (F.col("elev_m") == F.lit(ELEV_MISSING))),
    ("period_reversed", lambda: F.col("end_date").isNotNull() & (F.col("end_date") < F.col("begin_date"))),
    ("unknown_country", lambda: F.col("country").isNull() | (F.col("country") == "") | F.col("_known").isNull()),
    ("name_padding", lambda: F.col("name").rlike(r"^\s|\s\z")),
    ("id_mismatch", lambda: F.col("station_id") != F.concat(F.col("usaf"), F.col("wban"))),
]


def registry_issues(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per (station_id, issue) that applies; clean stations do not appear.
    The country check is exact and case-sensitive."""
    known = countries.select(F.col("code").alias("country"), F.lit(True).alias("_known"))
    s = stations.join(broadcast_if_small(known), "country", "left")
    flags = F.array(*[F.when(F.coalesce(cond(), F.lit(False)), F.lit(name)) for name, cond in _ISSUES])
    return s.select("station_id", F.explode(F.array_compact(flags)).alias("issue"))


def renamed_stations(stations: DataFrame, sites: DataFrame) -> DataFrame:
    """(station_id, successor_id, name, gap_days): stations that went on under a
    new code, each with the next code.

    Codes belong to one station when they share a site (``group_id`` in ``sites``,
    from ``spatial.colocated_groups``) and a name, whatever its case, accents and
    outer spaces. They follow each other by first day, so every code has one
    successor and one predecessor at most. ``gap_days`` counts the days without
    either, negative where both were open, NULL where the older code has no last day.
    Stations without a name, place or first day are left out."""
    name = F.nullif(strip_ws("name"), F.lit(""))
    known = stations.select("station_id", name.alias("name"), "begin_date", "end_date").dropna(subset=["name", "begin_date"])
    known = known.join(sites.select("station_id", "group_id"), "station_id").withColumn("same_name", F.collate("name", "UNICODE_CI_AI"))
    codes = Window.partitionBy("group_id", "same_name").orderBy("begin_date", "station_id")
    gap = F.date_diff(F.lead("begin_date").over(codes), F.col("end_date")) - 1
    return known.select("station_id", F.lead("station_id").over(codes).alias("successor_id"), "name", gap.alias("gap_days")).where("successor_id is not null")


CODE_LENGTH = 11


def repaired_codes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``readings`` with the registered ``station_id`` of each report and how it
    was found (``outcome``): ``as_is``, ``repaired`` (outer spaces removed, lost
    leading zeros put back) or ``unmatched`` with a NULL ``station_id``."""
    codes = broadcast_if_small(stations.select("station_id").distinct())
    bare = F.nullif(F.trim("id"), F.lit(""))
    repaired = F.when(F.length(bare) < CODE_LENGTH, F.lpad(bare, CODE_LENGTH, "0")).otherwise(bare)
    found = (
        readings.withColumn("_repaired", repaired)
        .join(codes.withColumnRenamed("station_id", "_exact"), F.col("id") == F.col("_exact"), "left")
        .join(codes.withColumnRenamed("station_id", "_close"), F.col("_exact").isNull() & (F.col("_repaired") == F.col("_close")), "left")
    )
    outcome = F.when(F.col("_exact").isNotNull(), "as_is").when(F.col("_close").isNotNull(), "repaired").otherwise("unmatched")
    return found.withColumns({"station_id": F.coalesce("_exact", "_close"), "outcome": outcome}).drop("_repaired", "_exact", "_close")
