"""Per-station period statistics: the mean and sample standard deviation of a
chosen measure per station and year or month, and related summaries.

These follow the original statistic jobs: the station code is used as stored,
NULL keys form their own groups, missing-value markers are ordinary numbers,
NaN propagates and repeated rows count each time. Each statistic is one
``groupBy().agg()`` with partial aggregation before the shuffle, so a station
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.measures import MARKERS, measure_value, valid_value

GRAINS = {"year": ("year",), "month": ("year", "month")}
STATISTICS = {"avg": F.avg, "stdev": F.stddev_samp}


def key_projection(df: DataFrame, id_col: str = "id", year_col: str = "year", month_col: str = "month") -> DataFrame:
    """Rename the delivered keys to the result names ``year``, ``month`` and
    ``inventoryId`` and keep every other column."""
    renames = {year_col: "year", month_col: "month", id_col: "inventoryId"}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def period_stat(
    df: DataFrame,
    measure: str,
    stat: str = "avg",
    grain: str = "year",
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """``stat`` (``avg`` or ``stdev``) of ``measure`` per period and station.

    Output columns: ``year``, [``month``], ``inventoryId``, the ``by`` columns,
    then the statistic named ``avg`` or ``stdev``. ``ordered`` sorts by the
    period ascending, NULL first (a range shuffle; turn it off when the
    consumer does not need the order).
    """
    if stat not in STATISTICS:
        raise ValueError(f"unknown statistic {stat!r}")
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    value = measure_value(df.schema, measure)
    period = GRAINS[grain]
    keys = [F.col(c).alias(c) for c in period] + [F.col("id").alias("inventoryId")] + [F.col(c) for c in by]
    out = df.groupBy(*keys).agg(STATISTICS[stat](value).alias(stat))
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in period])
    return out


def clean_summary(readings: DataFrame, measure: str = "temp") -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the valid values
    (not NULL, NaN or the marker) per (year, station); NULL ids and years are
    left out."""
    v = valid_value(measure)
    return (
        readings.where(F.col("id").isNotNull() & F.col("year").isNotNull())
        .groupBy(F.col("year"), F.col("id").alias("inventoryId"))
        .agg(
            F.count(v).alias("n_valid"),
            F.avg(v).alias(f"{measure}_mean"),
            F.stddev_samp(v).alias(f"{measure}_stdev"),
            F.min(v).alias(f"{measure}_min"),
            F.max(v).alias(f"{measure}_max"),
        )
    )


def all_measures_monthly(readings: DataFrame) -> DataFrame:
    """Monthly means of every numeric measure per station, each over its own
    valid values, in one aggregation."""
    measures = list(MARKERS)
    return (
        readings.where(F.col("id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", F.col("id").alias("inventoryId"))
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(valid_value(m)).alias(m) for m in measures])
    )


def period_rollup(readings: DataFrame, measure: str = "temp") -> DataFrame:
    """Means at three levels in one pass: (station, year, month), (station,
    year) and station. ``rollup`` expands each row once per level inside the
    map-side aggregation, so the data is read and shuffled once."""
    value = measure_value(readings.schema, measure)
    g = (
        readings.where(F.col("id").isNotNull())
        .rollup("id", "year", "month")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(value).alias("n"),
            F.avg(value).alias("avg"),
        )
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "year").when(F.col("_g") == 3, "all")
    return g.where(F.col("_g") != 7).select(
        level.alias("level"), "id", "year", "month", "n", "avg"
    )
