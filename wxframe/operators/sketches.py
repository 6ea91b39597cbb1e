"""Temperature distributions kept as quantile sketches, one per station and day.

A sketch holds a bounded summary of its values, and sketches merge. Percentiles
of any period, season or group of stations come from the stored sketches, without
reading the reports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.measures import valid_value
from wxframe.operators.current import current_reports
from wxframe.operators.daily import dated

# Size of a sketch: ranks are right to about half a percent, and exact while
# fewer values than this have been merged.
SKETCH_K = 800


def daily_sketches(readings: DataFrame) -> DataFrame:
    """(id, year, date, sketch) of the valid temperatures of the current reports,
    by local day; days without one are left out."""
    reports = dated(current_reports(readings, ["year", "month", "day", "temp"])).withColumn("t", valid_value("temp")).where("t is not null")
    return reports.groupBy("id", "year", "date").agg(F.kll_sketch_agg_double("t", F.lit(SKETCH_K)).alias("sketch"))


def percentiles(sketches: DataFrame, by: list[str], shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """(*by, n_valid, p<share>...) over all sketches of a group. A filter before
    this picks the period; merging starts before the shuffle."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(s)).alias(f"p{round(100 * s)}") for s in shares]
    return merged.select(*by, F.kll_sketch_get_n_double("sketch").alias("n_valid"), *found)
