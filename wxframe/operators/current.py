"""Current reports: the latest delivered version of each (station, observation time).

Corrections (``COR``) and re-deliveries arrive later than the report they
revise. The current version of a key is the row with the greatest
``ingested_at``; exact repeats collapse and NULL station codes are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("id", "observed_at")


def current_reports(readings: DataFrame, columns: Sequence[str] | None = None, already_current: bool = False) -> DataFrame:
    """Latest version per (id, observed_at), carrying ``columns`` (all by default).

    Rows are shuffled once on their fine-grained key, so a station with a huge
    share of the reports is spread over many tasks, and reduced there with
    ``max(struct(ingested_at, ...))``. Nearly every key occurs once, so combining
    before the shuffle would only sort all rows twice. Only the requested
    columns travel. Ties on ``ingested_at`` are broken by the carried values,
    which keeps the choice deterministic.

    ``already_current`` declares that ``readings`` holds each key once (a
    current-state table that the loads keep) and skips the selection.
    """
    if columns is None:
        columns = [c for c in readings.columns if c not in KEY]
    carried = [c for c in columns if c not in KEY and c != "ingested_at"]
    wanted = [c for c in readings.columns if c in KEY or c in columns or c == "ingested_at"]
    base = readings.where(F.col("id").isNotNull()).select(*wanted)
    if already_current:
        return base
    latest = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in carried])).alias("_v")
    out = base.repartition(*KEY).groupBy(*KEY).agg(latest)
    return out.select(*[F.col(c) if c in KEY else F.col(f"_v.{c}").alias(c) for c in wanted])
