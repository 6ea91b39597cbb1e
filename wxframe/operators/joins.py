"""Joins against dimension tables (station registry, countries).

A dimension is broadcast only after its estimated size has been checked
against a bound; above the bound the join falls back to Spark's shuffle join.
Adaptive execution may still turn a shuffle join into a broadcast at runtime
once real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (file sizes for scans, propagated
    through filters and projections), or None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``max_bytes``;
    otherwise return it unchanged so the planner uses a shuffle join."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
