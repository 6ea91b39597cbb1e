"""Tables with one row per key, kept as plain Parquet.

Every batch adds its rows in a folder of its own, named by the batch's number;
readers take the newest row of each key. A batch that is written again replaces
its own folder, so replays change nothing, and no write reads what is stored.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def add_batch(rows: DataFrame, target: str, batch: int | None = None) -> None:
    """Write ``rows`` as batch number ``batch`` of the table at ``target``. Without
    a number the time is taken, which suits jobs that run one after the other."""
    number = time.time_ns() if batch is None else batch
    rows.write.mode("overwrite").parquet(f"{target}/{BATCH}={number}")


def read_batches(spark: SparkSession, target: str, up_to: int | None = None) -> DataFrame:
    """All rows ever added, older versions of a key included, with their batch number."""
    rows = spark.read.parquet(target).withColumn(BATCH, F.col(BATCH).cast("long"))
    return rows if up_to is None else rows.where(F.col(BATCH) <= up_to)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys match NULL): the row with the greatest
    ``order_by`` values, ties broken by the remaining columns so the choice is
    deterministic. A ``max`` over a struct, combined map-side."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in [*order_by, *rest]])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def read_newest(spark: SparkSession, target: str, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """The row of each key with the greatest ``order_by`` values, and of equal
    ones the one added last."""
    return latest_per_key(read_batches(spark, target), keys, [*order_by, BATCH]).drop(BATCH)
