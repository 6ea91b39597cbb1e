"""Named parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``. Filters and projections applied
    later are pushed into the parquet scan by Catalyst."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` for a file stream. The pattern matches the table
    itself, so that a single file and a folder of part files both stream
    whole. A missing table raises here instead of giving an empty stream."""
    read_table(spark, data_dir, name)
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
