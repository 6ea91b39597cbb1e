"""Top-k with ties: every row whose rank (1 + number of rows with a strictly
greater value in its partition) is within k.

Spark applies the limit on the rank before the shuffle, so each task passes on
only its own best rows and a large partition never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_with_ties(df: DataFrame, value: str, k: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` with rank <= ``k`` by descending ``value``, plus ``rank``.
    NULL values are not ranked; NULL partition keys form a partition."""
    best = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k)
