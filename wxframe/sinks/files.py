"""Result tables and text reports, written by Spark's own writers.

Appending works on any target. Replacing deletes what it replaces, so it only
ever touches folders that these functions name themselves: ``content`` of a
replaced table, and the partition folders of a partitioned one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTENT = "content"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def keep_folders_open(spark: SparkSession, folders: int) -> None:
    """Let each writing task keep a file open in each of up to ``folders`` partition
    folders. Otherwise it sorts its rows by folder before it writes the first one,
    and holds them all in memory. Running streams read this setting too, so it stays."""
    if int(spark.conf.get(_WRITERS)) < folders:
        spark.conf.set(_WRITERS, str(folders))


def append_table(df: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Add the rows to ``target``; existing rows stay, so a rerun duplicates."""
    df.write.format(fmt).options(**options).mode("append").save(target)


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``target`` and return the
    table as read back; reruns leave one copy."""
    df.write.mode("overwrite").parquet(f"{target}/{CONTENT}")
    return df.sparkSession.read.parquet(f"{target}/{CONTENT}")


def replace_partitions(df: DataFrame, target: str, *by: str) -> DataFrame:
    """Replace exactly the partitions of ``target`` (folders by the values of
    ``by``) that occur in ``df`` and return the table as read back. A filter on
    these columns opens the matching folders only."""
    # Rows of one partition come together, so it gets few files; adaptive
    # execution splits those that are too large over several tasks.
    rows = df.hint("rebalance", *by)
    rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*by).parquet(target)
    return read_partitions(df.sparkSession, target, df)


def read_partitions(spark: SparkSession, target: str, like: DataFrame) -> DataFrame:
    """The partitioned table at ``target`` with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(target).select(*like.columns)


def write_text_report(lines: DataFrame, target: str) -> None:
    """Write a one-column string DataFrame as text files under a new folder
    ``target``, one line per row, each ended by ``\\n``. An existing folder is
    an error rather than being replaced."""
    lines.write.option("lineSep", "\n").mode("errorifexists").text(target)
