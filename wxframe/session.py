"""Where jobs keep the tables they write.

Jobs that store results (results tables, current-state tables, checkpoints of
streams) write below the shared folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be set by the deployment; only a local session with
no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CONF_KEY, None)
        except Exception:
            value = None
    return value or None


def group_unions_afresh(spark: SparkSession) -> None:
    """Make Spark shuffle a union before it groups or joins it.

    Spark 4.1 takes a union of tables that are partitioned alike for partitioned
    itself. When adaptive execution merges the partitions of each table in its
    own way, equal keys then stay apart, and groups and joins lose rows.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and make ``Dataset.checkpoint`` use it.
    Jobs that write intermediate tables start here, so unions are made safe too.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local,
    a fresh temporary folder is taken (tests, single machine). On a cluster
    without the setting this raises, because a machine-local folder is not
    visible to the executors.
    """
    group_unions_afresh(spark)
    sc = spark.sparkContext
    root = _configured_dir(spark)
    if root is None:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="wxframe-ckpt-")
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store tables or "
                "checkpoints need a folder shared by all executors"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing location below the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/wxframe/{name}-{uuid.uuid4().hex[:12]}"
