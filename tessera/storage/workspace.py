"""Folders a job may write to.

On a cluster every folder lives under the shared location named by
``spark.checkpoint.dir`` (or ``tessera.warehouse.dir`` when set), never on a
machine-local disk. Only a local-mode session without either setting gets a private
temporary folder, which keeps notebooks and unit tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tessera.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, configured if it is not yet active."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Root folder for tables a job writes when the caller names no location."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tessera"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps its tables between runs: ``purpose`` in the folder that
    ``tessera.warehouse.dir`` names, or a new folder for this run if it is not set."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return f"{configured.rstrip('/')}/{purpose}" if configured else fresh_folder(spark, purpose)
