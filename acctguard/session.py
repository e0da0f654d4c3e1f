"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is
    used as it is.  Only when the session has none (a local run) is a
    fresh local folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="acctguard-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "acctguard-work", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to the shared work folder, a table for each value of ``by``, and read back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
