"""Where jobs put the tables and checkpoints they write.

On a cluster the shared folder comes from the session: ``spark.marketlake.outputDir``
if it is set, else the checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). When neither is set, a session in local mode
gets a fresh local folder, registered as the checkpoint directory; on a cluster
that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.marketlake.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    local = tempfile.mkdtemp(prefix="marketlake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/marketlake"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
