"""Session construction and shared scratch storage.

Jobs that must cut lineage or stage intermediate tables write them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  That setting is
read from the running session; only when it is unset (a laptop or a test run)
do we pick a fresh local folder ourselves.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark session should carry.  Adaptive execution re-plans
# joins and shuffle sizes from runtime statistics and splits skewed join keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with tidemark's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a per-application subfolder; use what Spark chose.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
