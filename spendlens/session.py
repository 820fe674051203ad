"""Session settings and the shared working folder.

Jobs that write intermediate tables, models or checkpoints put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor can reach.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# and partition coalescing), skew-join splitting and a RocksDB state store
# for streaming deduplication state that outgrows memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "spendlens", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables and models.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the session runs in local mode, a fresh private
    folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) reachable from every executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A path in the folder for models and tables that later applications use.

    This is the folder that ``spark.spendlens.store.dir`` names, or else
    ``spark.checkpoint.dir``.  :func:`work_dir` lies below the latter and has
    a new name in each application.
    """
    named = spark.conf.get("spark.spendlens.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join((named or os.path.dirname(work_dir(spark))).rstrip("/"), "spendlens", *parts)


def sub_dir(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_dir`."""
    return os.path.join(work_dir(spark), *parts)
