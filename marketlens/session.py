"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings the analyses are written for: ANSI arithmetic, adaptive execution with
# skew-join splitting, UTC as the session zone (inputs are zone-less anyway), and the
# RocksDB state store for streaming jobs, whose de-duplication and join state holds every
# key seen (it lives off the JVM heap and is checkpointed as changelogs).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marketlens", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A session that
    runs in one local process may leave it unset and gets a temporary folder; on a cluster, where
    executors wouldn't see each other's files, the job fails clearly instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder, e.g. for one input location's outputs."""
    return "/".join([shared_dir(spark), "marketlens", *parts])


def location_key(location: str) -> str:
    """Short stable name for an input location, used to keep outputs of inputs apart."""
    norm = os.path.normpath(location)
    return f"{os.path.basename(norm) or 'root'}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
