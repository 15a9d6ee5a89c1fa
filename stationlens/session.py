"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Recommended settings: UTC session clock, adaptive execution with skew
# splitting and partition coalescing, Arrow for pandas conversions, and a
# disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # State of streaming queries built on the session lives in RocksDB on local disk,
    # not on the executor heap, so it can grow with the history.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed tables are deleted once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stationlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, which lineage cuts and job outputs need.

    A cluster must name a shared folder in spark.checkpoint.dir.  A
    single-machine (local master) session without one gets a fresh folder of
    its own, since there every task sees the same disk.
    """
    base = checkpoint_dir(spark)
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="stationlens-ck-")
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the session's checkpoint folder.

    Jobs that must materialize tables (warehouse loads, exports, restarts)
    write there when the caller gives no explicit location.
    """
    base = require_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/stationlens-{label}-{uuid.uuid4().hex}"
