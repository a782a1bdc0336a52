"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast conversion,
# partition coalescing, skew-join splitting), a fixed session time zone, so that
# zone-less load times are never shifted, and the RocksDB state store, so streaming
# de-duplication state lives on executor disk rather than in the heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "alumstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that publish tables (rollups, marts, cleaned copies, streaming progress) write
    below it, so every executor and every later run sees the same files. A local-mode
    session without the setting gets a fresh scratch folder (there is only one machine);
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="alumstar-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def store_root(spark: SparkSession, source_dir) -> str:
    """Folder for tables derived from the warehouse at ``source_dir``, a folder or a warehouse
    object with its folder as ``root``.

    Each source warehouse gets its own folder, so rollups built from one copy of the
    data are never served for another.
    """
    source_dir = getattr(source_dir, "root", source_dir)
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/alumstar/{digest}"
