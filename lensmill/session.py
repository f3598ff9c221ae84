"""Spark session setup and the shared folder for jobs' working data."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Results don't depend on any of these settings, so the jobs also run in an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries share one codegen cache, sized to fit all of their plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A long batch run must not block concurrent micro-batches.
    "spark.scheduler.mode": "FAIR",
    # A micro-batch is cached only while its outputs are written, too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce a cached aggregate by size instead of keeping its initial shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Each task keeps one sketch per lab in memory; the default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}

CLUSTER_DEFAULTS = {
    # Store streaming state on disk so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each scan task emits one partial count per key, so larger input partitions mean a smaller shuffle.
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# On a cluster, full-history jobs start with this many shuffle partitions, and AQE coalesces the small
# shuffles. This setting would only slow down refreshes that run every few seconds.
FULL_HISTORY_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32768"
}

LOCAL_DEFAULTS = {
    # Listing a local folder on the driver is faster than launching a Spark job to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local files are cheap to open, so even small ones are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    whole_history: bool = False,
) -> SparkSession:
    """Get or create a session. ``settings`` override spark-submit config, and both override library defaults."""
    overrides = SparkConf().setAll(list((settings or {}).items()))
    if master:
        overrides.setMaster(master)
    # The spark-submit config can only be read once the JVM gateway is running.
    SparkContext._ensure_initialized(conf=overrides)
    conf = SparkConf().setAll(overrides.getAll())
    cluster_defaults = CLUSTER_DEFAULTS | (
        FULL_HISTORY_DEFAULTS if whole_history else {}
    )
    env_defaults = (
        LOCAL_DEFAULTS
        if _is_local(conf.get("spark.master", "local"))
        else cluster_defaults
    )
    for key, value in {**SESSION_DEFAULTS, **env_defaults}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session that names none is given a temporary folder. On a cluster such a
    folder would differ from machine to machine, so a missing setting is an error there.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lensmill-"))
    return context.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
