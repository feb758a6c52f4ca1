"""Session construction and the shared folders every job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and published datasets live under it, so that a
    lost executor or a restarted driver finds them again.  The setting is read, never
    invented: a cluster must name a folder that every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, e.g. ``work_dir(spark, 'published', 'daily_txs')``."""
    return "/".join([checkpoint_root(spark), "ledgerscope", *parts])


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value when Spark sends them to Python workers.

    The pandas steps then run on executors where this package is not installed; functions
    of other modules are still sent by reference as usual.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


__all__ = ["ship_by_value", "build_session", "checkpoint_root", "work_dir", "fresh_run_dir", "path_exists"]
