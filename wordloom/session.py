"""Session helpers: building a session, the shared checkpoint folder, lineage cuts."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
# Paths given out for intermediate tables that may be removed again.
_SCRATCH: set[str] = set()


def build_session(
    master: str = "local[*]", app_name: str = "wordloom", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow and no web UI.

    ``driver_memory`` only applies when this call starts the JVM; in local mode it is
    also the executors' memory.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ship_by_value(module_name: str) -> None:
    """Send a module's task functions to Python workers by value.

    Tasks then run even where ``wordloom`` is not installed on the workers; on a
    cluster shipping the package with ``--py-files`` works as well.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local-mode session without the
    setting gets a fresh scratch folder, which is recorded in the session so every
    later call reuses it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        app_id = spark.sparkContext.applicationId
        if app_id not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app_id] = tempfile.mkdtemp(prefix="wordloom-ckpt-")
        configured = _LOCAL_FALLBACK[app_id]
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a job's intermediate tables."""
    path = os.path.join(checkpoint_dir(spark), "wordloom", f"{name}-{uuid.uuid4().hex[:12]}")
    _SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this process wrote to a path from ``scratch_path``."""
    if path not in _SCRATCH:
        raise ValueError(f"not an intermediate table of this run: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _SCRATCH.remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The checkpoint survives executor loss, freezes non-deterministic columns such as
    partition-based ids, and keeps iterative plans from growing. The rows are persisted
    while the checkpoint is written; otherwise writing it would compute the plan a
    second time.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
