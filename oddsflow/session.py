"""Session settings and the shared work folder.

Jobs that persist intermediate results (snapshots, quarantine tables, stream
checkpoints) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  That folder is read from the session; only a local
session with none configured gets a private one, so tests and laptops work
without setup while a cluster never falls back to a machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic and ANSI
# semantics (Spark's default) so bad casts surface instead of silently wrapping.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state (response ids, open windows) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "oddsflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``; a local-mode session without one gets a
    fresh private folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="oddsflow-ckpt-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
