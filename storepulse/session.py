"""Spark session settings and the shared storage root for job state."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job wants: adaptive execution re-plans joins and shuffle sizes
# at run time and splits skewed join partitions; the session clock is UTC so
# that printed times match the stored instants; streaming state lives in
# RocksDB, off the JVM heap, with cheap incremental commits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "storepulse", conf: dict | None = None):
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    every executor can reach it and it outlives a lost executor, so it must
    be set there. Only a local session without one gets a new temporary
    folder, set as its checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="storepulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/storepulse/{name}/{uuid.uuid4().hex}"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries inside this block with ``n`` state partitions.

    A stateful query fixes its partition count when it first starts (it is
    recorded in the checkpoint) and adaptive execution does not resize it,
    so streams are started with an explicit count, typically the cluster's
    core count. The session's own setting is restored on exit; ``None``
    keeps the session's setting. Streams sharing one session should be
    started from one thread.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
