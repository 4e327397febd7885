"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that minute and day windows are UTC-aligned,
# adaptive execution so that joins against small per-key tables become broadcasts
# once their measured size is known, and skew splitting for hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so key sets larger than memory fit."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rivulet") -> SparkSession:
    """A local session with the library's settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("RIVULET_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and stores.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh folder of its own, since a machine-local folder is not
    visible to executors on other hosts.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rivulet-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_folder(spark: SparkSession, purpose: str, *names: str) -> str:
    """The path under the work folder that every run with the same ``names`` uses."""
    return f"{work_root(spark)}/{purpose}-{hashlib.sha256(repr(names).encode()).hexdigest()[:12]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the work folder for one run's output."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
