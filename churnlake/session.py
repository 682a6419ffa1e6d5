"""Session helpers: a sensible local session and shared storage locations.

On a cluster the session is created by the platform; jobs only read its
settings. ``spark.checkpoint.dir`` names the shared folder used to cut
lineage and to hold streaming checkpoints. When it is unset (a local run or
a test), a folder under the catalog warehouse is used, which is shared
storage wherever managed tables can be written.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "churnlake",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build a single-machine session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging data.

    Reads ``spark.checkpoint.dir``; when unset, sets it to a folder under the
    warehouse so that later calls and ``DataFrame.checkpoint`` agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), "_checkpoints")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared root for one run."""
    return posixpath.join(shared_root(spark), purpose, uuid.uuid4().hex)
