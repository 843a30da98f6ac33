"""Spark session defaults and the shared work folder for checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "wardflow") -> SparkSession:
    """A session with the settings every job here expects.

    Adaptive execution re-plans joins from runtime sizes (a join side only
    becomes a broadcast once its measured size is under the threshold) and
    splits skewed shuffle partitions. Timestamps carry no zone, so the session
    zone is pinned to UTC. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.csv.parser.columnPruning.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is always
    honoured. Only a local session may leave it unset: a fresh private folder
    is then created and recorded, so that every later job of the session
    shares it. On a cluster a folder of one machine would lose data, so the
    setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wardflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the work root; the first write makes it."""
    return f"{work_root(spark).rstrip('/')}/{name}-{os.urandom(8).hex()}"
