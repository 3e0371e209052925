"""Spark session settings and the shared folders that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution (runtime partition
# coalescing, skew-join splitting and size-checked broadcasts), UTC so that
# dates never shift, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session
    without the setting gets a private folder of its own. The session's
    checkpoint directory is set to it when it is not set yet.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not configured and current:
        # setCheckpointDir adds a per-application subfolder; its parent is stable.
        configured = current.rstrip("/").rsplit("/", 1)[0]
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "stage tables and checkpoints survive the loss of an executor")
    if not current:
        sc.setCheckpointDir(configured)
    return configured


def stage_root(spark: SparkSession) -> str:
    """Folder for stored stage tables: ``tillroll.stage.dir`` or one under the checkpoint folder."""
    explicit = spark.conf.get("tillroll.stage.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tillroll-stages"


def stage_path(spark: SparkSession, source: str, table: str) -> str:
    """Stable location of one stage table derived from one input folder.

    The same input always maps to the same place, so a rerun after a stop
    replaces what an earlier run left behind instead of adding to it.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{stage_root(spark)}/{tag}/{table}"
