"""Session helpers: a sensible local session and shared work locations.

Jobs that write intermediate or published data need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (or ``spark.tillroll.lake.dir`` for published outputs);
only a local-mode session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.tillroll.lake.dir"


def local_session(app_name: str = "tillroll", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session tuned for small data; the UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context when it is missing.

    The cluster's ``spark.checkpoint.dir`` wins.  Only a local session gets a
    private temporary folder; a cluster without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="tillroll-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def lake_dir(spark: SparkSession, lake: str | None = None) -> str:
    """Root folder for published outputs: argument, then setting, then checkpoint dir."""
    if lake:
        return lake
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "lake")


def run_dir(spark: SparkSession, lake: str | None, name: str) -> str:
    """A fresh, uniquely named folder under the lake for one job run."""
    return os.path.join(lake_dir(spark, lake), name, uuid.uuid4().hex[:12])
