"""Spark session settings and the shared folders the jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with partition coalescing
# and skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_ROOT_CONF = "spark.strata.lake.root"


def build_session(
    app_name: str = "strata", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """A session with the defaults above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has its shared folder, and return it."""
    return checkpoint_dir(spark)


def new_lake_root(spark: SparkSession) -> str:
    """A fresh lake folder for one run: under ``spark.strata.lake.root`` when set, else under
    the shared checkpoint folder."""
    base = spark.conf.get(LAKE_ROOT_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/lake"
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
