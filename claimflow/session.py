"""Session settings and the shared working folder.

``recommended_conf`` lists the settings the jobs are tuned for. ``shared_dir`` returns the
folder the cluster names in ``spark.checkpoint.dir``: checkpoints, streaming state and the
tables that jobs write when no output path is given all live below it, so they survive the
loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at run time from
# real sizes (broadcasting only sides that measured small), coalesces small shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings in ``RECOMMENDED_CONF`` on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (state store provider) can only be set at startup.
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when it is unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session has none."""
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write state need a shared folder"
        )
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/claimflow/{name}/{uuid.uuid4().hex}"
