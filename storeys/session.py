"""Spark session settings the jobs are tuned for.

Production clusters create their own session; :func:`tune` applies the
settings the plans rely on (adaptive execution with skew handling, UTC time)
without overriding what the cluster already decided.  :func:`local_session`
is the convenience used by command-line runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects; applied only where the session has none.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULTS` where the session leaves them unset."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is the shared file-system path named by
    ``spark.checkpoint.dir``.  Only when the session names none (a local run
    or a test) is a private folder created and registered, so
    ``checkpoint()`` and written intermediate tables keep working.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="storeys-checkpoint-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session;
    Spark itself writes to a new folder under it each time."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "storeys", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the UI off, sized for tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("STOREYS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints a run made are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
