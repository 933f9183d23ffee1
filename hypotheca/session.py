"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI arithmetic (errors are
# handled with try_* functions), adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


JIT_OPTIONS = os.environ.get("HYPOTHECA_JVM_OPTIONS", "-XX:-DontCompileHugeMethods")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hypotheca") -> SparkSession:
    """Session for local runs and tests; on a cluster use the cluster's own."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("SPARK_DRIVER_MEMORY", "8g"))
    # Wide generated methods (typing a 40-column text tape) exceed the JIT's
    # default method size; let the JIT compile them instead of interpreting.
    builder = builder.config("spark.driver.defaultJavaOptions", JIT_OPTIONS)
    builder = builder.config("spark.executor.defaultJavaOptions", JIT_OPTIONS)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder, one per application, since there
    the driver's disk is the executors' disk too; on a cluster the setting is
    required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder on the cluster")
    app = spark.sparkContext.applicationId
    if app not in _local_dirs:
        _local_dirs[app] = tempfile.mkdtemp(prefix="hypotheca-")
    return _local_dirs[app]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
