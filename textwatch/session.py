"""Spark session settings and the shared work folder.

Jobs that must cut lineage or keep state (saved models, stored splits, stream
checkpoints and sinks) write under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage that survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("textwatch")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: An Arrow batch ends once it holds so many bytes. It exists several times over, in the JVM and in Python.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send long texts to Python in small batches; a longer text is a batch of its own.

    Spark reads the limit when a result is computed, so it stays set in the session. A session
    that sets ``spark.sql.execution.arrow.maxBytesPerBatch`` itself keeps its value.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for models, splits and stream state.

    Taken from ``spark.checkpoint.dir``; raises when the session names none, because a
    machine-local fallback would not survive the loss of an executor on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/textwatch/{kind}/{uuid.uuid4().hex}"
