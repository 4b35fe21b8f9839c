"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "signlake",
                  shuffle_partitions: int | None = None, driver_memory: str = "16g", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    UTC session time, AQE with skew-join handling, and the Spark UI off.
    ``shuffle_partitions`` is Spark's own default unless given; size it so that
    a partition fits in a task's memory.
    ``driver_memory`` only takes effect when this call starts the JVM (local
    mode runs all tasks in the driver).
    Extra ``conf`` keys are passed through unchanged.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors share.

    Jobs that cut lineage or keep streaming checkpoints write below it. Where it
    is unset, a session that runs in this process alone (``local``) gets a
    scratch folder; on a cluster that is an error, since executors would not see
    each other's files.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = context.getCheckpointDir()
    return path


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
