"""Session helpers: shared scratch space and a session builder for command-line use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session's checkpoint setting.

    Jobs that write intermediate tables or cut lineage use it; a machine-local temporary
    folder would break as soon as tasks run on more than one host.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no other executors, so a private folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlab-checkpoints-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/churnlab-{label}-{uuid.uuid4().hex}"


def build_session(app_name: str = "churnlab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs are written for (AQE on, UTC, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
