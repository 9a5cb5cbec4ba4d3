"""Spark session settings and the shared work area used by the jobs.

Intermediate tables, saved models and streaming checkpoints live under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting (a developer's machine, a test) gets a folder
of its own; on a cluster a missing setting is an error, never a silent
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "leadtime",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the delivery jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced for
    small inputs and skewed join partitions (one seller holds a large share of
    all order lines) are split at run time. Timestamps are zone-less, so the
    session zone is pinned to UTC only to keep any zoned conversion stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_area(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. A
    local-mode session without that setting (a developer's machine, a test)
    gets a fresh temporary folder, since there every task shares one disk.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir to a folder every "
                "executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadtime-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def ensure_work_area(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.sparkContext.setCheckpointDir(fallback)
    return work_area(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work area for one run of ``job``."""
    return f"{work_area(spark)}/leadtime/{job}/{uuid.uuid4().hex}"
