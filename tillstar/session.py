"""Session helpers: building a session and finding the shared work folder.

Jobs that must write (published tables, quarantine, streaming checkpoints)
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only when it is unset (a laptop or a test) does
:func:`shared_folder` set one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillstar", driver_memory: str = "8g"
) -> SparkSession:
    """A session tuned for the warehouse jobs (adaptive execution, UTC clock)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh local folder is created and set
    as the checkpoint folder. On a cluster that would scatter files over the
    executors' disks, so there a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tillstar-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, under the shared work folder."""
    return os.path.join(shared_folder(spark), "tillstar", purpose, uuid.uuid4().hex)
