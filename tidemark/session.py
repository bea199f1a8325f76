"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (state versions, landed logs, checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage; it is read from the session and never
replaced.  Only a local-mode session without the setting gets a fresh folder of
its own, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table-writing jobs")
    path = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
