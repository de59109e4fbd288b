"""Where a job may write: a run folder under the cluster's checkpoint dir.

Jobs that write tables (warehouse loads, sink round trips, streaming
checkpoints) put them under ``spark.checkpoint.dir``, the shared folder every
executor can reach. A new sub-folder is taken per run, so a run never touches
what another run wrote.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    When the session names none and runs in local mode (a laptop or a test),
    a fresh folder under the system temp dir is set as its checkpoint dir; on
    a cluster an unset folder raises, since only a shared one survives the
    loss of an executor.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        root = tempfile.mkdtemp(prefix="starforge-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    stamp = _dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{checkpoint_root(spark)}/starforge/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


#: Whether Spark removes a query's shuffle files as soon as it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files behind.

    For a load of many tables: its disk then holds the shuffles of the tables being written, not of all.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
