"""Where jobs write their tables and checkpoints.

Output tables live under a root folder that the caller passes in.  When a job
is run without one, the root is taken from the session: the folder named by
``spark.checkpoint.dir`` (shared by the whole cluster), else the SQL warehouse
folder.  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _session_conf(spark: SparkSession, key: str) -> str | None:
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only when the session leaves it unset is
    one chosen, under the warehouse folder.  The folder is registered with the
    context, so ``DataFrame.checkpoint()`` and streaming queries use the same
    place.
    """
    context = spark.sparkContext
    folder = _session_conf(spark, CHECKPOINT_CONF) or context.getCheckpointDir()
    if not folder:
        folder = f"{warehouse_dir(spark)}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Default output folder of a job: ``<warehouse>/dabba/<job>``."""
    return f"{warehouse_dir(spark)}/dabba/{job}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    Survives the loss of executors (the data lives in the checkpoint folder,
    not on executor disks).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shared_steps(*steps: DataFrame) -> Iterator[None]:
    """Compute ``steps`` once and let all queries inside the ``with`` block use the rows.

    Spark recognises a step by its plan, so queries that contain it need no change.
    The rows lie on the executors' disks, not in their memory, and lost ones are
    computed again.  Each step is complete before the block starts; queries running
    side by side would otherwise each compute it.  Steps that the caller has cached
    already are used as they are, and stay cached.
    """
    kept = []
    try:
        for step in steps:
            if step.storageLevel == StorageLevel.NONE:
                kept.append(step.persist(StorageLevel.DISK_ONLY))
                step.count()
        yield
    finally:
        for step in kept:
            step.unpersist()


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose last write was completed.

    Spark puts its success marker into a folder when all files are in place, so
    the marker is looked for, on whichever file system the folder is.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]
