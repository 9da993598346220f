"""Writing tables: idempotent replace, exactly-once batch append, keyed merge.

All writes go through Spark's file commit protocol, so a task or executor
lost mid-write leaves no partial files visible to readers; the affected job
is simply run again.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dabba.sources.partials import compact_partials, partials_path, pending_batches, read_partials
from dabba.sources.storage import committed_folders, output_root


def source_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    path = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{os.path.basename(path)}-{digest}"


def job_output(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder of a job run on ``data_dir``: ``out_dir`` if given, else under the session's storage."""
    return (out_dir or f"{output_root(spark, job)}/{source_tag(data_dir)}").rstrip("/")


def replace_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as the Parquet table at ``path``, replacing any earlier copy.

    Returns the number of rows written, counted from the written files'
    footers (no data is read back).  Running it again gives the same table.
    """
    df.write.mode("overwrite").parquet(path)
    return int(df.sparkSession.read.parquet(path).count())


def publish_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return what was written.

    Each version has its own folder ``version=<n>``, complete once it has its
    success marker.  Readers of an earlier version are not disturbed, and a stop
    while writing leaves that one in force: see :func:`read_version`.
    """
    spark = df.sparkSession
    folder = f"{path}/version={(_last_version(spark, path) or 0) + 1}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table written by :func:`publish_version`."""
    last = _last_version(spark, path)
    if last is None:
        raise ValueError(f"no version of {path} has been written yet")
    return spark.read.parquet(f"{path}/version={last}")


def _last_version(spark: SparkSession, path: str) -> int | None:
    names = (folder.rpartition("version=")[2] for folder in committed_folders(spark, f"{path}/version=*"))
    return max(map(int, names), default=None)


def append_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Append one batch to the table at ``path`` exactly once.

    The batch lands in its own ``batch_id=<id>`` folder.  A batch that is there
    already is left alone, so submitting it again, and stopping while doing so,
    changes nothing.  One that a stop left unfinished is written again in full.
    Identical rows inside or across batches are all kept.
    """
    folder = f"{path}/batch_id={batch_id}"
    if not committed_folders(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`append_batch`, without the batch column."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def merge_earliest(
    spark: SparkSession, path: str, batch: DataFrame, key: str, value: str, batch_id: int | None = None
) -> int:
    """Merge a batch into a table keyed by ``key``, keeping the earliest non-NULL ``value``.

    The batch is reduced to one row per key and written as its own partial
    (``partials/batch_id=<n>``): the work is proportional to the batch, not
    to the table.  The table is the fold of the partials (earliest non-NULL
    value per key; a NULL never replaces a known value; no key is ever
    dropped), read with :func:`read_earliest`.  Merging is idempotent: the
    same rows merged again, under any batch id, change nothing.  Without a
    ``batch_id`` the next free one is used.  Returns the batch id.
    """
    reduced = batch.groupBy(key).agg(F.min(value).alias(value))
    if batch_id is None:
        batch_id = next_batch_id(spark, path, StructType([batch.schema[key], batch.schema[value]]))
    reduced.write.mode("overwrite").parquet(f"{partials_path(path)}/batch_id={batch_id}")
    return batch_id


def next_batch_id(spark: SparkSession, path: str, schema: StructType) -> int:
    """One more than the highest batch id written to a partial table (0 for a new table)."""
    try:
        last = (
            spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType(), True)]))
            .parquet(partials_path(path))
            .agg(F.max("batch_id"))
            .first()[0]
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return 0 if last is None else int(last) + 1


def earliest_fold(key: str, value: str):
    """Fold of merge partials: earliest non-NULL value per key."""

    def fold(parts: DataFrame) -> DataFrame:
        return parts.groupBy(key).agg(F.min(value).alias(value))

    return fold


def read_earliest(spark: SparkSession, path: str, schema: StructType, key: str, value: str) -> DataFrame:
    """The merged table: one row per key with its earliest non-NULL value."""
    return earliest_fold(key, value)(read_partials(spark, path, schema))


def compact_earliest(spark: SparkSession, path: str, schema: StructType, key: str, value: str, min_batches: int = 16) -> None:
    """Fold merge partials into a snapshot once ``min_batches`` have accumulated."""
    if pending_batches(spark, path, schema) >= min_batches:
        compact_partials(spark, path, schema, earliest_fold(key, value))
