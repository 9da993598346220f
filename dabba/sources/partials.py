"""Tables kept as a log of small partial results plus periodic snapshots.

A producer (a streaming micro-batch, an arriving batch of records) writes
its partial result to ``<table>/partials/batch_id=<n>`` in overwrite mode,
so writing the same batch again replaces it instead of adding to it.  The
table's value is the fold of those partials (sums, minima, unions).  Once
enough partials accumulate, :func:`compact_partials` folds them into
``<table>/snapshots/upto=<n>``; readers then read the latest snapshot plus
the partials after it.  Every folder becomes visible only when its write
commits, so a stop at any point leaves a consistent table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def partials_path(out_dir: str) -> str:
    return f"{out_dir}/partials"


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType(), True)])


def read_or_none(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The highest batch id folded into a committed snapshot, or None."""
    snaps = read_or_none(spark, f"{out_dir}/snapshots", StructType([StructField("upto", LongType(), True)]))
    if snaps is None:
        return None
    row = snaps.agg(F.max("upto").alias("upto")).first()
    return None if row is None or row["upto"] is None else int(row["upto"])


def read_partials(spark: SparkSession, out_dir: str, schema: StructType, through: int | None = None) -> DataFrame:
    """The current partials: the latest snapshot plus every committed batch after it.

    ``through`` caps the batches read (used while compacting).  The batch
    column is dropped.
    """
    fields = schema.fieldNames()
    upto = latest_snapshot(spark, out_dir)
    parts = read_or_none(spark, partials_path(out_dir), _with_batch(schema))
    if parts is not None:
        if upto is not None:
            parts = parts.where(F.col("batch_id") > upto)
        if through is not None:
            parts = parts.where(F.col("batch_id") <= through)
        parts = parts.select(*fields)
    if upto is not None:
        snap = spark.read.schema(schema).parquet(f"{out_dir}/snapshots/upto={upto}").select(*fields)
        parts = snap if parts is None else snap.unionByName(parts)
    return parts if parts is not None else spark.createDataFrame([], schema)


def compact_partials(
    spark: SparkSession, out_dir: str, schema: StructType, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Fold the current partials into one snapshot so later reads stay cheap.

    ``fold`` must map partials to equivalent partials of the same schema (an
    associative fold: sums, minima, first-day rows).  Only batches committed
    when compaction starts are folded; the snapshot goes to a new
    ``snapshots/upto=<last batch>`` folder and readers switch to it once its
    write has committed, so a stop mid-compaction changes nothing and a
    stream may keep writing meanwhile.  Returns the last batch folded in, or
    None when there was nothing new.
    """
    parts = read_or_none(spark, partials_path(out_dir), _with_batch(schema))
    if parts is None:
        return None
    last = parts.agg(F.max("batch_id")).first()[0]
    if last is None or last == latest_snapshot(spark, out_dir):
        return None
    current = read_partials(spark, out_dir, schema, through=int(last))
    fold(current).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={last}")
    return int(last)


def pending_batches(spark: SparkSession, out_dir: str, schema: StructType) -> int:
    """Number of committed batches not yet folded into a snapshot."""
    parts = read_or_none(spark, partials_path(out_dir), _with_batch(schema))
    if parts is None:
        return 0
    upto = latest_snapshot(spark, out_dir)
    if upto is not None:
        parts = parts.where(F.col("batch_id") > upto)
    return int(parts.select("batch_id").distinct().count())
