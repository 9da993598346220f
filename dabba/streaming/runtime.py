"""Structured Streaming plumbing shared by the streaming analyses.

Design: every micro-batch is reduced to a small partial result (an
aggregate of that batch only) and written by ``foreachBatch`` to its own
folder ``<set>/partials/batch_id=<n>``, in overwrite mode.  Spark replays
a batch after a stop with the same id and the same input files, so the
replay rewrites the same folder: nothing is lost or counted twice.  The
result table is the fold of all partials (sums, minima, unions), which is
exact whatever the arrival order and however late a row comes, because no
watermark ever drops anything.

Batch ids only mean something to the streaming query that gave them.  That
query has an id of its own, which lives in its checkpoint.  So each query id
has its own set of partials, and readers use the set of the latest query.  If
the checkpoint is lost, the query starts again under a new id, reads everything
again and counts it once, whatever older partials are still there.

Where exactness needs memory across batches (distinct counts), Spark's own
state store does it (``dropDuplicates``), checkpointed with the query.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dabba.sources import partials
from dabba.sources.partials import partials_path, read_or_none
from dabba.sources.schemas import ALL_TABLES
from dabba.sources.storage import checkpoint_dir
from dabba.sources.writers import source_tag

QUERIES = "query string, number long"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching the table ``<data_dir>/<name>.parquet``, file or folder.

    The file stream source lists what a glob matches, so new part files
    dropped into a ``<name>.parquet`` folder are picked up as they arrive.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a raw table as an unbounded stream with its declared schema."""
    reader = spark.readStream.schema(ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(data_dir, name))


def stream_checkpoint(spark: SparkSession, job: str, out_dir: str) -> str:
    """Checkpoint folder of a streaming job writing to ``out_dir``, under the session's checkpoint dir."""
    return f"{checkpoint_dir(spark)}/dabba/{job}/{source_tag(out_dir)}"


def latest_query(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    """Number and id of the streaming query that last started writing to ``out_dir``; 0 and None before the first."""
    known = read_or_none(spark, f"{out_dir}/queries", QUERIES)
    last = None if known is None else known.orderBy(F.desc("number")).first()
    return (last["number"], last["query"]) if last else (0, None)


def partial_set(spark: SparkSession, out_dir: str) -> str:
    """Folder with the partials of the latest query."""
    return f"{out_dir}/{latest_query(spark, out_dir)[1]}"


def read_partials(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The current partials of the latest query: its last snapshot plus every batch after it."""
    return partials.read_partials(spark, partial_set(spark, out_dir), schema)


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    return partials.latest_snapshot(spark, partial_set(spark, out_dir))


def pending_batches(spark: SparkSession, out_dir: str, schema: StructType) -> int:
    return partials.pending_batches(spark, partial_set(spark, out_dir), schema)


def compact_partials(spark: SparkSession, out_dir: str, schema: StructType, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    return partials.compact_partials(spark, partial_set(spark, out_dir), schema, fold)


def run_partials(
    stream: DataFrame,
    per_batch: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    name: str | None = None,
):
    """Run ``stream``, writing ``per_batch(batch)`` of every micro-batch as a partial.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the handle is returned.
    """
    started, ids = threading.Event(), []

    def sink(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        per_batch(batch).write.mode("overwrite").parquet(f"{partials_path(f'{out_dir}/{ids[0]}')}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    ids.append(query.id)
    started.set()
    spark = stream.sparkSession
    number, latest = latest_query(spark, out_dir)
    if latest != query.id:
        entry = spark.createDataFrame([(query.id,)], "query string")
        entry.write.mode("overwrite").parquet(f"{out_dir}/queries/number={number + 1}")
    if once:
        query.awaitTermination()
    return query
