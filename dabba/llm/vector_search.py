"""Exact nearest vectors by inner product with vector-approximation files.

Every vector is kept twice: as one of 16 cells per component, and exactly.  A
query first scans the cells.  The middle of a vector's cells gives an
approximate product, and the widths of the cells bound its error.  Exact
vectors are then read in the order of their bounds, until no unread vector can
reach the k-th best product found.

Vectors are packed into blocks, queries too, and every block of queries meets
every block of vectors in a task of its own, so that no task or machine needs
all of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint

LEVELS = 16


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if any component is null or not finite."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * scale)))


def pack(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Rows of ``(id, dim, vector)`` as blocks of about ``rows_per_block`` vectors of one length."""
    sizes = vectors.groupBy("dim").agg(F.ceil(F.count("*") / rows_per_block).alias("blocks"))
    blocked = vectors.join(F.broadcast(sizes), "dim").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))

    def run(table: pa.Table) -> pa.Table:
        dim = table["dim"][0].as_py()
        exact = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        ids = table["id"].combine_chunks().to_numpy()
        return pa.table(
            {"dim": [dim], "block": table["block"][:1], "blocks": table["blocks"][:1], "ids": [ids.tobytes()], "vectors": [exact.tobytes()]}
        )

    return blocked.groupBy("dim", "block").applyInArrow(run, "dim long, block long, blocks long, ids binary, vectors binary")


def cells(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers of every component, with the lowest value and the cell width per component."""
    low = exact.min(0).astype(np.float64)
    width = np.maximum((exact.max(0) - low) / LEVELS, 1e-9)
    return np.minimum((exact - low) / width, LEVELS - 1).astype(np.uint8), low, width


def search_block(queries: np.ndarray, query_ids: np.ndarray, exact: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """Best ``k`` products of each query in one block, as ``(query, id, score)``; ties go to smaller ids."""
    cell, low, width = cells(exact)
    middle = low + (cell + 0.5) * width
    near = queries @ middle.T
    # Rounding in the approximate products is covered by the small extra term.
    error = np.abs(queries) @ (width / 2) * (1 + 1e-6) + np.abs(queries).sum(1) * np.abs(middle).max(initial=0) * 1e-9 + 1e-6
    found = []
    for q, (products, slack) in enumerate(zip(near, error)):
        products[ids == query_ids[q]] = -np.inf
        kth = np.partition(products, -k)[-k] if k <= len(products) else -np.inf
        possible = np.flatnonzero(products >= max(kth - 2 * slack, np.finfo(float).min))
        possible = possible[np.argsort(-products[possible])]
        best: list[tuple[int, int]] = []
        step = start = max(4 * k, 32)
        start = 0
        while start < len(possible):
            read = possible[start : start + step]
            scores = exact[read] @ queries[q].astype(np.int64)
            best = sorted([*best, *zip((-scores).tolist(), ids[read].tolist())])[:k]
            start, step = start + step, step * 2
            if len(best) == k and start < len(possible) and products[possible[start]] + slack < -best[-1][0]:
                break
        found += [(int(query_ids[q]), i, -s) for s, i in best]
    return found


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    block_rows: int = 16384, query_rows: int = 2048,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best ``k`` other vectors.

    Rows that satisfy ``is_query`` are searched for among all rows with another
    id.  Components count as ``floor(256 * x)`` and scores are their exact inner
    products.  Vectors that are null or hold null or non-finite components take
    no part, nor do rows without an id; vectors of different lengths never
    meet.  With fewer than ``k`` candidates, all are returned.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("vector"), is_query.alias("asks"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").withColumn("dim", F.size("vector").cast("long"))
    stored = pack(rows.select("id", "dim", "vector"), block_rows)
    asked = reliable_checkpoint(pack(rows.where("asks").select("id", "dim", "vector"), query_rows))
    counts = asked.groupBy("dim").agg(F.max("blocks").alias("parts"))
    meetings = stored.join(counts, "dim").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).drop("blocks", "block")
    meetings = meetings.join(
        asked.select("dim", F.col("block").alias("part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), ["dim", "part"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = lambda name: batch[name][row].as_py()
                matrix = lambda name: np.frombuffer(value(name), np.int64).reshape(-1, value("dim"))
                numbers = lambda name: np.frombuffer(value(name), np.int64)
                found = search_block(matrix("queries").astype(np.float64), numbers("query_ids"), matrix("vectors"), numbers("ids"), k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    found = meetings.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
