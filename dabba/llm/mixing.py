"""Interleaving of sources so that every stretch of the corpus has their target weights.

Each source is cut into blocks of documents.  With weight ``w`` of a total
``W``, block ``k`` of a source may start from slot ``floor(k * W / w)`` on and
is due by slot ``ceil((k + 1) * W / w)``; of the blocks that may start, the
one due first gets the slot (Pfair scheduling).  At every slot each source is
then less than one block away from its exact share.  As weights are whole
numbers, the schedule repeats after ``W`` slots, so only one period is worked
out and every block finds its slot by arithmetic.  When a source runs out, the
others go on with the same weights among themselves, in a new phase.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint

#: Pieces each source is cut into to number its rows without sorting a whole source in one task.
CELLS = 4096

OTHER = "other"


def one_period(weights: Mapping[str, int]) -> list[str]:
    """Which source gets each of the ``sum(weights)`` slots, earliest deadline first."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), name, 0) for name, w in weights.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, due, name, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, k))
        _, name, k = heapq.heappop(ready)
        slots.append(name)
        k, w = k + 1, weights[name]
        if k < w:
            heapq.heappush(waiting, (k * total // w, -(-(k + 1) * total // w), name, k))
    return slots


def phases(weights: Mapping[str, int], blocks: Mapping[str, int]) -> list[dict]:
    """Phases of the schedule: in each, a fixed set of sources shares the slots.

    A phase ends when one of its sources has no block left.  There are at most
    as many phases as weights.
    """
    left = {name: blocks.get(name, 0) for name in weights if blocks.get(name, 0) > 0}
    done = dict.fromkeys(left, 0)
    found, start = [], 0
    while left:
        shares = {name: weights[name] for name in left}
        total, order = sum(shares.values()), one_period(shares)
        places: dict[str, list[int]] = {name: [] for name in left}
        for slot, name in enumerate(order):
            places[name].append(slot)
        last = {name: (n - 1) // shares[name] * total + places[name][(n - 1) % shares[name]] for name, n in left.items()}
        length = min(last.values()) + 1
        used = {name: length // total * shares[name] + sum(p < length % total for p in places[name]) for name in left}
        for name in left:
            found.append(
                {"lane": name, "phase": len({f["phase"] for f in found if f["start"] < start}), "start": start,
                 "first": done[name], "blocks": used[name], "weight": shares[name], "total": total, "places": places[name]}
            )
        done = {name: done[name] + used[name] for name in left}
        left = {name: n - used[name] for name, n in left.items() if n > used[name]}
        start += length
    return found


def _lane(source: Column, weights: Mapping[str, int]) -> Column:
    return F.when(source.isin([name for name in weights if name != OTHER]), source).otherwise(F.lit(OTHER))


def mix(
    docs: DataFrame, weights: Mapping[str, int], source: str = "source", doc_id: str = "doc_id", block_rows: int = 64
) -> DataFrame:
    """Give every row its slot in the mixture; no row is dropped or repeated.

    ``weights`` holds whole numbers per source.  Sources that it does not name,
    and null sources, share the weight of ``"other"`` (1 if not given).  Adds a
    struct column ``mixed`` with ``lane`` (the source as weighted), ``block``
    and ``place`` in the block, ``phase``, ``slot``, and the block's ``release``
    and ``deadline``, in place of any column of that name.  All other columns stay.  Within a source, rows follow a
    hash of their id, so each block is a fair sample of its source; rows with
    equal ids may swap places.  An empty table gives an empty result.
    """
    others = [F.col("row")[name].alias(name) for name in docs.columns if name != "mixed"]
    return scheduled(docs, weights, source, doc_id, block_rows).select(*others, "mixed")


def scheduled(
    docs: DataFrame, weights: Mapping[str, int], source: str = "source", doc_id: str = "doc_id", block_rows: int = 64
) -> DataFrame:
    """``row`` (a struct of all columns) and ``mixed``, as described for ``mix``."""
    weights = {OTHER: 1, **weights}
    if any(w != int(w) or w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive whole numbers")
    spread = F.xxhash64(F.lit("mix"), F.col(doc_id))
    keyed = lambda *more: [_lane(F.col(source), weights).alias("lane"), F.pmod(spread, F.lit(CELLS)).alias("cell"), *more]
    counts = docs.select(*keyed()).groupBy("lane", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("lane").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = reliable_checkpoint(counts.select("lane", "cell", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    sizes = {r["lane"]: r["n"] for r in starts.groupBy("lane").agg(F.sum("n").alias("n")).collect()}
    schedule = docs.sparkSession.createDataFrame(
        [(p["lane"], p["phase"], p["start"], p["first"], p["blocks"], p["weight"], p["total"], p["places"])
         for p in phases(weights, {name: -(-n // block_rows) for name, n in sizes.items()})],
        "lane string, phase int, begin long, first long, blocks long, weight long, total long, places array<long>",
    )

    rows = docs.select(*keyed(F.struct(*docs.columns).alias("row"), spread.alias("spread")))
    rank = F.row_number().over(Window.partitionBy("lane", "cell").orderBy("spread"))
    rows = rows.withColumn("rank", rank - 1).join(F.broadcast(starts.select("lane", "cell", "start")), ["lane", "cell"])
    number = F.col("start") + F.col("rank")
    rows = rows.select("lane", "row", F.floor(number / block_rows).alias("block"), (number % block_rows).cast("int").alias("place"))
    slots = rows.join(
        F.broadcast(schedule.withColumnRenamed("lane", "of")),
        F.expr("lane = of AND block >= first AND block < first + blocks"),
    )
    k = "(block - first)"
    mixed = F.struct(
        "lane", "block", "place", "phase",
        F.expr(f"begin + {k} div weight * total + places[int({k} % weight)]").alias("slot"),
        F.expr(f"begin + ({k} * total) div weight").alias("release"),
        F.expr(f"begin + (({k} + 1) * total + weight - 1) div weight").alias("deadline"),
    )
    return slots.select("row", mixed.alias("mixed"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, int], **options) -> DataFrame:
    """The same rows and columns, sorted so that reading them in order follows the mixture."""
    return scheduled(docs, weights, **options).orderBy("mixed.slot", "mixed.place").select("row.*")
