"""Placement of documents on weighted shards through a tree of regions and racks.

At every level of the tree a document draws one number per child from the
hash of its id and the child's name, ``-ln(u) / weight``; the smallest draw
wins.  A child therefore receives documents in proportion to its weight, and
when a weight grows, documents only move into that child's subtree.  A new
shard in a region of its own takes documents into itself alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Pieces each shard is cut into to number its rows without sorting a whole shard in one task.
CELLS = 4096


def even_tree(shards: int = 16, regions: int = 2, racks: int = 2) -> dict:
    """``shards`` equal shards, numbered from 0, spread over regions and racks."""
    tree: dict = {}
    for shard in range(shards):
        region, rack = shard % regions, shard // regions % racks
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, region: str, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a new region; every other placement rule stays."""
    return {**tree, region: {"rack-0": {shard: weight}}}


def _weight(node: Mapping | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, path: str, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard number that ``key`` falls to, descending the tree by weighted draws."""
    children = {name: node for name, node in tree.items() if _weight(node) > 0}
    below = {
        name: shard_of(key, node, f"{path}/{name}") if isinstance(node, Mapping) else F.lit(int(name))
        for name, node in children.items()
    }
    if len(children) == 1:
        return next(iter(below.values()))
    draws = [F.struct(_draw(key, f"{path}/{name}", _weight(node)), F.lit(k)) for k, (name, node) in enumerate(children.items())]
    winner = F.array_min(F.array(*draws))["col2"]
    if not any(isinstance(node, Mapping) for node in children.values()):
        return F.element_at(F.array(*below.values()), winner + 1)
    chosen = F.when(F.lit(False), F.lit(None).cast("int"))
    for k, shard in enumerate(below.values()):
        chosen = chosen.when(winner == k, shard)
    return chosen


def place(docs: DataFrame, tree: Tree, grown: Tree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard, its place in the shard and its shard in the ``grown`` tree.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one; a null text
    has none), ``text_crc32``, ``shard``, ``slot`` (0, 1, ... without gaps in
    each shard) and ``grown_shard``.  The id alone decides the shard, so
    repeated ids share one, as do all null ids.  A null text has the checksum
    of an empty one.
    """
    key = F.col(doc_id)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("cell")), F.lit(CELLS)).alias("cell"),
    )
    in_cell = Window.partitionBy("shard", "cell")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    numbered = rows.withColumn("rank", F.row_number().over(in_cell.orderBy("doc_id", "text_crc32", "size")))
    slots = numbered.join(starts, ["shard", "cell"])
    return slots.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"), "grown_shard"
    )
