"""Exact duplicate texts, with the most copied ones removed before any shuffle.

Texts are equal when they match after every run of white space became one
space; a null text counts as empty.  A frequent-items sketch (the Misra-Gries
family) names the digests that many rows carry.  Their exact winners are few,
so they are broadcast and their copies settled where they are read; the
remaining digests, none of which is frequent, go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint

#: Digests settled by broadcast at most, and counters of the sketch that finds them.
FREQUENT, COUNTERS = 1024, 16384


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with white-space runs made one space."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def _order(doc_id: str, *more: Column) -> Column:
    """Rows of one text in the order in which they are preferred: a null id comes last."""
    return F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), *more)


def frequent_winners(digests: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Exact ``(digest, best, group_size)`` of the most frequent digests, ``FREQUENT`` rows at most.

    The sketch only nominates; sizes and winners are counted over all rows.
    """
    key = F.xxhash64("digest")
    top = digests.select(key.alias("key")).agg(F.expr(f"approx_top_k(key, {FREQUENT}, {COUNTERS})").alias("top"))
    nominated = top.select(F.explode("top.item").alias("key"))
    rows = digests.withColumn("key", key).join(F.broadcast(nominated), "key", "left_semi")
    counted = rows.groupBy("digest").agg(F.min("best").alias("best"), F.count("*").alias("group_size"))
    return counted.where("group_size > 1").orderBy(F.desc("group_size"), "digest").limit(FREQUENT)


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  Exactly one row of each group is kept, also
    when rows repeat with the same id.  A null id is kept only if its whole
    group has none; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"))
    rows = rows.withColumn("best", _order("doc_id", F.monotonically_increasing_id().alias("row")))
    digests = reliable_checkpoint(rows.select("digest", "best"))
    winners = reliable_checkpoint(frequent_winners(digests))
    frequent = digests.withColumnRenamed("best", "own").join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest",
        F.col("best").alias("own"),
        F.min("best").over(group).alias("best"),
        F.count("*").over(group).alias("group_size"),
    )
    return frequent.unionByName(others).select(
        F.col("own.id").alias("doc_id"),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("own.row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, all columns unchanged.

    Of equal texts the row with the smallest id stays, one row only.  Copies
    of frequent texts are dropped where they are read; the other texts are
    shuffled once.
    """
    digest = text_digest(F.col(text))
    digests = reliable_checkpoint(docs.select(digest.alias("digest"), _order(doc_id).alias("best")))
    winners = reliable_checkpoint(frequent_winners(digests))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"), _order(doc_id).alias("own"))
    rows = rows.join(F.broadcast(winners), "digest", "left").where("best IS NULL OR own = best")
    place = F.row_number().over(Window.partitionBy("digest").orderBy("own"))
    return rows.withColumn("place", place).where("place = 1").select("row.*")
