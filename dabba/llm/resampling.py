"""Draws the documents that look most like a target collection, by importance resampling.

Words and short runs of words are hashed into buckets.  A bucket's gain tells
how much more common it is in the target than in the documents; a document's
weight is the mean gain of its features.  Noise with a Gumbel distribution,
fixed by the document's id, turns "take the highest scores" into a draw without
replacement in which a document's chance grows with its weight.

The scores are stored once.  The score of the last document drawn is then
found by counting how many scores lie above a few thresholds, again and again
between closer ones, and ties on it are split by document id in the same way.
So nothing but the drawn documents is ever sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint

#: A word of a lower-cased text: letters a to z, digits, and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

#: Bytes of a long text whose words are held at once.
BLOCK_BYTES = 1 << 20

#: Thresholds counted by one job while the cutoff is searched.
THRESHOLDS = 15


def text_blocks(text: bytes) -> Iterator[bytes]:
    """The text in blocks of about ``BLOCK_BYTES`` that no word crosses."""
    at = 0
    while at < len(text):
        found = NO_WORD.search(text, at + BLOCK_BYTES)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of new words, and buckets of all runs of up to ``longest`` words, block by block."""
    before: list[bytes] = []
    for block in text_blocks(text.lower()):
        new = WORD.findall(block)
        words = before + new
        for size in range(1, longest + 1):
            # Runs that end in this block; the others were counted with the last one.
            first = max(len(before) - size + 1, 0)
            runs = words[first:] if size == 1 else map(b" ".join, zip(*(words[first + k :] for k in range(size))))
            yield len(new) if size == 1 else 0, np.fromiter(map(crc32, runs), np.uint32) % np.uint32(buckets)
        before = words[len(words) - longest + 1 :] if longest > 1 else []


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch["text"]:
                for _, found in feature_buckets((value.as_py() or "").encode(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s, t, buckets = documents.astype(float), target.astype(float), len(documents)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, doc_id: str, text: str) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""

    def mean_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, value in enumerate(batch["text"]):
                for words, found in feature_buckets((value.as_py() or "").encode(), longest, len(gains)):
                    sums[row] += (words, len(found), gains[found].sum())
            words, features, total = sums.T
            weight = total // np.maximum(features, 1)
            yield pa.record_batch([batch["doc_id"], pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(mean_gains, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate fixed by the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def least_reaching(rows: DataFrame, value: str, wanted: int) -> int:
    """The least number ``c`` for which ``wanted`` rows or more have ``value <= c``.

    Every job counts the rows up to ``THRESHOLDS`` numbers between the bounds, so
    each divides what is left by 16.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * k // (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(F.col(value) <= F.lit(c)) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, counts) if n >= wanted]
        missed = [c for c, n in zip(cuts, counts) if n < wanted]
        low, high = (missed[-1] + 1 if missed else low), (reached[0] if reached else high)
    return low


def ranked(rows: DataFrame, order: list[str], rank: str) -> DataFrame:
    """``rows`` with their place in ``order``, found without one window over all of them."""
    parts = reliable_checkpoint(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    # One row per partition of the exchange above, so this side is small by construction.
    return parts.withColumn(rank, place).join(F.broadcast(offsets), "_part").withColumn(rank, F.col(rank) + F.col("_before")).drop("_part", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Every document's ``weight`` and ``score``, and its ``rank`` if it is drawn.

    Of the documents with ``least_words`` words or more, ``percent`` per cent are
    drawn, rounded down: the highest scores, ties to the smaller id.  Returns
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``; the rank is null
    for documents that are not drawn.

    Null and empty texts have no features and weight 0.  A null id comes after
    all others in a tie.  Repeated rows are documents of their own with equal
    scores.  No documents give no rows; an empty target favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    weighed = weigh(docs, gains, longest, doc_id, text)
    scored = reliable_checkpoint(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)))
    result = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= least_words
    wanted = scored.where(eligible).count() * percent // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))

    ordered = scored.withColumns({"_down": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(2**63 - 1))})
    pool = ordered.where(eligible)
    cutoff = least_reaching(pool, "_down", wanted)
    ties = pool.where(F.col("_down") == cutoff)
    last_id = least_reaching(ties, "_id", wanted - pool.where(F.col("_down") < cutoff).count())
    drawn = eligible & ((F.col("_down") < cutoff) | ((F.col("_down") == cutoff) & (F.col("_id") <= last_id)))
    places = ranked(ordered.where(drawn), ["_down", "_id", "n_features"], "rank")
    # Repeated ids at the cutoff can bring in more rows than wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")
    return places.select(*result, rank.alias("rank")).unionByName(
        ordered.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank"))
    )
