"""Phrases whose words occur together more often than their parts do, per language.

Phrases are counted size by size.  A phrase is only as frequent as its parts, so
each pass over the texts counts hashes of those phrases alone whose parts were
frequent in the pass before.  The frequent ones are marked in a bitmap of fixed
size.  A last pass counts the marked phrases exactly, by their text.  A mark too
many, from a shared place in the bitmap or a shared hash, costs time but changes
no result.

The exact counts then form two streams, sorted by the first words of a phrase and
by its last words.  Merge joins walk them in step to find the counts of both
parts of every cut, and of the phrases that extend a phrase by a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.shipping import batches_of
from dabba.llm.words import BASE, WordHasher, mix
from dabba.sources.storage import reliable_checkpoint

#: Characters that end a piece of text; no phrase crosses them.
BREAKS = list(b".,;:!?\n\x0b\x0c\r")

#: Places in the bitmap of frequent phrases (16 MB), a power of two; each phrase marks two places.
PLACES = 1 << 27

#: Bits of a phrase's hash that are counted to find the frequent ones.  Sent between
#: tasks, fewer bits take less room; phrases that share them are told apart in the last pass.
COUNTED_BITS = 40

#: First bit of a phrase's second place in the bitmap; the last one is the last bit counted.
SECOND_PLACE = COUNTED_BITS - 27

#: Bytes of text that a worker gets at once, and whose equal phrases are counted together
#: before they are sent on.
RUN_BYTES = 1 << 21

#: Language of texts without one.
NO_LANGUAGE = "und"


@dataclass
class Run:
    """Consecutive words of one or more texts."""

    words: np.ndarray  # hash of each word in its language
    pieces: np.ndarray  # number of the piece that each word stands in
    texts: np.ndarray  # text that each word belongs to
    letters: np.ndarray  # bytes of all words in lower case, one space apart within a piece
    starts: np.ndarray  # where each word starts in ``letters``
    ends: np.ndarray


class PieceWords(WordHasher):
    """Splits texts into pieces and those into words at spaces and tabs."""

    def __init__(self) -> None:
        super().__init__()
        self.breaks = np.zeros(256, bool)
        self.breaks[BREAKS] = True
        self.inside[BREAKS] = False
        self.small = np.arange(256, dtype=np.uint8)
        self.small[65:91] += 32

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int, size: int) -> int:
        """The first end of a piece at least ``size`` bytes after ``at``."""
        at = at + size
        if at >= len(data):
            return len(data)
        last = int(offsets[np.searchsorted(offsets, at)])
        while at < last:
            found = np.flatnonzero(self.breaks[data[at : min(at + 65536, last)]])
            if len(found):
                return at + int(found[0]) + 1
            at += 65536
        return last

    def runs(self, texts: pa.Array, languages: np.ndarray, size: int = 1 << 18) -> Iterator[Run]:
        """Words of all texts, in runs of about ``RUN_BYTES`` that no piece crosses."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        parts, at, pieces, letters = [], 0, 0, 0
        while at < len(data):
            end = self._cut(data, offsets, at, size)
            part = data[at:end]
            inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at
            words, starts = self._hash(part, inner)
            text = np.searchsorted(offsets, starts + at, "right") - 1
            piece = pieces + text + np.cumsum(self.breaks[part])[starts]
            # Keep each word and the separator after it, so that words stand one space apart.
            inside = self.inside[part]
            keep = inside.copy()
            keep[1:] |= inside[:-1]
            place = np.cumsum(keep) - keep
            edge = np.zeros(len(part) + 1, bool)
            edge[inner] = True
            ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)))
            kept = np.where(inside, self.small[part], np.uint8(32))[keep]
            parts.append((mix(words ^ languages[text]), piece, text, kept, letters + place[starts], letters + place[ends] + 1))
            pieces += int(np.count_nonzero(self.breaks[part]))
            letters += len(kept)
            at = end
            if letters >= RUN_BYTES or at == len(data):
                yield Run(*(np.concatenate(columns) for columns in zip(*parts)))
                parts, letters = [], 0


def phrase_keys(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that start at the words ``at``."""
    value = np.full(len(at), size, np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(BASE) + words[at + k])
    return value


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both places of each key are marked."""
    found = np.ones(len(keys), bool)
    for place in (keys % np.uint64(PLACES), (keys >> np.uint64(SECOND_PLACE)) % np.uint64(PLACES)):
        place = place.astype(np.int64)
        found &= (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def candidates(run: Run, marks: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``longest``: phrases whose parts are marked, as first words and keys."""
    at = np.arange(len(run.words))
    for size in range(1, longest + 1):
        keys = phrase_keys(run.words, at, size)
        yield at, keys
        frequent = at[marked(marks, keys)]
        # The phrase one longer starts where this size is frequent at two words in a row of one piece.
        follow = np.flatnonzero(np.diff(frequent) == 1)
        at = frequent[follow]
        at = at[run.pieces[at] == run.pieces[np.minimum(at + size, len(run.pieces) - 1)]]


def language_keys(languages: pa.Array) -> np.ndarray:
    """A number for each row's language."""
    coded = languages.dictionary_encode()
    names = [int.from_bytes(str(name).encode()[:64].ljust(8, b"\0"), "little") for name in coded.dictionary.to_pylist()]
    hashes = np.array([name % (1 << 64) for name in names] or [0], np.uint64)
    return mix(hashes + np.uint64(BASE))[coded.indices.to_numpy(zero_copy_only=False)]


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text")
    )


def count_keys(texts: DataFrame, marks: np.ndarray, size: int) -> DataFrame:
    """``(key, n)``: counts of the low ``COUNTED_BITS`` of the hashes of phrases of ``size`` words whose parts are marked."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PieceWords()
        for batch in batches:
            for run in splitter.runs(batch["text"], language_keys(batch["lang"])):
                for _, keys in candidates(run, shared.value, size):
                    pass
                found, n = np.unique(keys & np.uint64((1 << COUNTED_BITS) - 1), return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def add_marks(marks: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The bitmap with the places of ``keys`` marked too; Spark builds it in parts of 4 KB."""
    low = [c.bitwiseAND(F.lit(PLACES - 1)) + 1 for c in (F.col("key"), F.shiftrightunsigned("key", SECOND_PLACE))]
    place = keys.select(F.explode(F.array(*low)).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = marks.copy()
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        first = (row["part"] - 1) * len(bits)
        marks[first : first + len(bits)] |= bits
    return marks


def gather(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ``starts`` and ``ends``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = letters[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))


def phrase_counts(docs: DataFrame, least: int, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact ``(lang, phrase, size, n)`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    One more row per language, of size 0 and an empty phrase, counts all of its words.
    """
    texts = _texts(docs, text, lang)
    marks = np.zeros(PLACES // 8, np.uint8)
    for size in range(1, longest + 1):
        marks = add_marks(marks, count_keys(texts, marks, size).where(F.col("n") >= least).select("key"))
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PieceWords()
        for batch in batches:
            for run in splitter.runs(batch["text"], language_keys(batch["lang"])):
                names, n = np.unique(run.texts, return_counts=True)
                empty = pa.array([""] * len(names), pa.large_string())
                rows = [(batch["lang"].take(pa.array(names)), empty, 0, n)]
                for size, (at, keys) in enumerate(candidates(run, shared.value, longest), 1):
                    known = marked(shared.value, keys)
                    _, first, n = np.unique(keys[known], return_index=True, return_counts=True)
                    at = at[known][first]
                    rows.append((batch["lang"].take(pa.array(run.texts[at])), gather(run.letters, run.starts[at], run.ends[at + size - 1]), size, n))
                for langs, phrases, size, n in rows:
                    yield pa.record_batch(
                        [langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(n)],
                        ["lang", "phrase", "size", "n"],
                    )

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase of several words with its lowest-scoring cut: ``l``, ``r`` and ``score``.

    The score is the whole part of 2,000,000 times the phrase's count over the sum
    of its parts' counts.  Of equal scores the cut after fewer words counts.
    """
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = phrases.select("lang", "phrase", "n", cut.alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    by_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    joined = cuts.join(by_first, ["lang", "first"]).join(by_rest, ["lang", "rest"])
    product = F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", product, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return joined.groupBy("lang", "phrase", "n").agg(lowest).select("lang", "phrase", "n", "lowest.l", "lowest.r", "lowest.score")


def extended(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: the count of the most frequent phrase that is one word longer.

    A phrase inside a much longer one is also inside one that is a word longer
    and at least as frequent, so longer ones need no look.
    """
    longer = counts.where("size > 2")
    without_last = F.expr("substring_index(phrase, ' ', size - 1)")
    without_first = F.expr("substring_index(phrase, ' ', 1 - size)")
    parts = longer.select("lang", "n", F.explode(F.array(without_last, without_first)).alias("phrase"))
    return parts.groupBy("lang", "phrase").agg(F.max("n").alias("longer")).hint("merge")


def collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    covered: int = 80,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` best phrases of 2 to ``longest`` words of each language, with the counts behind them.

    Words are lower-cased (A to Z only) and separated by spaces and tabs; no phrase
    crosses punctuation or a line end.  A phrase must occur ``least`` times, and is
    left out if a longer phrase accounts for ``covered`` per cent of that.  Returns
    ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its
    parts, all words ``n`` of the language, and ``score``.  Ties go to the more
    frequent phrase, then to the first in byte order.

    A text without language counts as ``und``; null and empty texts have no
    words, repeated rows count each time, and no texts give no phrases.
    """
    with batches_of(docs.sparkSession, RUN_BYTES):
        counts = reliable_checkpoint(phrase_counts(docs, least, longest, text, lang))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    parts = counts.where("size > 0")
    scored = score_cuts(parts.where("size > 1"), parts).join(extended(parts), ["lang", "phrase"], "left")
    alone = scored.where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * covered))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    ranked = alone.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
