"""Similarity join of whole texts by the Jaccard coefficient of their word shingles.

Two sets that are similar enough share a shingle among the first few of each,
in any common order.  Rare shingles come first here, so these prefixes mostly
hold shingles that hardly any other text has.  Each prefix is extended until
similar sets must share ``SHARED`` shingles in it, which chance hardly ever
brings about.  Where a prefix reaches frequent shingles, these say little alone.
Such a set is dealt into more parts than similar sets have differences, and the
shingles of each part are indexed together: similar sets agree on a whole part.
Candidates are verified on their full sets.

Texts with equal sets are joined once.  A key that many sets share is not
expanded into pairs: its sets form a family, whose blocks of sets are compared
with each other as matrices, and each comparison returns at most one link per
set.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.components import components
from dabba.llm.shipping import broadcast_with_code
from dabba.llm.words import BASE, WordHasher, mix, shingle_hashes
from dabba.sources.storage import reliable_checkpoint

#: A shingle in more texts than this is frequent.
RARE = 8

#: Bits of a hash that give a shingle's place in the table of levels (16 MB, two places to a byte).
LEVEL_BITS = 25

#: Rare shingles that the extended prefixes of two similar sets have in common.
SHARED = 3

#: The smallest size of each class of sets that are dealt into the same number of parts.
CLASSES = np.unique((1.3 ** np.arange(90)).astype(np.int64))

#: Marks the keys that stand for combinations.
COMBINED = np.uint64(1 << 63)

#: Sets under one key that are paired directly, and sets in a block of a family.
DIRECT, BLOCK = 8, 256

#: Hashes that a task sorts at once.
BUCKET = 1 << 21

#: Places in the bitmap that tells which sets are needed for verification.
PLACES = 1 << 25


def texts_as_sets(batch: pa.RecordBatch, hasher: WordHasher, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Position and sorted shingle hashes of every text."""
    for first, words, starts in hasher.batches(batch["text"]):
        for k in range(len(starts) - 1):
            yield first + k, shingle_hashes(words[starts[k] : starts[k + 1]], size)


def set_number(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(shingles * np.uint64(BASE)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def number_sets(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` without the text, with each one's number of shingles ``n`` and set number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [(len(s), set_number(s)) for _, s in texts_as_sets(batch, hasher, size)]
            n, number = (pa.array(c, pa.int64()) for c in zip(*found)) if found else (pa.array([], pa.int64()),) * 2
            yield pa.RecordBatch.from_arrays([batch["row"], n, number], ["row", "n", "number"])

    kind = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(run, f"row {kind}, n long, number long").select("row.*", "n", "number")


def scattered(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch | None:
    """The columns cut up by bucket: a row for each bucket with its values as bytes."""
    order = np.argsort(buckets, kind="stable")
    present, starts = np.unique(buckets[order], return_index=True)
    pieces = [[p.tobytes() for p in np.split(c[order], starts[1:])] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *map(pa.array, pieces)], ["bucket", *(f"c{k}" for k in range(len(columns)))])


def gathered(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def frequent_shingles(texts: DataFrame, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels of all frequent shingles: the numbers of the table's parts, and each part's bytes.

    Shingles are counted in ``2 ** bits`` buckets, each of which makes its part of
    the table.  Parts without a frequent shingle are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [s for _, s in texts_as_sets(batch, hasher, size)]
            if sets and len(every := np.concatenate(sets)):
                rest = (every >> np.uint64(32 - bits)).astype(np.uint32)
                yield scattered((every >> np.uint64(64 - bits)).astype(np.int32), rest)

    def count(table: pa.Table) -> pa.Table:
        values, n = np.unique(gathered(table, "c0", np.uint32), return_counts=True)
        values, n = values[n > RARE], n[n > RARE]
        levels = np.zeros(1 << (LEVEL_BITS - bits), np.uint8)
        np.maximum.at(levels, values >> np.uint32(32 + bits - LEVEL_BITS), np.minimum(np.log2(n / RARE) + 1, 15).astype(np.uint8))
        packed = [(levels[::2] | levels[1::2] << 4).tobytes()] if len(n) else []
        return pa.table({"part": pa.array([table["bucket"][0].as_py()] * len(packed), pa.int32()), "levels": pa.array(packed, pa.binary())})

    parts = texts.select("text").mapInArrow(cut, "bucket int, c0 binary").groupBy("bucket").applyInArrow(count, "part int, levels binary").toArrow()
    return parts["part"].to_numpy(), gathered(parts, "levels", np.uint8).reshape(len(parts), -1 if len(parts) else 0)


class Prefixes:
    """Index keys of a set: rare shingles alone, frequent ones in combinations."""

    def __init__(self, parts: np.ndarray, levels: np.ndarray, bits: int, percent: int):
        self.parts, self.levels, self.bits, self.percent = parts, levels, bits, percent

    def tabulate(self) -> Prefixes:
        """Put the parts of the table in their places; there are ``2 ** bits``."""
        table = np.zeros((1 << self.bits, 1 << (LEVEL_BITS - 1 - self.bits)), np.uint8)
        if len(self.parts):
            table[self.parts] = self.levels
        self.levels = table.ravel()
        return self

    def level(self, shingles: np.ndarray) -> np.ndarray:
        """The order of shingles: 0 for rare ones, more for more frequent ones.

        A rare shingle that shares a frequent one's place passes for frequent, never the other way.
        """
        place = (shingles >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)
        return self.levels[place >> 1] >> ((place & 1) << 2).astype(np.uint8) & 15

    def needed(self, n: np.ndarray | int) -> np.ndarray | int:
        """Shingles that a set of ``n`` has in common with any similar set, at least."""
        return -(-self.percent * n // 100)

    def combinations(self, shingles: np.ndarray, kind: int) -> np.ndarray:
        """Keys of the parts of a set, one of which it shares with any similar set.

        ``kind`` is the class of the smaller set of a pair, so a set has keys for
        each class that a similar, smaller set may be in.  A difference spoils one
        part at most, and there are ``spare`` parts more than needed for one to
        remain.  So a set can leave out parts with fewer than two shingles, which
        say little, if there are no more than ``spare`` of them.
        """
        differences = int(CLASSES[kind] - 1) * (100 - self.percent) // self.percent
        if not differences:
            return shingles[:0]
        spare = 1 + differences * (100 - self.percent) ** 2 // 1600
        parts = differences + 1 + spare
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part)
        sizes = np.bincount(part, minlength=parts)
        held, telling = np.flatnonzero(sizes), sizes > 1
        sums = np.zeros(parts, np.uint64)
        sums[held] = np.add.reduceat(mix(shingles * np.uint64(BASE))[order], np.searchsorted(part[order], held))
        keys = mix(sums + np.arange(parts, dtype=np.uint64) * np.uint64(BASE) + np.uint64(kind)) | COMBINED
        return keys if parts - np.count_nonzero(telling) > spare else keys[telling]

    def of(self, shingles: np.ndarray) -> tuple[np.ndarray, bool]:
        """The keys, and whether the extended prefix holds rare shingles only.

        If it does, these are the keys; if not, there are combinations as well.
        """
        n = len(shingles)
        alone = n - self.needed(n) + 1
        level = self.level(shingles)
        prefix = np.lexsort((shingles, level))[: alone + SHARED - 1]
        rare = int(np.count_nonzero(level[prefix] == 0))
        prefix = shingles[prefix]
        found = [prefix[:rare] & ~COMBINED]
        if rare < len(prefix):
            first, last = np.searchsorted(CLASSES, (self.needed(n), n), "right")
            found += [self.combinations(shingles, k) for k in range(first, last + 1)]
        return np.concatenate(found), rare == len(prefix)


def candidates(texts: DataFrame, prefixes: Prefixes, size: int, buckets: int) -> DataFrame:
    """``(a, b, family)``: pairs of set numbers to verify, or two members of a family.

    If the extended prefix of either set is all rare, the pair must have
    ``SHARED`` rare shingles in common; with frequent shingles in both, it must
    have a combination in common, and rare shingles do not count.
    """
    shared = broadcast_with_code(texts.sparkSession, prefixes)
    percent = prefixes.percent

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own, seen = WordHasher(), pickle.loads(shared.value).tabulate(), set()
        for batch in batches:
            keys, sets = [], []
            for _, s in texts_as_sets(batch, hasher, size):
                if len(s) > 1 and (number := set_number(s)) not in seen:
                    seen.add(number)
                    found, rare = own.of(s)
                    keys.append(found)
                    sets.append((number, len(s) if rare else -len(s)))
            if len(seen) > 1_000_000:
                seen.clear()
            if keys:
                times = [len(k) for k in keys]
                number, n = (np.repeat(np.array(c, np.int64), times) for c in zip(*sets))
                every = np.concatenate(keys)
                yield scattered((every % np.uint64(buckets)).astype(np.int32), every, number, n.astype(np.int32))

    def meet(table: pa.Table) -> pa.Table:
        key, number, n = gathered(table, "c0", np.uint64), gathered(table, "c1", np.int64), gathered(table, "c2", np.int32)
        order = np.lexsort((number, key))
        key, number, n = key[order], number[order], n[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (number[1:] != number[:-1]))
        key, number, n = key[fresh], number[fresh], n[fresh].astype(np.int64)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(np.append(starts, len(key)))
        place = np.arange(len(key)) - np.repeat(starts, length)
        length = np.repeat(length, length)
        found = []
        for k in range(1, DIRECT):
            b = np.flatnonzero((length <= DIRECT) & (place >= k))
            a = b - k
            small, large = np.minimum(abs(n[a]), abs(n[b])), np.maximum(abs(n[a]), abs(n[b]))
            combined = key[b] >= COMBINED
            near = (100 * small >= percent * large) & (combined | (n[a] > 0) | (n[b] > 0))
            need = np.where(combined, 1, np.minimum(SHARED, -(-percent * small // 100)))
            found.append((number[a][near], number[b][near], need[near]))
        b = np.flatnonzero((length > DIRECT) & (place > 0))
        found.append((number[b - place[b]], number[b], np.zeros(len(b), int)))
        a, b, need = map(np.concatenate, zip(*found))
        return pa.table({"a": a, "b": b, "need": need, "met": np.ones(len(a), int)}).group_by(["a", "b", "need"]).aggregate([("met", "sum")])

    entries = texts.select("text").mapInArrow(cut, "bucket int, c0 binary, c1 binary, c2 binary")
    met = entries.groupBy("bucket").applyInArrow(meet, "a long, b long, need long, met_sum long")
    met = met.groupBy("a", "b", "need").agg(F.sum("met_sum").alias("met")).where("met >= need")
    return met.select("a", "b", (F.col("need") == 0).alias("family")).distinct()


def needed_sets(texts: DataFrame, numbers: DataFrame, size: int) -> DataFrame:
    """``(number, shingles)`` of the sets in ``numbers``, read from the texts again.

    A bitmap of fixed size tells the readers which sets may be needed.
    """
    place = F.pmod("number", F.lit(PLACES)) + 1
    bitmap = np.zeros(PLACES // 8, np.uint8)
    for part, bits in numbers.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, wanted, seen = WordHasher(), shared.value, set()
        for batch in batches:
            found = {}
            for _, s in texts_as_sets(batch, hasher, size):
                number = set_number(s)
                at = number % PLACES
                if number not in seen and wanted[at // 8] >> (at % 8) & 1:
                    found[number] = s.tobytes()
            seen.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["number", "shingles"])

    sets = texts.select("text").mapInArrow(run, "number long, shingles binary").join(numbers, "number", "left_semi")
    return sets.dropDuplicates(["number"])


def links_between(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``one`` (rows) and ``two`` (columns) are similar enough."""
    sizes = [np.array([len(s) for s in sets]) for sets in (one, two)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.intersect1d(*(np.unique(np.concatenate(sets)) for sets in (one, two)), assume_unique=True)
    overlap = np.zeros((len(one), len(two)), np.float32)
    places = []
    for sets in (one, two):
        every = np.concatenate(sets)
        at = np.searchsorted(shared, every)
        places.append(np.where(np.append(shared, 0)[at] == every, at, -1) if len(shared) else np.full(len(every), -1))
    for start in range(0, len(shared), 8192):
        halves = []
        for n, row, place in zip(sizes, rows, places):
            held = (place >= start) & (place < start + 8192)
            half = np.zeros((len(n), min(8192, len(shared) - start)), np.float32)
            half[row[held], place[held] - start] = 1
            halves.append(half)
        overlap += halves[0] @ halves[1].T
    return 100 * overlap.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - overlap.astype(np.int64))


def verified_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each family, at most one per set and comparison."""
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.join(sets.withColumnRenamed("number", "node"), "node")
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        own, node = table["own"].to_numpy(), table["node"].to_numpy()
        every = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        one, two = (np.flatnonzero(own == table[side][0].as_py()) for side in "ij")
        links: list[tuple[int, int]] = []
        if len(one) and len(two):
            similar = links_between([every[k] for k in one], [every[k] for k in two], percent)
            left = np.ones(len(one), bool)
            free = np.ones(len(two), bool)
            while left.any():
                start = int(np.argmax(left))
                rows = np.zeros(len(one), bool)
                rows[start] = fresh = True
                while fresh:
                    columns = free & similar[rows].any(0)
                    more = left & similar[:, columns].any(1) & ~rows
                    links += [(node[one[start]], n) for n in [*node[two[columns]], *node[one[more]]]]
                    free &= ~columns
                    left &= ~rows
                    rows, fresh = more, bool(more.any())
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text", keep: tuple = ()) -> DataFrame:
    """One row per document with the component of similar texts that it belongs to.

    Documents link when the Jaccard coefficient of their sets of ``size``-word
    shingles is at least ``percent`` / 100 (more than 50); with fewer words, the
    whole sequence is the one shingle.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links) and the columns named
    in ``keep``.  Texts without words, null texts among them, have no shingle
    and link with nothing, so their component is their own id.  Rows without an
    id belong to components but never name them.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    texts = docs.select(F.struct(F.col(doc_id).alias("doc_id"), *keep).alias("row"), F.col(text).cast("string").alias("text"))
    numbered = reliable_checkpoint(number_sets(texts, size))
    total = numbered.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min(max(6, (total // BUCKET).bit_length()), LEVEL_BITS - 1)
    prefixes = Prefixes(*frequent_shingles(texts, size, bits), bits, percent)
    found = reliable_checkpoint(candidates(texts, prefixes, size, 1 << (bits - 1)))
    families = components(found.where("family"))
    home = lambda side: families.select(F.col("node").alias(side), F.col("root").alias(f"home_{side}"))
    pairs = found.where("NOT family").select("a", "b").join(home("a"), "a", "left").join(home("b"), "b", "left")
    pairs = reliable_checkpoint(pairs.where("home_a IS NULL OR home_b IS NULL OR home_a <> home_b").select("a", "b"))
    numbers = families.select(F.col("node").alias("number")).union(pairs.select("a")).union(pairs.select("b")).distinct()
    sets = reliable_checkpoint(needed_sets(texts, reliable_checkpoint(numbers), size))
    roots = components(verified_pairs(pairs, sets, percent).union(family_links(families, sets, percent)))
    placed = numbered.join(roots.withColumnRenamed("node", "number"), "number", "left")
    placed = placed.withColumn("root", F.coalesce("root", "number"))
    named = placed.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(named, "root", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        *keep,
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each component of near copies, all columns unchanged.

    The smallest id stays.  Rows without an id stay as well.  Rows that repeat
    an id are told apart by their text.
    """
    body = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    joined = near_copies(docs.select("doc_id", "text", body.alias("body")), size, percent, keep=("body",))
    dropped = joined.where("doc_id > component_id").select(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).distinct()
    return docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (body == dropped["_body"]), "left_anti")
