"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF weights over informative
terms: whole words and word beginnings, the latter to catch inflected forms.
The labelled examples lie in an inverted index whose postings are cut into
blocks.  The largest weight of each term in each block bounds how similar its
examples can be, so blocks are read in the order of their bounds until none can
hold a nearer example.  The nearest examples vote, weighted by their distance;
the share of toxic votes is the score, and the examples are its evidence.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.shipping import broadcast_with_code
from dabba.sources.storage import reliable_checkpoint

#: Labelled examples used at most, and examples in a block of the index.
EXAMPLES, BLOCK = 12_000, 64

#: Toxic examples that hold a term, at least; a number, not a share, so that rare languages keep their insults.
HOLDERS = 4

#: Lengths of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7, 8)

WORDS = re.compile(r"[^\W\d_]+").findall
EVIDENCE = "array<struct<example:{id},similarity:double,toxic:int>>"


def terms_of(text: str | None) -> Counter:
    """How often each word and word beginning occurs; a beginning ends in ``*``."""
    terms: Counter = Counter()
    for word, n in Counter(WORDS((text or "").lower())).items():
        terms[word] += n
        for size in BEGINNINGS:
            if len(word) >= size:
                terms[word[:size] + "*"] += n
    return terms


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``most`` labelled documents, picked by a hash of their id.

    Null labels are left out; of contradictory labels of one id, toxic counts.
    Equal texts count once, so that copies do not pass for evidence.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
    return rows.groupBy("text").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*", "text")


def informative_terms(examples: DataFrame) -> list[tuple[str, int]]:
    """All terms that clearly speak for a toxic label, with the number of examples that hold them.

    A term must be ten times as frequent among toxic examples as among clean
    ones, in more examples than chance explains; other terms only tell
    languages and topics apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                count[toxic].update(terms_of(text).keys())
            every = list(count[0] | count[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in count)], ["term", "clean", "toxic"]
            )

    totals = examples.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in totals}
    clean, toxic = F.lit(float(n.get(0, 0) + 1)), F.lit(float(n.get(1, 0) + 1))
    held = examples.mapInArrow(run, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Log-likelihood ratio of the term's spread over the two classes.
    both = F.col("clean") + F.col("toxic")
    part = lambda seen, size: seen * F.log((seen + F.lit(1e-9)) * (clean + toxic) / (both * size))
    ranked = held.where((F.col("toxic") >= HOLDERS) & (F.col("toxic") * clean > 10 * F.col("clean") * toxic)).withColumn("gain", part(F.col("clean"), clean) + part(F.col("toxic"), toxic))
    top = ranked.where("gain > 12").orderBy(F.desc("gain"), "term")
    return [(r["term"], r["clean"] + r["toxic"]) for r in top.collect()]


class ExampleIndex:
    """Labelled examples in a block-max inverted index; equal vectors share an entry."""

    def __init__(self, terms: list[tuple[str, int]], examples: int, block: int = BLOCK):
        self.number = {term: k for k, (term, _) in enumerate(terms)}
        self.idf = np.log((examples + 1) / (np.array([n for _, n in terms], float) + 1)) + 1
        self.block = block
        self.clean = self.toxic = 0

    def vector(self, text: str | None) -> tuple[tuple[int, int], ...]:
        """Numbers and counts of the text's informative terms."""
        number, found = self.number, Counter()
        for word, n in Counter(WORDS((text or "").lower())).items():
            if (k := number.get(word)) is not None:
                found[k] += n
            for size in BEGINNINGS:
                if len(word) >= size and (k := number.get(word[:size] + "*")) is not None:
                    found[k] += n
        return tuple(sorted(found.items()))

    def weights(self, vector: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        terms, counts = np.array(vector, np.int64).T
        value = (1 + np.log(counts)) * self.idf[terms]
        return terms, value / np.sqrt(value @ value)

    def build(self, rows: list[tuple[object, int, tuple]]) -> None:
        """Index ``(id, label, vector)`` rows."""
        entries: dict[tuple, list] = {}
        for doc_id, toxic, vector in sorted(rows, key=lambda r: (r[2], r[0])):
            entry = entries.setdefault(vector, [doc_id, 0, 0])
            entry[1 + toxic] += 1
        plain = entries.pop((), [None, 0, 0])
        self.plain = plain
        self.ids = [e[0] for e in entries.values()]
        self.votes = np.array([e[1:] for e in entries.values()], float).reshape(-1, 2)
        self.blocks = -(-len(entries) // self.block)
        postings: list[list] = [[] for _ in self.number]
        for k, vector in enumerate(entries):
            for term, weight in zip(*self.weights(vector)):
                postings[term].append((k, weight))
        self.highest = np.zeros((len(postings), self.blocks))
        self.postings = []
        for term, posted in enumerate(postings):
            entry, weight = np.array([p[0] for p in posted], np.int64), np.array([p[1] for p in posted])
            np.maximum.at(self.highest[term], entry // self.block, weight)
            self.postings.append((entry, weight, np.searchsorted(entry, np.arange(self.blocks + 1) * self.block)))

    def nearest(self, vector: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar entries and their cosines, by exact search."""
        terms, weights = self.weights(vector)
        bound = weights @ self.highest[terms]
        found, cosine = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(cosine) == k and bound[b] < cosine[-1]):
                break
            similar = np.zeros(self.block)
            for term, weight in zip(terms, weights):
                entry, posted, start = self.postings[term]
                piece = slice(start[b], start[b + 1])
                similar[entry[piece] - b * self.block] += weight * posted[piece]
            hit = np.flatnonzero(similar)
            found, cosine = np.append(found, hit + b * self.block), np.append(cosine, similar[hit])
            best = np.lexsort((found, -cosine))[:k]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def score(self, vector: tuple, k: int = 15) -> tuple[float, list[dict]]:
        """Share of toxic votes, and the examples behind it.

        A text without informative terms gets the share among such examples.
        """
        base = (self.plain[2] + 0.5) / (self.plain[1] + self.plain[2] + 2)
        if not vector or not self.ids:
            return base, []
        found, cosine = self.nearest(vector, k)
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        votes = weight @ self.votes[found]
        evidence = [
            {"example": self.ids[e], "similarity": float(c), "toxic": int(self.votes[e][1] > self.votes[e][0])}
            for e, c in zip(found[:3].tolist(), cosine)
        ]
        return float((votes[1] + base) / (votes.sum() + 1)), evidence


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index the labelled examples; what reaches the driver is bounded by ``examples``.

    Without any label the index is empty and every score is that of a coin.
    """
    rows = reliable_checkpoint(labelled_examples(docs, labels, examples))
    chosen = informative_terms(rows)
    index = ExampleIndex(chosen, rows.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [[n for pair in index.vector(t) for n in pair] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(vectors, pa.list_(pa.int32()))], ["doc_id", "toxic", "vector"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    vectors = rows.mapInArrow(run, f"doc_id {kind}, toxic int, vector array<int>").collect()
    index.build([(r["doc_id"], r["toxic"], tuple(zip(r["vector"][::2], r["vector"][1::2]))) for r in vectors])
    return index


def score(docs: DataFrame, index: ExampleIndex, keep: list[str], text: str = "text", below: float | None = None) -> DataFrame:
    """The ``keep`` columns of every document, with ``toxicity`` (``score`` and ``evidence``).

    Whole texts are scored; null and empty texts count as texts without
    informative terms.  With ``below``, only documents with a smaller score
    are returned.
    """
    return scored_rows(docs, index, keep, text, below).select("row.*", "toxicity")


def scored_rows(docs: DataFrame, index: ExampleIndex, keep: list[str], text: str, below: float | None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``toxicity`` of the documents of ``score``."""
    shared = broadcast_with_code(docs.sparkSession, index)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    columns = F.struct(F.lit(0.0).alias("score"), F.array().cast(EVIDENCE.format(id="string")).alias("evidence"))
    schema = rows.select("row", columns.alias("toxicity")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = pickle.loads(shared.value), {}
        for batch in batches:
            results = []
            for body in batch["text"].to_pylist():
                vector = own.vector(body)
                if vector not in known:
                    value, evidence = own.score(vector)
                    known[vector] = {"score": value, "evidence": [{**e, "example": str(e["example"])} for e in evidence]}
                results.append(known[vector])
            if len(known) > 50_000:
                known.clear()
            out = pa.RecordBatch.from_arrays([batch["row"], pa.array(results, TOXICITY)], ["row", "toxicity"])
            yield out if below is None else out.filter(pa.array([r["score"] < below for r in results], pa.bool_()))

    return rows.mapInArrow(run, schema)


TOXICITY = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(pa.struct({"example": pa.string(), "similarity": pa.float64(), "toxic": pa.int32()}))}
)


def fold(doc_id: Column, folds: int) -> Column:
    """A number below ``folds`` that the id alone decides; a null id gives 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that do not look toxic, all columns unchanged."""
    return scored_rows(docs, fit(docs, labels), docs.columns, "text", threshold).select("row.*")
