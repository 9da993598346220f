"""Log-probabilities of texts from a log-bilinear language model.

The model predicts each word from the two words before it, by the product of
their added context vectors with a vector of the word.  Every word with at least
``LEAST`` uses has vectors of its own, so the vocabulary grows with the corpus;
all rarer words share one entry, and which of them occurred is settled by their
counts, with one added to each.

Probabilities are normalised exactly in two steps: first the word's class, then
the word within its class.  Classes hold words of like frequency, frequent words
in small classes, so a token costs about the square root of the vocabulary.

Training is noise-contrastive estimation in one pass.  Each task trains on about
``TASK_TOKENS`` tokens from common starting values, and each word's vectors are
averaged over the tasks by the uses that they saw.

Counts cover all training texts.  Frequent words are looked up where the texts
are read; the others are shuffled to their counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.shipping import broadcast_with_code
from dabba.llm.words import WordHasher
from dabba.sources.storage import reliable_checkpoint

#: Uses that give a word its own vectors, length of the vectors, and words looked up without a shuffle.
#: ``FREQUENT`` bounds what is sent to the workers: 2**18 words with their vectors are about 55 MB.
LEAST, WIDTH, FREQUENT = 100, 16, 1 << 18

#: Tokens each task trains on, predictions per training step, noise words per step, and step size.
TASK_TOKENS, STEP, NOISE, RATE = 1 << 24, 1024, 32, 0.05

#: Products of contexts and vectors held at once.
PRODUCTS = 1 << 18

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x454E44)


def tokens(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (index of the first, word hashes with an end mark after each text, text starts)."""
    for first, words, offsets in hasher.batches(batch["text"]):
        yield first, np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the hash of each distinct word, or of the end mark, and its number of uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [words for _, words, _ in tokens(batch, hasher)]
            words, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Frequencies:
    """Counts of the most frequent words, sorted by hash, and totals over all words.

    ``entries`` numbers the words that have their own vectors: 1 is the end mark,
    then words follow by falling frequency; 0 stands for all other words.
    """

    words: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    total: int
    distinct: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is among the frequent ones, its count there, and its entry."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64), np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return found, np.where(found, self.counts[at], 0), np.where(found, self.entries[at], 0)

    def uses(self) -> np.ndarray:
        """Training tokens per entry."""
        uses = np.bincount(self.entries, self.counts, 1).astype(np.int64)
        uses[0] += self.total - self.counts.sum()
        return uses

    def unlisted(self) -> int:
        """Sum of count and one over the words that share an entry, and one for a word never seen."""
        own = self.entries > 0
        return self.total - int(self.counts[own].sum()) + self.distinct - int(own.sum()) + 1


def frequencies(counts: DataFrame) -> Frequencies:
    """Totals, and the end mark with the most frequent words, ``FREQUENT`` at most."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    is_end = F.col("word") == int(END)
    top = counts.orderBy(F.desc(is_end), F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    own = (n >= LEAST) | (words == END)
    order = np.argsort(words)
    return Frequencies(words[order], n[order], (np.cumsum(own) * own).astype(np.int32)[order], total["n"], total["v"])


def class_starts(uses: np.ndarray) -> np.ndarray:
    """First entry of each class, and the number of entries; entry 0 is a class of its own.

    Classes hold equal sums of the square roots of their words' uses.
    """
    mass = np.cumsum(np.sqrt(uses[1:] + 1.0))
    if not len(mass):
        return np.array([0, 1])
    share = np.ceil(mass / mass[-1] * np.ceil(np.sqrt(len(mass)))).astype(int)
    return np.concatenate([[0], 1 + np.flatnonzero(np.diff(share, prepend=-1)), [len(uses)]])


def log_sum_exp(contexts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of each context's products with all vectors."""
    result, ones = np.empty(len(contexts), np.float32), np.ones(len(vectors), np.float32)
    length = lambda rows: np.sqrt(np.einsum("ij,ij->i", rows, rows).max(initial=0))
    # No product exceeds the product of the greatest lengths; below 60 its exponential fits into 32 bits.
    fits = length(contexts) * length(vectors) < 60
    step = max(1, PRODUCTS // len(vectors))
    for k in range(0, len(contexts), step):
        products = contexts[k : k + step] @ vectors.T
        most = 0 if fits else products.max(1)
        if not fits:
            products -= most[:, None]
        result[k : k + step] = np.log(np.exp(products, out=products) @ ones) + most
    return result


class LogBilinear:
    """Vectors of both context positions, and of the predicted words and then classes.

    The last value of a predicted vector is its bias; it starts at the logarithm
    of the share of uses.
    """

    def __init__(self, uses: np.ndarray):
        draw, self.size, self.starts = np.random.default_rng(1), len(uses), class_starts(uses)
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        noise = (uses + 1) / (uses + 1).sum()
        shares = [noise, np.add.reduceat(noise, self.starts[:-1])]
        self.noise, self.log_noise = [np.cumsum(share) for share in shares], np.log(np.concatenate(shares)).astype(np.float32)
        rows = self.size + len(shares[1])
        self.far, self.near, self.out = (draw.normal(0, 0.1, (n, w)).astype(np.float32) for n, w in (
            (self.size, WIDTH), (self.size, WIDTH), (rows, WIDTH + 1),
        ))
        self.out[:, -1] = self.log_noise

    def context(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        context = np.ones((len(last), WIDTH + 1), np.float32)
        np.add(self.far.take(before, 0), self.near.take(last, 0), out=context[:, :-1])
        return context

    def log_chance(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-probability of each entry after the two before it; over all entries they add up to one."""
        context, kind = self.context(before, last), self.class_of[word]
        by_class, by_word = self.out[self.size :], self.out[: self.size]
        result = np.einsum("ij,ij->i", context, by_class[kind]) - log_sum_exp(context, by_class)
        order = np.argsort(kind, kind="stable")
        for tokens in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1) if len(order) else []:
            first, end = self.starts[kind[tokens[0]] :][:2]
            if end - first > 1:
                inside = context[tokens]
                result[tokens] += np.einsum("ij,ij->i", inside, by_word[word[tokens]]) - log_sum_exp(inside, by_word[first:end])
        return result


class Trainer:
    """Trains a model by noise-contrastive estimation; steps shrink with what a vector has already moved (AdaGrad)."""

    def __init__(self, model: LogBilinear):
        self.model, self.draw = model, np.random.default_rng(2)
        self.moved = {name: np.full(len(getattr(model, name)), 1e-8, np.float32) for name in ("far", "near", "out")}

    def move(self, name: str, rows: np.ndarray, gains: np.ndarray) -> None:
        """Move the named vectors along their gains; a row may occur more than once."""
        vectors, moved, width = getattr(self.model, name), self.moved[name], gains.shape[1]
        rows = rows.astype(np.intp)
        np.add.at(moved, rows, np.einsum("ij,ij->i", gains, gains) / np.float32(width))
        steps = gains * (np.float32(RATE) / np.sqrt(moved[rows]))[:, None]
        np.add.at(vectors.reshape(-1), (rows[:, None] * width + np.arange(width)).ravel(), steps.ravel())

    def step(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
        """Tell the true words, and their classes, from noise that is common to the step."""
        model = self.model
        context, slope = model.context(before, last), 0
        for first, true, noise in ((0, word, model.noise[0]), (model.size, model.class_of[word], model.noise[1])):
            true = first + true
            guess = first + np.minimum(np.searchsorted(noise, self.draw.random(NOISE)), len(noise) - 1)
            right, wrong = model.out.take(true, 0), model.out[guess]
            # How much likelier than noise the model takes the true word and the noise words to be.
            odds = np.einsum("ij,ij->i", context, right) - model.log_noise[true] - np.float32(np.log(NOISE))
            false = wrong.copy()
            false[:, -1] -= model.log_noise[guess] + np.float32(np.log(NOISE))
            push = 1 / (1 + np.exp(np.clip(odds, -30, 30)))
            pull = -1 / (1 + np.exp(-np.clip(context @ false.T, -30, 30)))
            slope = slope + (push[:, None] * right + pull @ wrong)[:, :-1]
            self.move("out", np.concatenate([true, guess]), np.concatenate([push[:, None] * context, pull.T @ context]))
        self.move("far", before, slope)
        self.move("near", last, slope)


def contexts(entries: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two entries before each token; before the start of a text stands the end mark."""
    near, far = np.roll(entries, 1), np.roll(entries, 2)
    near[starts[:-1]] = end
    far[starts[:-1]] = end
    second = starts[:-1] + 1
    far[second[second < starts[1:]]] = end
    return far, near


def train(texts: DataFrame, known: Frequencies) -> LogBilinear:
    """Train on all texts; only the averaged vectors reach the driver."""
    uses, end = known.uses(), int(known.find(np.array([END]))[2][0])
    names = [f"v{k}" for k in range(3 * WIDTH + 1)]
    shared = broadcast_with_code(texts.sparkSession, (known, uses))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses = pickle.loads(shared.value)
        # Made here, as NumPy adds to rows of an unpickled array about twenty times slower.
        model = LogBilinear(uses)
        hasher, trainer, seen = WordHasher(), Trainer(model), np.zeros(model.size, np.int64)
        for batch in batches:
            for _, words, starts in tokens(batch, hasher):
                entries = known.find(words)[2]
                far, near = contexts(entries, starts, end)
                for k in range(0, len(entries), STEP):
                    trainer.step(far[k : k + STEP], near[k : k + STEP], entries[k : k + STEP])
                seen += np.bincount(entries, minlength=model.size)
        seen = np.concatenate([seen, np.add.reduceat(seen, model.starts[:-1])])
        used = np.flatnonzero(seen)
        for k in range(0, len(used), 4096):
            rows = used[k : k + 4096]
            # Classes have no context vectors; theirs repeat the last word's and are not read.
            word = np.minimum(rows, model.size - 1)
            values = np.concatenate([model.far[word], model.near[word], model.out[rows]], 1)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(seen[rows]), *map(pa.array, values.T.copy())], ["row", "seen", *names])

    tasks = max(1, -(-known.total // TASK_TOKENS))
    trained = texts.select("text").coalesce(tasks).mapInArrow(run, ", ".join(["row int, seen long", *(f"{n} float" for n in names)]))
    means = [(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).cast("float").alias(n) for n in names]
    mean = trained.groupBy("row").agg(*means).toArrow()
    model = LogBilinear(uses)
    if len(mean):
        rows, values = mean["row"].to_numpy(), np.column_stack([mean[n].to_numpy() for n in names])
        word = rows < model.size
        model.far[rows[word]], model.near[rows[word]] = values[word, :WIDTH], values[word, WIDTH : 2 * WIDTH]
        model.out[rows] = values[:, 2 * WIDTH :]
    return model


def score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (from
    word counts alone, one added to each) and ``score`` (from the model).  A null
    text is empty and scores as an end mark.  Repeated rows are scored
    separately.  With nothing to learn from, every word is unseen.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    training = rows.where("learned")
    counts = reliable_checkpoint(word_counts(training))
    known = frequencies(counts)
    model = train(training, known)
    end = int(known.find(np.array([END]))[2][0])
    shared = broadcast_with_code(docs.sparkSession, (known, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = pickle.loads(shared.value)
        hasher = WordHasher()
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for _, words, starts in tokens(batch, hasher):
                frequent, count, entries = known.find(words)
                value = np.where(frequent, np.log10(count + 1.0), 0)
                far, near = contexts(entries, starts, end)
                chance = model.log_chance(far, near, entries) / np.log(10)
                other = entries == 0
                sums = lambda x: np.add.reduceat(x.astype(float), starts[:-1])
                rare = words[~frequent].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(sums(~frequent)).astype(np.int32)]).astype(np.int32)
                for column, piece in zip(columns, (
                    np.diff(starts), sums(frequent), sums(value), sums(chance + other * value), sums(other),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)),
                )):
                    column.append(piece)
            numbers = [np.concatenate(c) if c else np.empty(0) for c in columns[:5]]
            lists = pa.concat_arrays(columns[5]) if columns[5] else pa.array([], pa.list_(pa.int64()))
            types = pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.float64()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learned"], *(pa.array(n, t) for n, t in zip(numbers, types)), lists],
                ["doc_id", "learned", "n_tokens", "known", "counted", "chance", "others", "rare"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    first = rows.mapInArrow(
        run, f"doc_id {kind}, learned boolean, n_tokens long, known double, counted double, chance double, others double, rare array<long>"
    )
    first = reliable_checkpoint(first.withColumn("row", F.monotonically_increasing_id()))
    looked_up = first.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = looked_up.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("counted_more"))
    more, counted_more = F.coalesce("more", F.lit(0)), F.coalesce("counted_more", F.lit(0.0))
    return first.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("known") + more).cast("long").alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("counted") + counted_more - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))).alias("base_score"),
        (F.col("chance") + counted_more - F.col("others") * float(np.log10(known.unlisted()))).alias("score"),
    )
