"""Encoding with merge-type SentencePiece vocabularies, and decoding again.

A text becomes single characters.  An agenda holds every adjacent pair that
together forms a piece of the vocabulary, best score first and leftmost among
equals; taking pairs from it until none is left gives the pieces.  Characters
outside the vocabulary become their UTF-8 bytes.  No piece reaches from a word
into the next word's leading space, so each distinct word of an Arrow batch is
encoded once: short words together, with one row of pair scores each as their
agenda, long or unusual ones alone, with a heap.  Every word encoded is checked
against the ``sentencepiece`` library, one call per batch.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
POSITION = (1 << 32) - 1

#: Words that a task remembers before it starts anew, and the most characters of a short word.
REMEMBERED, SHORT = 600_000, 24

NONE = np.iinfo(np.int32).max


class PieceEncoder(dict):
    """Maps a word, led by its space marks, to its ids as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        normal = [i for i in every if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        scores = {lib.id_to_piece(i): lib.get_score(i) for i in normal}
        place = {score: k << 32 for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {piece: place[score] for piece, score in scores.items()}
        self.ids = {lib.id_to_piece(i): i.to_bytes(4, "little") for i in normal}
        self.bytes = {int(lib.id_to_piece(i)[1:-1], 16): i.to_bytes(4, "little") for i in every if lib.is_byte(i)}
        self.unknown = lib.unk_id().to_bytes(4, "little")
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*" if apart else "(?s).+").findall
        self._tabulate(scores)

    def _tabulate(self, scores: dict[str, float]) -> None:
        """Arrays that give the rank of a pair of ids and the id of a rank."""
        number = {piece: int.from_bytes(i, "little") for piece, i in self.ids.items()}
        single = [piece for piece, score in scores.items() if self.rank[piece] >= 0]
        ranks = np.array([self.rank[p] >> 32 for p in single])
        self.id_of = np.zeros(len(scores) + 1, np.int64)
        self.id_of[ranks] = [number[p] for p in single]
        self.character = np.arange(0x110000, dtype=np.int64) + len(scores) + (1 << 20)
        self.character[[ord(p) for p in number if len(p) == 1]] = [i for p, i in number.items() if len(p) == 1]
        self.character[0] = -1
        pairs = {
            number[p[:k]] << 32 | number[p[k:]]: self.rank[p] >> 32
            for p in number for k in range(1, len(p)) if p[:k] in number and p[k:] in number
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pairs.tolist()] + [NONE], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        at[self.pairs[np.minimum(at, len(self.pairs) - 1)] != key] = len(self.pairs)
        return self.pair_rank[at]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet, and check them against the library."""
        plain = [w for w in words if len(w) <= SHORT and SPACE not in w[1:] and "\0" not in w]
        for low, high in ((0, 8), (8, 12), (12, SHORT)):
            self._merge_rows([w for w in plain if low < len(w) <= high], high)
        for word in set(words).difference(plain):
            self[word] = self.encode_word(word)
        known = [w for w in words if w != SPACE]
        for word, ids in zip(known, self.library.encode([w[1:] for w in known], num_threads=1)):
            if self[word] != array("i", ids).tobytes():
                raise ValueError(f"the sentencepiece library encodes {word[:80]!r} differently")

    def _merge_rows(self, words: list[str], width: int) -> None:
        """Encode short words together: each round takes the best pair of every word."""
        if not words:
            return
        codes = np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le"), np.uint32)
        parts = np.full((len(words), width + 2), -1, np.int64)
        parts[:, 1:-1] = self.character[codes].reshape(len(words), width)
        agenda = self._ranks(parts[:, :-1], parts[:, 1:])
        rows, done = np.arange(len(words)), np.full((len(words), width), -1, np.int64)
        while len(rows):
            best = agenda.argmin(1)
            rank = agenda[np.arange(len(rows)), best]
            over = rank == NONE
            if over.any():
                done[rows[over], : parts.shape[1] - 2] = parts[over, 1:-1]
                rows, parts, agenda, best, rank = (x[~over] for x in (rows, parts, agenda, best, rank))
            each, merged = np.arange(len(rows)), self.id_of[rank]
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > best[:, None]), 1)
            parts[each, best] = merged
            agenda = np.take_along_axis(agenda, columns[:-1] + (columns[:-1] >= best[:, None]), 1)
            agenda[each, best - 1] = self._ranks(parts[each, best - 1], merged)
            agenda[each, best] = self._ranks(merged, parts[each, best + 1])
        lengths = (done >= 0).sum(1)
        flat = done[done >= 0]
        ends = np.cumsum(lengths) * 4
        content = flat.astype("<i4").tobytes()
        odd = np.zeros(len(words), bool)
        odd[np.repeat(np.arange(len(words)), lengths)[flat >= 1 << 20]] = True
        self.update(zip(words, map(content.__getitem__, map(slice, (ends - lengths * 4).tolist(), ends.tolist()))))
        for k in np.flatnonzero(odd):
            self[words[k]] = self.encode_word(words[k])

    def encode_word(self, word: str) -> bytes:
        """Ids of one word.  Agenda entries are rank and position in one integer."""
        find = self.rank.get
        parts = list(word)
        end = len(parts)
        agenda = [r + i for i, pair in enumerate(map(add, parts, parts[1:])) if (r := find(pair)) is not None]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while agenda:
            entry = heappop(agenda)
            left = entry & POSITION
            right = after[left]
            if right == end or not parts[left] or find(pair := parts[left] + parts[right]) != entry - left:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = follow = after[right]
            before[follow] = left
            if follow < end and (r := find(pair + parts[follow])) is not None:
                heappush(agenda, r + left)
            lead = before[left]
            if lead >= 0 and (r := find(parts[lead] + pair)) is not None:
                heappush(agenda, r + lead)
        ids = self.ids
        return b"".join([ids.get(p) or self.fall_back(p) for p in parts if p])

    def fall_back(self, character: str) -> bytes:
        return b"".join(self.bytes[b] for b in character.encode()) if self.bytes else self.unknown

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.words(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.learn(list(set().union(*split).difference(self)))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in split]


def encode(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every whole text, after the ``keep`` columns.

    ``model`` is the path of a merge-type model file; its bytes travel to the
    executors.  ``ids`` has no begin or end marks.  ``decoded`` is the library's
    decoding of the ids.  A null or empty text gives no ids and an empty text.
    Repeated rows are encoded separately.
    """
    with open(model, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = encoder.encode(batch["text"].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                decoded = [encoder.library.decode(i.tolist()) if len(i) else "" for i in ids]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                kept = [batch[name] for name in keep]
                yield pa.RecordBatch.from_arrays([*kept, batch["doc_id"], lists, pa.array(decoded, pa.string())], [*keep, "doc_id", "ids", "decoded"])

    rows = docs.select(*keep, F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kinds = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in [*keep, "doc_id"])
    return rows.mapInArrow(run, f"{kinds}ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of the ids and decoded texts of ``encode``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
