"""Collocations, importance resampling and web archives on small tables made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dabba.llm import collocations, resampling, web_archive

SCHEMA = "doc_id long, text string, lang string, n long, rank long, score string, phrase string"


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, 2, "x", "y") for i, t, lang in rows], SCHEMA)


def texts(seed, count):
    """Invented texts of few words, so that phrases repeat, with odd ones among them."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "is", "É", "10%", "a\x00b", "ﬁn"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    made = ["".join(rng.choice(words[: rng.randrange(2, 11)]) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(count)]
    return made + [None, "", " ", ".", "new york " * 3000, "same line of words", "same line of words"]


def brute_collocations(rows, least, longest, covered, top):
    lower = {c: c + 32 for c in range(65, 91)}
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        often = {p: n for p, n in counts.items() if n >= least}
        inner = {q[i : i + k] for q, n in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * n >= covered * often[q[i : i + k]]}
        rows = []
        for p, n in often.items():
            if len(p) > 1 and p not in inner:
                score, _, left, right = min((2_000_000 * n // (often[p[:k]] + often[p[k:]]), k, often[p[:k]], often[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -n, " ".join(p).encode(), left, right))
        result += [(lang, r, p.decode(), -n, left, right, total[lang], -s) for r, (s, n, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("longest, top", [(4, 2000), (3, 5)])
def test_collocations_equal_brute_force(spark, longest, top):
    rows = [(i, t, ["en", None, "de"][i % 3]) for i, t in enumerate(texts(1, 300))]
    got = collocations.collocations(documents(spark, rows).repartition(3), least=5, longest=longest, top=top)
    assert sorted(map(tuple, got.collect())) == brute_collocations(rows, 5, longest, 80, top)
    assert collocations.collocations(documents(spark, [])).count() == 0


def test_long_texts_are_cut_between_pieces_only():
    import numpy as np
    import pyarrow as pa

    some = pa.array(texts(2, 50))
    none = np.zeros(len(some), np.uint64)
    whole = list(collocations.PieceWords().runs(some, none))
    cut = list(collocations.PieceWords().runs(some, none, size=7))
    assert len(whole) == len(cut) == 1
    for name in ("words", "texts"):
        assert (getattr(whole[0], name) == getattr(cut[0], name)).all()
    assert ((np.diff(whole[0].pieces) > 0) == (np.diff(cut[0].pieces) > 0)).all()
    assert [bytes(r.letters[a:b]) for r in whole for a, b in zip(r.starts, r.ends)] == [bytes(r.letters[a:b]) for r in cut for a, b in zip(r.starts, r.ends)]


def brute_resampling(rows, target, percent, least, longest, buckets):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = word.findall((text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i : i + k])) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    own = [(i, *features(t)) for i, t, _ in rows]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    result = []
    for i, words, f in own:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        result.append((words, (i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))))
    pool = sorted((-r[3], r[0]) for words, r in result if words >= least)
    rank = {i: k for k, (_, i) in enumerate(pool[: percent * len(pool) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for _, r in result)


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 55), (1, 0)])
def test_resampling_equals_brute_force(spark, longest, percent, monkeypatch):
    rows = [(i * 7, t, "en") for i, t in enumerate(texts(3, 200))]
    target = ["new york city " * 9, None, ""]
    got = resampling.resample(
        documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent, 5, longest, buckets=50
    )
    assert sorted(map(tuple, got.collect())) == brute_resampling(rows, target, percent, 5, longest, 50)


def test_resampling_odd_rows(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(documents(spark, []), target).count() == 0
    same = [(5, "a b c", "en")] * 6 + [(None, "a b c", "en")] * 4
    got = resampling.resample(documents(spark, same), target, percent=30, least_words=1).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]


def test_blocks_of_a_long_text_keep_all_runs(monkeypatch):
    text = b"one two  three-four " * 50
    whole = sorted(b for _, found in resampling.feature_buckets(text, 3, 1000) for b in found)
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 8)
    parts = list(resampling.feature_buckets(text, 3, 1000))
    assert sorted(b for _, found in parts for b in found) == whole
    assert sum(n for n, _ in parts) == 200


def page_rows():
    """Invented pages: copies above and below the size that is shared, and odd rows."""
    long, short = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9, "<p>short</p>"
    pages = [(9, "http://a.example/ü b\n", long), (3, None, long), (4, "http://b.example/", long), (1, "u", short), (2, "u", short)]
    return pages + [(5, "u", None), (6, "u", ""), (None, "u", "x" * 200), (7, "u", "x" * 200), (7, "u", "x" * 200), (8, "u", "y" * 500_000)]


@pytest.mark.parametrize("file_bytes, shard_bytes", [(1 << 30, 1 << 25), (200, 1000)])
def test_archives_round_trip(spark, tmp_path, file_bytes, shard_bytes):
    pages = spark.createDataFrame([(*p, 1, "d") for p in page_rows()], "page_id long, url string, html string, shard int, digest string")
    listed = web_archive.write_archive(pages, str(tmp_path / "a"), file_bytes=file_bytes, shard_bytes=shard_bytes)
    got = web_archive.read_archive(spark, str(tmp_path / "a")).collect()
    expected = []
    for page, _, html in page_rows():
        data = (html or "").encode()
        first = 3 if page in (9, 4) else None
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first, None if first else data))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == sorted(((*e[:5], e[5] and bytearray(e[5]) if e[5] else e[5] if e[5] is None else bytearray()) for e in expected), key=repr)
    again = web_archive.write_archive(pages.repartition(5), str(tmp_path / "b"), file_bytes=file_bytes, shard_bytes=shard_bytes)
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, again.collect()))
    assert (listed.count() > 3) == (file_bytes == 200)
    assert not [f.name for f in (tmp_path / "a").iterdir() if f.is_file() and not f.name.endswith((".gz", ".crc"))]


def test_archives_of_nothing_and_damaged_ones(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.write_archive(none, str(tmp_path / "none")).count() == 0
    assert web_archive.read_archive(spark, str(tmp_path / "none")).count() == 0
    block = b"HTTP/1.1 200 OK\r\n\r\nchanged"
    headers = {"warc-type": "response", "warc-record-id": "<urn:page:1>", "warc-target-uri": "u", "warc-payload-digest": "sha256:00"}
    with pytest.raises(ValueError, match="page 1 does not match"):
        web_archive.parse_page(headers, block, True)


def test_phrase_hashes_are_sent_short(spark):
    texts = spark.createDataFrame([("en", " ".join(f"word{i}" for i in range(300)))], "lang string, text string")
    counted = collocations.count_keys(texts, np.zeros(collocations.PLACES // 8, np.uint8), 1).toPandas()
    assert len(counted) == 300 and 0 <= counted["key"].min() and counted["key"].max() < 1 << collocations.COUNTED_BITS
    marks = collocations.add_marks(np.zeros(collocations.PLACES // 8, np.uint8), spark.createDataFrame(counted[["key"]]))
    assert collocations.marked(marks, counted["key"].to_numpy().view(np.uint64) | np.uint64(5 << collocations.COUNTED_BITS)).all()


def test_phrases_are_counted_in_small_batches(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    count = collocations.phrase_counts

    def watched(docs, *args):
        def seen(batches):
            for batch in batches:
                sizes.add(batch.nbytes > 2 * collocations.RUN_BYTES)
                yield batch

        return count(docs.select("text", "lang").mapInArrow(seen, "text string, lang string"), *args)

    monkeypatch.setattr(collocations, "phrase_counts", watched)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    # 12 MB of text in one partition.
    docs = spark.range(600, numPartitions=1).selectExpr("repeat('new york ', 2300) as text", "'en' as lang")
    assert [r.a for r in collocations.collocations(docs, longest=2).orderBy("phrase").collect()] == [600 * 2300, 600 * 2299]
    assert sizes.value == 0 and spark.conf.get(key) == before
