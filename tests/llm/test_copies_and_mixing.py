"""Exact copies, similar texts, mixing, sharding and secrets on small tables made up for these tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dabba.llm import exact_copies, jobs, mixing, near_copies, secret_owners, shard_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, mixed string, _id long, row long"


def documents(spark, texts, sources=("a",)):
    """Rows with odd extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, sources[k % len(sources)], None, "x", "y", 1, 2) for k, (i, t) in enumerate(texts)], SCHEMA)


def test_exact_copies(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (None, "a b"), (7, None), (6, ""), (8, "c"), (8, "c")]
    got = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact_copies.copy_groups(documents(spark, texts)).collect())
    assert got == sorted([
        ("5", 3, 3, False), ("3", 3, 3, True), ("None", 3, 3, False), ("4", 4, 1, True),
        ("7", 6, 2, False), ("6", 6, 2, True), ("8", 8, 2, False), ("8", 8, 2, True),
    ])
    left = exact_copies.drop_copies(documents(spark, texts))
    assert left.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 6, 8]
    assert exact_copies.copy_groups(documents(spark, [])).count() == 0
    assert exact_copies.drop_copies(documents(spark, [])).count() == 0


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    home = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
            old, new = max(home[a], home[b]), min(home[a], home[b])
            home = {i: new if h == old else h for i, h in home.items()}
    return sorted((i, len(s), home[i]) for i, s in sets.items())


def near_texts():
    """Chains of edited texts, a large family, short and empty texts."""
    base = [f"w{k}" for k in range(200)]
    family = []
    for k in range(40):
        words = list(base)
        for edit in range(k % 5):
            words[(37 * k + 61 * edit) % 200] = f"edit{k}-{edit}"
        family.append(" ".join(words))
    chain = [" ".join(f"c{j}" for j in range(k * 4, k * 4 + 120)) for k in range(8)]
    common = [f"the same line in all of these texts {k} {k * 7}" for k in range(20)]
    return list(enumerate([*family, *chain, *common, "One two", "one TWO", "", None, "x", "long " * 30_000]))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_texts_match_brute_force(spark, size, percent):
    texts = near_texts()
    joined = near_copies.near_copies(documents(spark, texts), size, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in joined.collect()) == brute_components(texts, size, percent)


def test_every_frequent_shingle_is_told_from_rare_ones(spark):
    common = [" ".join(f"common{k}-{j}" for j in range(2000)) for k in range(3)]
    texts = [(i, f"{common[i % 3]} " + " ".join(f"own{i}-{j}" for j in range(50))) for i in range(36)]
    rows = documents(spark, texts).select(F.struct("doc_id").alias("row"), "text")
    order = near_copies.Prefixes(*near_copies.frequent_shingles(rows, 3, 6), 6, 90).tabulate()
    hasher = near_copies.WordHasher()
    frequent, rare = ([s for b in rows_of.to_batches() for _, s in near_copies.texts_as_sets(b, hasher, 3)] for rows_of in (
        pa.table({"text": common}), pa.table({"text": [text.split("own", 1)[1] for _, text in texts]})))
    assert all((order.level(s) > 0).all() for s in frequent)
    assert sum(int((order.level(s) > 0).sum()) for s in rare) <= 5


def test_texts_of_shared_paragraphs_do_not_form_families(spark):
    draw = random.Random(4)
    paragraphs = [" ".join(f"w{draw.randrange(5000)}" for _ in range(25)) for _ in range(80)]
    texts = [" ".join(draw.sample(paragraphs, 12)) for _ in range(400)]
    texts += [f"{text} {k} more words" for k, text in enumerate(texts[:40])]
    rows = documents(spark, list(enumerate(texts)))
    prefixes = near_copies.Prefixes(*near_copies.frequent_shingles(rows, 3, 6), 6, 90)
    found = near_copies.candidates(rows, prefixes, 3, 4).collect()
    assert not any(r.family for r in found)
    assert 40 <= len(found) < 80
    joined = near_copies.near_copies(rows, 3, 90)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in joined.collect()) == brute_components(list(enumerate(texts)), 3, 90)


def test_near_copies_leave_one_of_each_group(spark):
    texts = near_texts()
    left = near_copies.drop_near_copies(documents(spark, [*texts, (None, "no id here")]))
    expected = {home for _, _, home in brute_components(texts, 5, 80)}
    assert {r.doc_id for r in left.collect()} == expected | {None}
    assert near_copies.drop_near_copies(documents(spark, [])).count() == 0


def test_mixture_stays_within_one_block(spark):
    weights = {"a": 5, "b": 3, "c": 1}
    order = mixing.one_period({**weights, "other": 1})
    for slot in range(1, len(order) + 1):
        count = Counter(order[:slot])
        assert all(abs(count[s] - slot * w / 10) < 1 for s, w in weights.items())
    docs = documents(spark, [(k, "t") for k in range(900)], ["a", "b", "a", "c", None])
    mixed = mixing.mix(docs, weights, block_rows=10)
    rows = mixed.select("doc_id", "source", "mixed.*").collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    blocks = {(r.slot, r.lane, r.block, r.phase, r.release, r.deadline) for r in rows}
    assert sorted(b[0] for b in blocks) == list(range(len(blocks)))
    assert all(release <= slot < deadline for slot, _, _, _, release, deadline in blocks)
    first = [lane for slot, lane, _, phase, _, _ in sorted(blocks) if phase == 0]
    assert all(abs(first[:n].count("a") - n / 2) < 1 for n in range(1, len(first)))
    assert mixing.in_mixed_order(docs, weights).columns == docs.columns
    assert mixing.mix(documents(spark, []), weights).count() == 0


def test_encoded_corpus_keeps_its_mixture(spark, tmp_path):
    docs = documents(spark, [(k, f"text {k}") for k in range(2048)], ["src0"] * 5 + ["src1"] * 3)
    corpus_pipeline.mixed(spark, docs, "").repartition(7).write.parquet(str(tmp_path / "mixed"))
    corpus_pipeline.encoded(spark, spark.read.parquet(str(tmp_path / "mixed")), "").write.parquet(str(tmp_path / "encoded"))
    rows = spark.read.parquet(str(tmp_path / "encoded")).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in rows) == list(range(2048))
    assert all(r.decoded == f"text {r.doc_id}" for r in rows)
    for n in range(64, 2049, 64):
        assert abs(sum(r.doc_id % 8 < 5 for r in rows[:n]) - n * 5 / 8) < 64


def test_shards_follow_the_id_alone(spark):
    tree = shard_tree.even_tree(16)
    docs = documents(spark, [*((k, "é" * (k % 3)) for k in range(4000)), (None, None), (None, "x"), (1, "y")])
    rows = shard_tree.place(docs, tree, shard_tree.with_new_region(tree, "new", 16)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert 150 < sum(r.grown_shard == 16 for r in rows) < 330
    for shard, n in Counter(r.shard for r in rows).items():
        assert 180 < n < 330
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {r.size for r in rows if r.doc_id == 2} == {5}
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert shard_tree.place(documents(spark, []), tree, tree).count() == 0


def test_secrets_and_their_owners(spark):
    # All credentials here are made up for this test.
    shared, own = "password = 'examplepassword1'", 'é API_KEY: "q8Zt53LmPx0aVb"'
    texts = [(k, shared) for k in range(4)] + [(4, own), (5, "token: short = AAAAAAAAAAAAAAAA AKIA" + "B" * 14), (6, "0123456789abcdef" * 2), (7, None)]
    docs = documents(spark, texts, ["a", "b", "c", "d"])
    got = {r.doc_id: r for r in secret_owners.secret_report(secret_owners.scan(docs)).collect()}
    assert got[0].spans == "assign:0:28" and (got[0].n_live, got[0].n_examples) == (0, 1)
    assert got[4].spans == "assign:2:26" and (got[4].n_live, got[4].n_examples) == (1, 0)
    assert got[5].spans == "access:32:50" and got[6].spans == "hex:0:32" and got[7].spans == ""
    assert len(got) == 8
    assert secret_owners.scan(documents(spark, [])).count() == 0


def test_secrets_are_counted_by_kind(spark):
    # All credentials here are made up for this test.
    word, key, digits = "token=examplevalue1", "AKIA" + "B" * 14, "0123456789abcdef"
    texts = [(0, digits), (1, f"{key} {key}"), (2, f"{digits} {word} {key} {word} {digits} {word}"), (3, None)]
    rows = secret_owners.secret_report(secret_owners.scan(documents(spark, texts))).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in rows} == {0: (0, 0, 1), 1: (0, 2, 0), 2: (3, 1, 2), 3: (0, 0, 0)}
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in rows)


def test_jobs_read_whole_tables(spark, odd):
    n = jobs.read(spark, odd, "documents").count()
    assert jobs.exact_copy_groups(spark, odd).count() == n
    assert jobs.mixture_schedule(spark, odd).count() == n
    assert jobs.shard_placement(spark, odd).where(F.col("slot").isNull()).count() == 0
