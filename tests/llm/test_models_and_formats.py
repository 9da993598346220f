"""Encoding, chat text, vector search, toxicity and the language model on made-up rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from dabba.llm import chat_format, neural_lm, piece_encoding, toxicity, vector_search


def test_encoding_equals_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", None, " ", "a ", "  two  spaces\n\nand lines\t", "naïve 日本語 😀😀 ▁mark", "x" * 5000, "nul\0byte", "The cat sat. The cat sat!"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in piece_encoding.encode(docs, model).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected and row.decoded == (library.decode(expected) if expected else "")
    assert piece_encoding.encode(docs.limit(0), model).count() == 0


def test_chats_read_back_as_written(spark):
    # These turns are made up to look like control strings.
    tricky = r"</turn>\<turn assistant> <image 0> \\ ok"
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [
        (1, 1, "assistant", [part("text", tricky), part("image", ref="a.png", units=2), part("text", "end")]),
        (1, 0, "us<er", [part("text", tricky)]), (1, 2, None, None), (None, 0, "assistant", [part(None, "x")]),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    formatted = {r.conv_id: r for r in chat_format.format_chats(messages).collect()}
    assert chat_format.read_turns(formatted[1].formatted) == [("us<er", tricky), ("assistant", tricky + "end"), ("", "")]
    (span,) = formatted[1].loss
    assert chat_format.plain_text(formatted[1].formatted[span.start : span.end]) == tricky + "end"
    assert [(a.turn, a.kind, a.ref, a.tokens) for a in formatted[1].attachments] == [(1, "image", "a.png", 514)]
    assert chat_format.read_back(chat_format.format_chats(messages)).where("conv_id IS NULL").first().loss_chars == 1
    assert chat_format.format_chats(messages.limit(0)).count() == 0


def test_nearest_vectors_are_exact(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, v.tolist()) for k, v in enumerate(draw.normal(0, 0.3, (300, 8)).astype(np.float32))]
    vectors += [(k, vectors[0][1]) for k in range(300, 320)]
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [1.0, 2.0]), (404, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in vectors}
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0, k=5, block_rows=64, query_rows=4).collect()
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == [
            (k + 1, i, -s) for k, (s, i) in enumerate(best)
        ]
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Invented words stand for insults.
    draw = random.Random(5)
    words = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(900):
        text = draw.choices(words, k=30)
        if k % 4 == 0:
            text[draw.randrange(30)] = draw.choice(["grobbel", "snarfling", "snarfs"])
        rows.append((k, " ".join(text), int(k % 4 == 0), 9))
    table = spark.createDataFrame([*rows, (900, None, None, 9), (901, "", 0, 9)], "doc_id long, text string, toxic int, toxicity int")
    labels = table.select("doc_id", "toxic").where("doc_id % 3 <> 0")
    index = toxicity.fit(table, labels)
    scores = {r.doc_id: r.toxicity.score for r in toxicity.score(table, index, ["doc_id"]).collect()}
    assert all((scores[k] >= 0.5) == bool(toxic) for k, _, toxic, _ in rows if k % 3 == 0)
    assert scores[900] == scores[901] < 0.5 and len(scores) == 902
    left = toxicity.drop_toxic(table, labels)
    assert left.columns == table.columns and left.count() == 902 - 225
    assert toxicity.drop_toxic(table.limit(0), labels.limit(0)).count() == 0


def test_toxicity_in_a_rare_language(spark):
    # Invented words stand for three languages and their insults.
    draw = random.Random(6)
    insults = {"north": "grobbel", "south": "snarfling", "isle": "quizzock"}
    rows = []
    for k in range(3000):
        lang = "isle" if k % 160 < 4 else "north" if k % 3 else "south"
        text = [f"{lang}{draw.randrange(200)}" for _ in range(20)]
        if toxic := k % 4 == 0:
            text[draw.randrange(20)] = insults[lang]
        rows.append((k, " ".join(text), lang, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held_out = F.col("doc_id") % 7 < 3
    index = toxicity.fit(table, table.where(~held_out).select("doc_id", "toxic"))
    scored = toxicity.score(table.where(held_out), index, ["lang", "toxic"]).collect()
    for lang in insults:
        found = [r.toxicity.score >= 0.5 for r in scored if r.lang == lang and r.toxic]
        assert len(found) > 4 and all(found), lang
    assert not any(r.toxicity.score >= 0.5 for r in scored if not r.toxic)


def test_language_model(spark):
    draw = random.Random(7)
    follow = {"red": "apple", "blue": "sky", "green": "grass"}
    texts = [" ".join(w for c in draw.choices(list(follow), k=40) for w in (c, follow[c])) + f" rare{k}" for k in range(300)]
    table = spark.createDataFrame([*enumerate(texts), (300, None), (301, "Red never")], "doc_id long, text string")
    got = {r.doc_id: r for r in neural_lm.score(table, F.col("doc_id") % 7 != 2).collect()}
    count = Counter(w for k, t in enumerate([*texts, "", "red never"]) if k % 7 != 2 for w in [*t.split(), None])
    total = sum(count.values())
    for k, text in enumerate([*texts, "", "red never"]):
        words = [*text.split(), None]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
    held_out = [k for k in range(300) if k % 7 == 2]
    assert sum(got[k].score for k in held_out) > 0.8 * sum(got[k].base_score for k in held_out)
    assert neural_lm.score(table.limit(0), F.lit(True)).count() == 0


def test_model_probabilities_add_up_to_one():
    uses = np.array([40, 9, *range(900, 0, -10)])
    model = neural_lm.LogBilinear(uses)
    trainer, draw = neural_lm.Trainer(model), np.random.default_rng(4)
    for _ in range(20):
        trainer.step(*draw.integers(0, len(uses), (3, 500)))
    entries = np.arange(len(uses))
    for before, last in ((3, 5), (0, 1), (91, 0)):
        chances = np.exp(model.log_chance(np.full(len(uses), before), np.full(len(uses), last), entries))
        assert math.isclose(chances.sum(), 1, rel_tol=1e-4)


def test_classes_cover_all_entries():
    for uses in ([5], [5, 1], [0, 3, 1000, 900, 2, 2, 2, 1], [0, *range(5000, 0, -1)]):
        starts = neural_lm.class_starts(np.array(uses))
        assert starts[0] == 0 and starts[1] == 1 and starts[-1] == len(uses) and (np.diff(starts) > 0).all()
