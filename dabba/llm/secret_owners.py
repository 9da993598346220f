"""Secrets in texts, judged by how many owners across the corpus share them.

Candidate strings come from three patterns.  Each distinct value is hashed,
and the repositories and owners that hold it are counted over the whole
corpus.  A value that many owners carry is a copied example from some manual;
one that a single owner holds looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint

#: kind -> (pattern, group holding the secret, least length of that group)
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: From this many distinct owners on, a value counts as a copied example.
EXAMPLE_OWNERS = 3


def _literal(pattern: str) -> Column:
    return F.lit(pattern)


def _found(text: Column, kind: str, number: int) -> Column:
    """Matches of one kind as structs; offsets count code points, the end is exclusive.

    Splitting at the pattern gives what lies between the matches, so the
    lengths of both lists, added up in turn, place every match.
    """
    pattern, group, least = PATTERNS[kind]
    whole = F.regexp_extract_all(text, _literal(pattern), F.lit(0))
    values = F.regexp_extract_all(text, _literal(pattern), F.lit(group)) if group else whole
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    lengths = F.transform(whole, F.char_length)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + pair["length"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(lengths)), lengths, lambda g, n: F.struct(g.alias("gap"), n.alias("length")))
    spans = F.aggregate(pairs, nothing, step)["spans"]
    found = F.zip_with(
        spans,
        values,
        lambda s, v: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"),
            F.sha2(v, 256).alias("value"), F.char_length(v).alias("length"),
        ),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,length:int>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["length"] >= least)).otherwise(none)


def find_secrets(docs: DataFrame, owner: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``owner`` and ``found``, its candidates by position."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(owner).alias("owner"), body.alias("body"))
    found = F.concat(*(_found(F.col("body"), kind, k) for k, kind in enumerate(PATTERNS)))
    return rows.select("doc_id", "owner", F.array_sort(found).alias("found"))


def value_owners(found: DataFrame) -> DataFrame:
    """``(value, repositories, owners)``: how many documents and owners hold each value."""
    held = found.select("doc_id", "owner", F.explode("found.value").alias("value"))
    by_owner = held.groupBy("value", "owner", "doc_id").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def scan(docs: DataFrame, owner: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its secrets and what their spread across owners says.

    ``spans`` is an array of ``(start, kind, end, value, owners, live)`` by
    position, ``value`` being the SHA-256 of the secret; ``live`` marks values
    of fewer than ``EXAMPLE_OWNERS`` owners.  Rows without a secret have an
    empty array; a null text is empty, a null owner counts as one owner.
    Repeated rows are reported separately.
    """
    rows = find_secrets(docs, owner, doc_id, text).withColumn("row", F.monotonically_increasing_id())
    rows = reliable_checkpoint(rows)
    hits = rows.where(F.size("found") > 0)
    each = hits.select("row", F.explode("found").alias("x")).select("row", "x.*")
    judged = each.join(value_owners(hits), "value").groupBy("row").agg(
        F.array_sort(
            F.collect_list(
                F.struct("start", "kind", "end", "value", "owners", "repositories", (F.col("owners") < EXAMPLE_OWNERS).alias("live"))
            )
        ).alias("spans")
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return rows.join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(spans: DataFrame) -> DataFrame:
    """Counts, digest and text of the spans of ``scan``, one row per document."""
    kinds = F.array(*map(F.lit, PATTERNS))
    written = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
    )

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    return spans.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)),
        F.sha2(written, 256).alias("base_sha256"),
        written.alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_examples"),
    )
