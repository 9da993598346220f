"""Turns raw documents into token ids for training, in five stages.

Toxic documents go first, then exact copies and all but one of each group of
near copies.  What is left is put in the order in which the sources reach their
target weights, and encoded.  The result names each document's slot and place in
that order, as a table read from several files has no order of its own.  Every
stage's result is written as Parquet and read again by the next, so a stopped
run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dabba.llm import exact_copies, jobs, mixing, near_copies, piece_encoding, toxicity
from dabba.sources.storage import output_root


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly clean."""
    return toxicity.drop_toxic(docs, jobs.read(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_copies.drop_near_copies(docs, size=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in the order of the mixture of sources."""
    return mixing.in_mixed_order(docs, jobs.MIXTURE)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; sorted by ``slot`` and ``place``, they follow the mixture."""
    placed = mixing.mix(docs, jobs.MIXTURE).select("doc_id", "text", "mixed.slot", "mixed.place")
    return piece_encoding.encode(placed, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=["slot", "place"])


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each run writes to a new folder."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = f"{output_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
