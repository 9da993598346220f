"""Runnable jobs over a folder of corpus tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm import collocations, exact_copies, mixing, near_copies, neural_lm, piece_encoding, resampling, secret_owners, shard_tree, toxicity, vector_search, web_archive
from dabba.sources.storage import output_root
from dabba.sources.tables import table_path

#: Parts that each source gets of every stretch of the mixture; sources not named share one part.
MIXTURE = {"src0": 5, **{f"src{k}": 3 for k in range(1, 20)}}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_copies.copy_groups(read(spark, data_dir, "documents"))


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot when the sources are mixed by ``MIXTURE``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs, MIXTURE).select("doc_id", "source", "mixed.*")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen even shards by document id, and the placement with a seventeenth."""
    tree = shard_tree.even_tree(16)
    placed = shard_tree.place(read(spark, data_dir, "documents"), tree, shard_tree.with_new_region(tree, "region-new", 16))
    return placed.withColumn("law", F.lit("key"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_owners.secret_report(secret_owners.scan(read(spark, data_dir, "documents")))


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ``model`` defaults to a file in ``TOKENIZER_DIR``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encoding_digests(piece_encoding.encode(read(spark, data_dir, "documents"), model))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = toxicity.fold(F.col("doc_id"), 5) == 0
    index = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, index, ["doc_id"])
    value = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), value.alias("score"), (value >= 0.5).cast("int").alias("predicted"), "toxicity.evidence")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    scored = neural_lm.score(read(spark, data_dir, "documents"), toxicity.fold(F.col("doc_id"), 7) != 2)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by nine tenths."""
    return near_copies.near_copies(read(spark, data_dir, "documents"), size=3, percent=90)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn to look like the benchmark's texts."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a new archive of all pages says about each of them."""
    folder = f"{output_root(spark, 'archives')}/{uuid.uuid4().hex}"
    web_archive.write_archive(read(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder, payloads=False).drop("payload", "url")
