"""Jobs over whole corpus tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import (byte_pairs, language_model, mixing, near_duplicates, nearest_vectors, quality,
                          repeated_lines, toxic_spans, vector_links, vector_search, web_archives)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document: their number, and digests of ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_pairs.read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    return byte_pairs.token_digests(_table(spark, data_dir, "documents"), ranks).drop("ids")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages of lines that an earlier document has."""
    kept = repeated_lines.without_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "row.text", "removed_words")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents")
    weights = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality.quality_score(
        weights, F.col("text"), F.col("source"), F.col("lang")).alias("score")
    ).withColumn("kept", F.col("score") >= 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the offending words of every document.

    A third of the documents, told by a checksum of the id, is held out: their labels are never
    learned from, so the scores of these rows measure the model.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = toxic_spans.fit_spans(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxic_spans.toxicity(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes that has 1.5 times the words of the corpus.

    Sources weigh 3, 1, 2 in turn and are taken twice at most.
    """
    mix = mixing.mixed(_table(spark, data_dir, "documents"), [3, 1, 2], 1.5, 2)
    return mix.select("row.doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner products for every 50th vector, in whole 256ths."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))
    ).alias("vector"))
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of links at a cosine of 0.95 or more, and its group of linked ones."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return vector_links.linked_vectors(vectors, 0.95)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors found with the highest inner products for every 20th vector."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from the archives that this job writes."""
    index = web_archives.write_archives(_table(spark, data_dir, "pages"))
    return web_archives.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words follow from the trigrams of the whole corpus."""
    return language_model.backoff_scores(_table(spark, data_dir, "documents"))
