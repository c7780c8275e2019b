"""Turns a table of raw documents into the tokens of a training mix, stage by stage.

Every stage reads what the one before it kept, as Parquet in the shared folder, so a run survives
lost executors and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import byte_pairs, mixing, near_duplicates, quality, repeated_lines
from tabforge.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are likelier good than not, by what ``labels`` teaches."""
    weights = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = quality.quality_score(weights, F.col("text"), F.col("source"), F.col("lang"))
    return docs.where(score >= 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that earlier ones have; those with nothing else to say go."""
    left = repeated_lines.without_repeated_lines(docs).where(
        "removed_words = 0 OR row.text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select("row.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, and one row of each id.

    Rows without an id stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    return (kept.join(again, "doc_id", "left_anti")
            .unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    mix = mixing.mixed(docs, weights=[3, 1, 2], total_share=1.5, most_copies=2)
    return mix.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text of the mix, with digests that show that they decode to it."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return byte_pairs.token_digests(docs, byte_pairs.read_ranks(spark, path))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("byte-pair tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
