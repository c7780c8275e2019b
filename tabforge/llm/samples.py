"""Bounded samples of documents that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_share(key: Column, seed: int) -> Column:
    """A repeatable number from 0 to 1 for a key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` documents with their ``label`` of 0 or 1, drawn by a hash of the id.

    Missing labels and ids with contradicting ones are left out. All are taken if there are fewer.
    """
    clear = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
             .select("doc_id", "label"))
    share = min(1.0, most / max(1, clear.count()))
    drawn = clear.where(hashed_share(F.col("doc_id"), seed) < share)
    return docs.join(F.broadcast(drawn), "doc_id")


def unlabelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int = 8) -> DataFrame:
    """About ``most`` documents without a row in ``labels``, drawn by a hash of the id."""
    share = min(1.0, most / max(1, docs.count()))
    return docs.where(hashed_share(F.col("doc_id"), seed) < share).join(
        labels.where(hashed_share(F.col("doc_id"), seed) < share), "doc_id", "left_anti")
