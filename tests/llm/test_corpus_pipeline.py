"""The whole pipeline over a small folder with odd rows. Added texts are made up."""

from __future__ import annotations

import os

import corpus_pipeline
from tabforge.session import run_folder


def test_pipeline_takes_odd_rows(spark, small_dir):
    folder = run_folder(spark, "pipeline-test")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (900_001, "", "en", None, 0), (900_002, None, None, "web", None)],
                                docs.schema)
    docs.union(odd).union(docs.limit(20)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    taken = [r.doc_id for r in rows]
    assert len(set(taken)) > 50 and max(taken.count(i) for i in set(taken)) <= 2
    assert all(r.n_tokens > 0 for r in rows)
