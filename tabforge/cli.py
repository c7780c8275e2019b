"""Command-line run: score baseline and engineered features by k-fold cross-validation, then
write fold-averaged test predictions as ``ID,price``.

    python -m tabforge.cli --data-dir DIR --output predictions_csv_folder

The session comes from ``spark-submit`` (or a local one when run directly); checkpoints go to
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabforge.plans import ingest, modeling
from tabforge.sources.sinks import submission_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Cross-validate and predict listing prices.")
    parser.add_argument("--data-dir", required=True, help="folder holding the listing tables")
    parser.add_argument("--output", required=True, help="folder for the versions of the predictions CSV")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tabforge-train-and-predict").getOrCreate()
    ingest.load_listings(spark, args.data_dir)
    modeling.train_and_predict(spark, args.data_dir, args.output)
    for name, score in modeling.run_report(spark, args.data_dir).items():
        print(f"{name} features: mean CV RMSE {score:.4f}")
    print(f"predictions written to {submission_path(spark, args.output)}")


if __name__ == "__main__":
    main()
