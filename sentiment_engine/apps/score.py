"""Scores a table of texts with both saved classifiers and flags the texts on which they disagree.

Usage::

    spark-submit --py-files sentiment_engine.zip sentiment_engine/apps/score.py --input REQUESTS \\
        --dense-model MODELS/tfidf_dense/model --sequence-model MODELS/sequence/model --output SCORED

The table has a unique ``request_id`` and ``text``. A missing model is an error.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from sentiment_engine.plans.model_jobs import compare_scores


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="Parquet table of texts")
    parser.add_argument("--dense-model", required=True)
    parser.add_argument("--sequence-model", required=True)
    parser.add_argument("--output", required=True, help="new folder for the scored table")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("sentiment-scoring").getOrCreate()
    scored = compare_scores(spark.read.parquet(args.input), args.dense_model, args.sequence_model, args.output)
    print("scored rows:", scored.count(), "disagreements:", scored.filter("disagree").count())
    spark.stop()


if __name__ == "__main__":
    main()
