"""Trains both sentiment classifiers from the folder that the preprocessing job wrote.

Usage::

    spark-submit --py-files sentiment_engine.zip sentiment_engine/apps/train.py --input PREPARED --output MODELS

``spark.checkpoint.dir`` must name a folder that all machines share.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from sentiment_engine.plans.model_jobs import train_from_exports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="output folder of the preprocessing job")
    parser.add_argument("--output", required=True, help="new folder for the two models and their reports")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("sentiment-training").getOrCreate()
    train_from_exports(spark, args.input, args.output).orderBy("model", "row").show()
    spark.stop()


if __name__ == "__main__":
    main()
