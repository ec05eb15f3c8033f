"""Distributed sentiment analysis of product reviews on Apache Spark.

The package labels rated review text, cleans and tokenizes it, builds hashed
TF-IDF features and padded word-id sequences, samples, balances and splits
training sets repeatably, trains a feed-forward and a recurrent classifier by
model averaging over Spark partitions, evaluates logged predictions and scores
new text in batch or as a stream.
"""

__version__ = "0.1.0"
