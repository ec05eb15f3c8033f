"""Cleaning, tokenizing, stop words, hashing and IDF on hand-built reviews."""

import math
from sentiment_engine.functions.text import clean_text, normalised_text, split_words, tokenize
from sentiment_engine.operators import reviews as rv

# Review texts and ratings made up for the test, including odd rows.
ROWS = [
    (1, "Not good!", 1.0),
    (2, "Don't buy - 2 broke.", 2.0),
    (3, "good good value", 3.0),
    (4, "Café well-made", 5.0),
    (5, " lead\ttab\nline  ", 4.0),
    (6, "12345", 2.9),
    (7, "!! ??", 5.0),
    (8, None, 4.0),
    (9, "no rating", None),
    (10, "bad rating", float("nan")),
]


def reviews_df(spark):
    return spark.createDataFrame(ROWS, "review_id long, text string, rating double")


def test_clean_and_split(spark):
    df = spark.createDataFrame([("Café well-made",), (" lead\ttab\nline  ",), ("",), ("  ",), (None,),
                                ("a b",), ("★★ 12",)], "t string")
    out = df.select(clean_text("t").alias("c")).select("c", tokenize("c").alias("tok"),
                                                       split_words("c").alias("w")).collect()
    assert out[0]["c"] == "caf wellmade"
    assert out[1]["tok"] == ["", "lead", "tab", "line"]
    assert out[2]["tok"] == [""] and out[2]["w"] == []
    assert out[3]["tok"] == [] and out[3]["w"] == []
    assert out[4]["c"] is None and out[4]["tok"] is None and out[4]["w"] is None
    assert out[5]["c"] == "ab"
    assert out[6]["c"] == " " and out[6]["w"] == []


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(r[1],) for r in ROWS], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert once.collect() == twice.collect()


def test_normalised_text(spark):
    df = spark.createDataFrame([("  Great,  LAMP!\n",)], "t string")
    assert df.select(normalised_text("t")).first()[0] == "great lamp"


def test_kept_rows_labels_and_reasons(spark):
    df = reviews_df(spark)
    kept = {r["review_id"]: r["label"] for r in rv.label_reviews(df).collect()}
    assert kept == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 0, 7: 1}
    reasons = {r["review_id"]: r["reason"] for r in rv.quarantined(df).collect()}
    assert reasons == {8: "text_null", 9: "rating_null", 10: "rating_nan"}
