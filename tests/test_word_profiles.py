"""Words after 'not', and how much of the texts a vocabulary covers, on hand-made reviews."""

from sentiment_engine.operators import profiles


def test_words_after_not_are_counted_apart(spark):
    reviews = [(1, ["good", "not", "good", "not", "good"]), (0, ["not", "good"]), (1, ["good"]), (0, ["not"]), (1, []), (0, ["not", "not"])]
    table = spark.createDataFrame(reviews, "label int, words array<string>")
    found = {r["word"]: tuple(r)[1:] for r in profiles.negated_word_sentiment(table).collect()}
    assert found == {"good": (2, 0.5, 2, 1.0), "not": (1, 0.0, 4, 0.25)}
    # A word that only ever follows 'not' has no share of plain uses.
    only = profiles.negated_word_sentiment(spark.createDataFrame([(1, ["not", "bad"])], table.schema)).collect()
    assert [tuple(r) for r in only] == [("bad", 1, 1.0, 0, None)]


def test_vocabulary_coverage_counts_every_word(spark):
    texts = spark.createDataFrame([("2024-01", ["a", "b", "a", "x"]), ("2024-01", []), ("2024-02", []), ("2024-03", ["x"])], "month string, words array<string>")
    vocabulary = spark.createDataFrame([("a", 2), ("b", 3)], "word string, token_id int")
    found = {tuple(r) for r in profiles.vocabulary_coverage(texts, vocabulary).collect()}
    assert found == {("2024-01", 2, 4, 3, 0.75), ("2024-02", 1, 0, 0, None), ("2024-03", 1, 1, 0, 0.0)}
