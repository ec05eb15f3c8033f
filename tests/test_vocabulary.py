"""Word counts, the vocabulary's tie-break, and id sequences."""

from sentiment_engine.operators import lines as ln
from sentiment_engine.operators import vocabulary as vc


def lines_df(spark):
    # Cleaned lines made up for the test.
    rows = [(1, "slow lamp fine"), (2, "fine lamp fine"), (3, "cord slow plug cord fine"), (4, ""), (5, None)]
    return ln.with_line_words(spark.createDataFrame(rows, "line_no long, text string"))


def test_word_counts(spark):
    counts = {r["word"]: tuple(r[1:]) for r in vc.line_word_counts(lines_df(spark)).collect()}
    assert counts["fine"] == (4, 3, 1, 2)
    assert counts["cord"] == (2, 1, 3, 0)
    assert counts["plug"] == (1, 1, 3, 2)


def test_word_counts_place_extreme_line_numbers_without_sorting(spark):
    # Lines made up for the test; their numbers reach both ends of the type.
    rows = [(2**63 - 1, "far near far"), (-(2**63), "low near"), (-1, "minus far"), (0, "zero far")]
    counts = vc.line_word_counts(ln.with_line_words(spark.createDataFrame(rows, "line_no long, text string")))
    found = {r["word"]: (r["first_line_no"], r["first_position"]) for r in counts.collect()}
    assert found == {"far": (-1, 1), "near": (-(2**63), 1), "low": (-(2**63), 0), "minus": (-1, 0), "zero": (0, 0)}
    assert "SortAggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_and_sequences(spark):
    words = lines_df(spark)
    vocab = vc.fit_vocabulary(vc.line_word_counts(words), max_words=5)
    assert {r["word"]: r["token_id"] for r in vocab.collect()} == {"fine": 2, "slow": 3, "lamp": 4}
    encoded = dict(words.select("line_no", vc.id_sequence("words", vc.vocabulary_rows(vocab), 4)).collect())
    assert encoded[1] == [0, 3, 4, 2]
    assert encoded[2] == [0, 2, 4, 2]
    assert encoded[3] == [3, 1, 1, 2]
    assert encoded[4] == [0, 0, 0, 0]
    assert encoded[5] is None
