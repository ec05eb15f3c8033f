"""Label parsing, vector text parsing and formatting, export-line validation."""

from pyspark.sql import functions as F

from sentiment_engine.functions.labels import binary_label, plain_number
from sentiment_engine.operators import lines as ln


def test_label_text(spark):
    cases = ["1", "1.0", " 1 ", "1e0", "0", "0.5", "label", None, "1d", "1f", "2", "-0", "1.00"]
    df = spark.createDataFrame([(c,) for c in cases], "label string")
    got = [r[0] for r in df.select(binary_label("label")).collect()]
    assert got == [1, 1, 1, 1, 0, None, None, None, None, None, None, 0, 1]
    assert df.filter(F.col("label") == "0.5").select(plain_number("label")).first()[0] == 0.5


def test_feature_line_rejects_cover_every_line(spark):
    # Export lines made up for the test, broken on purpose.
    rows = [(1, "features", "label"), (2, "(1000,[1],[1.0])", "1"), (3, "(1000,[1],[1.0])", None),
            (4, "(1000,[1],[1.0])", "0.5"), (5, None, "1"), (6, "junk", "0"), (7, "[0.1,0.2]", " 0 ")]
    df = spark.createDataFrame(rows, "line_no long, features string, label string")
    kept = {r["line_no"]: r["label"] for r in ln.clean_feature_lines(df).collect()}
    rejects = {r["line_no"]: r["reason"] for r in ln.feature_line_rejects(df).collect()}
    assert kept == {2: 1, 7: 0}
    assert rejects == {1: "header", 3: "label_null", 4: "label_invalid", 5: "features_null",
                       6: "features_invalid"}


def test_text_line_rejects_cover_every_line(spark):
    # Export lines made up for the test, broken on purpose.
    rows = [(1, "text", "label"), (2, "good lamp", "1.0"), (3, None, "1"), (4, "x", None), (5, "y", "abc"),
            (6, "", "0"), (7, "a\nb", "1.00"), (8, "z", "0.7")]
    df = spark.createDataFrame(rows, "line_no long, text string, label string")
    kept = {r["line_no"]: r["label"] for r in ln.clean_text_lines(df).collect()}
    rejects = {r["line_no"]: r["reason"] for r in ln.text_line_rejects(df).collect()}
    assert kept == {2: 1, 6: 0, 7: 1}
    assert rejects == {1: "header", 3: "text_null", 4: "label_null", 5: "label_invalid", 8: "label_invalid"}
