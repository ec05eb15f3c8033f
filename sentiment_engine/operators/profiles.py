"""Aggregate profiles of the review table.

One product holds about a tenth of all reviews and one category about 40%,
so every grouping here relies on map-side partial aggregation: a hot key
reaches its reducer as one partial row per map task, never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.hashing import DEFAULT_BUCKETS, with_word_bucket


def sentiment_by_product(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("label").cast("long").alias("positive"),
                 F.avg("rating").alias("mean_rating"))
            .withColumn("positive_share", F.col("positive") / F.col("reviews"))
            .select("product_id", "reviews", "positive", "positive_share", "mean_rating"))


def sentiment_by_category_month(labelled: DataFrame) -> DataFrame:
    category = F.lower(F.trim(F.col("category")))
    month = utc_month("created_at")
    return (labelled.groupBy(category.alias("category"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("label").cast("long").alias("positive"))
            .withColumn("positive_share", F.col("positive") / F.col("reviews")))


def top_terms_by_class(labelled_tokens: DataFrame, k: int = 20,
                       tokens_col: str = "filtered") -> DataFrame:
    """The k most frequent non-empty tokens per label, ties by word (byte order).

    One explode emits every token with weight (1, 0) and every distinct token
    of a row with weight (0, 1), so a single grouping by (label, word), which
    combines map-side, yields both occurrences and rows containing the word.
    The top-k window then runs over at most one row per distinct word.
    """
    tokens = F.col(tokens_col)
    entries = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(tokens),
                    lambda t: F.struct(t.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("r"))))
    exploded = (labelled_tokens.select("label", F.inline(entries))
                .filter(F.col("word") != ""))
    per_word = exploded.groupBy("label", "word").agg(F.sum("o").alias("occurrences"),
                                                     F.sum("r").alias("rows"))
    w = Window.partitionBy("label").orderBy(F.desc("occurrences"), F.col("word").cast("binary"))
    ranked = per_word.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("label", F.col("rank").cast("int"), "word",
                         F.col("occurrences").cast("long"), F.col("rows").cast("long"))


def hash_bucket_load(tokens: DataFrame, tokens_col: str = "filtered",
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct words and occurrences per hash bucket, all buckets present.

    Words are counted first (map-side combined), then each distinct word is
    hashed once, so hashing cost follows the vocabulary, not the corpus.
    """
    words = (tokens.select(F.explode(F.col(tokens_col)).alias("word")).filter(F.col("word") != "")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    hashed = with_word_bucket(words, "word", "bucket", buckets)
    load = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("distinct_words"),
                                        F.sum("n").alias("occurrences"))
    all_buckets = tokens.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(load, "bucket", "left")
            .select("bucket", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences")))


def length_quantiles(lengths: DataFrame, length_col: str = "words",
                     quantiles=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000,
                     long_cut: int = 100) -> DataFrame:
    """Approximate length quantiles (exact maximum) and the exact share over a cut.

    ``percentile_approx`` keeps a bounded sketch per partition, merged once;
    its rank error is 1/accuracy of the row count.
    """
    approx = [q for q in quantiles if q < 1.0]
    stats = lengths.agg(
        F.percentile_approx(length_col, approx, accuracy).alias("qs"),
        F.max(length_col).alias("mx"),
        F.avg((F.col(length_col) > long_cut).cast("double")).alias("over"))
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("qs")[i].alias("words")) for i, q in enumerate(approx)]
    if 1.0 in quantiles:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("words")))
    return stats.select(F.inline(F.array(*pairs)), F.col("over").alias("over_100")) \
        .select("q", F.col("words").cast("long").alias("words"), "over_100")


def approx_distinct_words(words: DataFrame, words_col: str = "words", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words, and the exact row count.

    One pass: ``posexplode_outer`` gives every row exactly one entry at
    position 0 (or a null position for an empty array), which counts rows,
    while all words feed the sketch.
    """
    per_word = words.select(F.posexplode_outer(F.col(words_col)).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return per_word.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"),
                        F.count(F.when(first, 1)).alias("rows"))


def frequent_words(tokens: DataFrame, tokens_col: str = "filtered", support: float = 0.005,
                   error: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with their counts.

    Counts are exact (a map-side combined grouping), which satisfies any error
    bound; the total token count is a scalar subquery.
    """
    words = tokens.select(F.explode(F.col(tokens_col)).alias("word")).filter(F.col("word") != "")
    total = tokens.select(F.sum(F.size(F.filter(F.col(tokens_col), lambda t: t != "")))).scalar()
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_occurrences"))
    return (counted.filter(F.col("est_occurrences") >= F.lit(support) * total)
            .select("word", F.col("est_occurrences").cast("long")))


def duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Normalised texts shared by at least two distinct reviews.

    Distinct reviews and products per text are exact distinct counts; Spark
    plans them as a grouping by (text, value) followed by a map-side combined
    grouping by text, so a text copied into very many reviews is not gathered
    into one task.
    """
    from ..functions.text import normalised_text

    norm = (reviews.filter(F.col("text").isNotNull())
            .select(normalised_text("text").alias("text"), "review_id", "product_id", "created_at")
            .filter(F.col("text") != ""))
    return (norm.groupBy("text")
            .agg(F.count_distinct("review_id").alias("reviews"),
                 F.count_distinct("product_id").alias("products"),
                 F.min("created_at").alias("first_created_at"))
            .filter(F.col("reviews") >= 2))


def late_profile(reviews: DataFrame) -> DataFrame:
    """Arrival delay per month of writing, each (review_id, ingested_at) once."""
    distinct = reviews.select("review_id", "ingested_at", "created_at").dropDuplicates(["review_id", "ingested_at"])
    delay_s = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("created_at"))
    hours = delay_s / F.lit(3_600_000_000.0)
    return (distinct.withColumn("__h", hours)
            .groupBy(utc_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("__h") > 48).cast("long")).alias("late_2d"),
                 F.sum((F.col("__h") > 24 * 30).cast("long")).alias("late_30d"),
                 F.max("__h").alias("max_delay_hours")))


def negated_word_sentiment(labelled_words: DataFrame) -> DataFrame:
    """How often reviews are positive that use a word after 'not', and otherwise.

    ``labelled_words`` has ``label`` and ``words``, one row per review. A review
    counts once per word and kind of use; words never used after 'not' are left out.
    """
    words = F.col("words")
    # The list of words before is one longer, which adds a pair without a word.
    uses = F.array_distinct(F.zip_with(F.concat(F.array(F.lit("")), words), words, lambda before, word: F.struct(
        word.alias("word"), (before == "not").alias("negated"))))
    share = lambda kind: F.avg(F.when(kind, F.col("label")))
    negated = F.col("negated")
    return (labelled_words.select("label", F.inline(uses)).filter("word is not null").groupBy("word")
            .agg(F.count_if(negated).alias("negated_reviews"), share(negated).alias("negated_share"),
                 F.count_if(~negated).alias("plain_reviews"), share(~negated).alias("plain_share"))
            .filter("negated_reviews > 0"))


def vocabulary_coverage(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Share of words that a vocabulary knows, per ``month`` of ``texts`` (``month``, ``words``).

    ``vocabulary`` (``word``, ``token_id``) is bounded by its number of words and sent to all tasks.
    """
    words = texts.select("month", F.posexplode_outer("words").alias("position", "word"))
    return (words.join(F.broadcast(vocabulary.select("word", "token_id")), "word", "left").groupBy("month")
            .agg(F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("reviews"),
                 F.count("word").alias("words"), F.count("token_id").alias("known_words"))
            .withColumn("known_share", F.when(F.col("words") > 0, F.col("known_words") / F.col("words"))))
