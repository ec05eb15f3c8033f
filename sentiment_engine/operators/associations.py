"""Words and phrases that are typical of one group of reviews, by log-likelihood ratio."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, remove_stop_words, split_words


def strength(inside: Column, outside: Column, all_inside: Column, all_outside: Column) -> Column:
    """Log-likelihood ratio of having a phrase and being in a group (Dunning, 1993).

    ``inside`` and ``outside`` count the texts with the phrase in and out of
    the group, the other two all texts there. 0 means independent.
    """
    total, having = (all_inside + all_outside).cast("double"), inside + outside
    terms = []
    for seen, whole in ((inside, all_inside), (outside, all_outside)):
        for observed, row in ((seen, having), (whole - seen, total - having)):
            terms.append(F.when(observed == 0, 0.0).otherwise(observed * F.log(observed * total / (row * whole))))
    return 2 * reduce(Column.__add__, terms)


def neighbours(words: Column | str) -> Column:
    """Each pair of neighbouring words once, joined by a space."""
    words = F.col(words) if isinstance(words, str) else words
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.array_compact(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b))))


def typical_phrases(labelled_words: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` strongest two-word phrases of each label: ``label``, ``rank``, ``phrase``, counts and ``strength``.

    ``labelled_words`` has ``label`` (0 or 1) and ``words``, one row per review,
    which counts once per phrase. A phrase belongs to the label whose reviews
    have it in the greater share; with equal shares it is left out, and so is
    everything if only one label occurs. Each task passes on its own ``k`` best.
    """
    totals = dict(labelled_words.groupBy("label").count().collect())
    negative, positive = (F.lit(totals.get(label, 0)).cast("long") for label in (0, 1))
    count = lambda label: F.count_if(F.col("label") == label)
    counts = (labelled_words.select("label", F.explode(neighbours("words")).alias("phrase")).groupBy("phrase")
              .agg(count(0).alias("negative_reviews"), count(1).alias("positive_reviews")))
    exact = lambda c: c.cast("decimal(19,0)")  # products of counts may exceed a long
    down = exact(F.col("negative_reviews")) * exact(positive)
    up = exact(F.col("positive_reviews")) * exact(negative)
    best = Window.partitionBy("label").orderBy(F.desc("strength"), "phrase")
    return (counts.withColumn("label", F.when(up > down, 1).when(down > up, 0)).filter("label is not null")
            .filter(F.lit(len(totals) == 2))
            .withColumn("strength", strength(F.col("negative_reviews"), F.col("positive_reviews"), negative, positive))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("label", "rank", "phrase", "negative_reviews", "positive_reviews", "strength"))


def typical_words(texts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """The ``k`` words most typical of each ``group`` of ``texts``, with the group's number of ``reviews``.

    Only words that the group uses more than the others count. The groups must
    be few: their sizes travel with the plan.
    """
    sizes = {key: n for key, n in texts.groupBy(group).count().collect()}
    if not sizes:
        return texts.select(group, F.lit(0).cast("long").alias("reviews"), F.lit(0).alias("rank"), F.lit("").alias("word"), F.lit(0.0).alias("strength"))
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col(group)].cast("long")
    total = F.lit(sum(sizes.values())).cast("long")
    words = F.array_distinct(remove_stop_words(split_words(clean_text("text"))))
    counts = texts.select(group, F.explode(words).alias("word")).groupBy(group, "word").agg(F.count(F.lit(1)).alias("inside"))
    everywhere = counts.groupBy("word").agg(F.sum("inside").alias("having"))
    best = Window.partitionBy(group).orderBy(F.desc("strength"), "word")
    return (counts.join(everywhere, "word").withColumn("reviews", size)
            .filter(F.col("inside") / F.col("reviews") > F.col("having") / total)
            .withColumn("strength", strength(F.col("inside"), F.col("having") - F.col("inside"), F.col("reviews"), total - F.col("reviews")))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(group, "reviews", "rank", "word", "strength"))
