"""Personal data in text: exact patterns, and boosted trees over looser candidates.

Four kinds have exact patterns with checks (e-mail and IP addresses, payment
cards, phone numbers); their matches always count. Other spellings, such as
phone numbers without a country code or spelled-out e-mail addresses, are
proposed by deliberately loose patterns and judged by gradient-boosted trees
over format and context features. The trees are fitted on generated examples
and become one SQL expression, so scoring runs inside Spark's JVM and needs
no shuffle.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiment_engine.llm.native import SPANS, let, match_spans

# A match may start at a run's first character or where the last match ended,
# which gives the leftmost matches without rescanning long runs.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of the hint has no match of the pattern.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

# Loose patterns. They overlap each other and the exact kinds on purpose.
CANDIDATES = {
    "email": r"(?i)(?<![\w.])[a-z0-9._%+-]{2,40}\s?(?:\(at\)|\[at\]|\{at\}| at )\s?[a-z0-9-]{2,40}\s?(?:\(dot\)|\[dot\]|\{dot\}| dot )\s?[a-z]{2,12}(?!\w)",
    "phone": r"(?<![\w.+,-])\(?[0-9]{2,5}\)?[ ./-][0-9]{2,4}(?:[ ./-][0-9]{2,5}){1,3}(?![\w,-]|\.[0-9])",
    "identity": r"(?<![\w.-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![\w-]|\.[0-9])",
    "account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
}
CANDIDATE_HINT = r"(?i)(?:at[\])}]?\s?[a-z0-9-]{2,40}\s?[\[({ ]dot)|[0-9]{2}\)?[ ./-][0-9]{2}|[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"
REACH = 40  # characters of context on the left

CLUES = {
    "call": r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp|telefon|t[ée]l[ée]phone|tel[ée]fono)\b",
    "write": r"(?i)\b(?:mail|e-mail|email|contact|write|reach|kontakt|correo)\b",
    "identity": r"(?i)\b(?:ssn|social security|national id|passport|born|identity)\b",
    "bank": r"(?i)\b(?:iban|account|bank|konto|compte|cuenta|transfer)\b",
    "thing": r"(?i)\b(?:order|invoice|version|page|isbn|part|serial|ref|item|no|nr|article|score|section|model|ratio|range)\b",
    "money": r"[$€£%]\s*$",
}
TEMPLATE_ROWS = 4000  # generated training examples
TREES, DEPTH = 10, 3
PRECISION = 0.99  # share of true examples above a kind's threshold

# Examples: kind, words before, format, whether it is personal. # is a random digit, @ a capital letter.
TEMPLATES = [
    ("phone", "call me on my mobile", "### ### ####", 1), ("phone", "phone:", "(###) ###-####", 1),
    ("phone", "tel.", "0## #### ####", 1), ("phone", "telefon", "0### / ## ## ##", 1), ("phone", "fax", "##-##-##-##-##", 1),
    ("phone", "order no", "### ### ####", 0), ("phone", "the score was", "##-##-##", 0), ("phone", "on", "20##-##-##", 0),
    ("phone", "range", "###-###-###", 0), ("phone", "part", "####-####-####", 0), ("phone", "thing of the", "### ### ###", 0),
    ("phone", "on", "##/##/####", 0), ("phone", "section", "##.##.##", 0), ("phone", "in the", "## ## ## ##", 0),
    ("identity", "ssn", "###-##-####", 1), ("identity", "social security number", "### ## ####", 1),
    ("identity", "part", "###-##-####", 0), ("identity", "with the", "### ## ####", 0), ("identity", "serial", "###-##-####", 0),
    ("account", "iban", "@@## #### #### #### ####", 1), ("account", "bank account", "@@####################", 1),
    ("account", "serial", "@@## @### #### ####", 0), ("account", "model", "@@##@@@@####@@@@", 0), ("account", "of the", "@@## #### @@@@ ####", 0),
    ("email", "contact", "anna.m at mail dot com", 1), ("email", "write to", "info(at)shop(dot)org", 1),
    ("email", "mail:", "k.lee [at] host [dot] net", 1), ("email", "e-mail", "jo## at site dot example", 1),
    ("email", "we met", "again at noon dot dot", 0), ("email", "look", "closely at the dot there", 0),
    ("email", "page", "aimed at one dot only", 0), ("email", "arrive", "early at every dot on", 0),
]


def checked(kind: str, value: Column) -> Column:
    """Whether a match of an exact pattern passes its kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        def luhn(number: Column) -> Column:
            size = F.length(number)
            def worth(i: Column) -> Column:
                digit = F.substring(number, size - i, F.lit(1)).cast("int")
                return F.when(i % 2 == 0, digit).otherwise(F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2))
            return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0
        return let(digits, lambda number: F.when(F.length(number).between(16, 19), luhn(number)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def exact_spans(text: Column, kind: str) -> Column:
    found = F.filter(match_spans(text, F.lit(EXACT[kind])), lambda span: checked(kind, span["value"]))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))


def features(kind: Column, value: Column, before: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    def amount(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")).cast("double")
    return [amount("[^0-9]"), amount("[^A-Za-z]"), amount("[^-./ ]"), amount(r"[^()\[\]{}]"), F.length(value).cast("double"),
            value.rlike(r"^\(?0").cast("double"), value.rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:$|[^0-9])").cast("double"),
            *[(kind == name).cast("double") for name in CANDIDATES], *[before.rlike(clue).cast("double") for clue in CLUES.values()]]


def candidates(text: Column) -> Column:
    """Spans of all loose patterns, each with its kind and features."""
    def of(kind: str) -> Column:
        return F.transform(match_spans(text, F.lit(CANDIDATES[kind])), lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.array(*features(F.lit(kind), span["value"], F.substring(
                text, F.greatest(span["start"] - REACH, F.lit(0)) + 1, F.least(span["start"], F.lit(REACH))))).alias("features")))
    return F.concat(*[of(kind) for kind in CANDIDATES])


def read_tree(lines: list[str], at: int, tree: dict[str, list[float]]) -> None:
    """Store one tree, as Spark ML prints it, as a full binary tree: the children of node i are 2i + 1 and 2i + 2.

    A leaf above the lowest level passes its value to both of its children.
    """
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        below = [at]
        while below:
            node = below.pop()
            tree["value"][node] = float(line.split(":")[1])
            below += [child for child in (2 * node + 1, 2 * node + 2) if child < len(tree["value"])]
        return
    number, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    tree["feature"][at], tree["limit"][at] = int(number), float(limit)
    read_tree(lines, 2 * at + 1, tree)
    lines.pop(0)  # the matching Else
    read_tree(lines, 2 * at + 2, tree)


class CandidateJudge:
    """Boosted trees over candidates, with one calibrated threshold for each kind."""

    def __init__(self, spark: SparkSession):
        digit = lambda c, n: F.aggregate(F.split(c, ""), F.lit(""), lambda done, ch: F.concat(done, F.when(
            ch == "#", (F.abs(F.xxhash64(F.length(done), n)) % 10).cast("string")).when(
            ch == "@", F.char(F.abs(F.xxhash64(F.length(done), n)) % 26 + 65)).otherwise(ch)))
        kinds = F.from_json(F.lit(json.dumps([dict(zip(("kind", "before", "shape", "label"), t, strict=True)) for t in TEMPLATES])),
                            "array<struct<kind:string,before:string,shape:string,label:double>>")
        rows = (spark.range(0, TEMPLATE_ROWS, 1, 2).withColumn("t", kinds[(F.col("id") % len(TEMPLATES)).cast("int")])
                .select("id", "t.kind", "t.label", F.concat("t.before", F.lit(" ")).alias("before"), digit(F.col("t.shape"), F.col("id")).alias("value"))
                .select("id", "kind", "label", F.array(*features(F.col("kind"), F.col("value"), F.col("before"))).alias("f")))
        rows = rows.withColumn("features", array_to_vector("f")).cache()
        held_out = F.floor(F.col("id") / len(TEMPLATES)) % 4 == 0
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, maxBins=16).fit(rows.filter(~held_out))
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            size = 2 ** (DEPTH + 1) - 1
            self.trees.append({"weight": weight, "feature": [0] * size, "limit": [0.0] * size, "value": [0.0] * size})
            read_tree(tree.toDebugString.splitlines()[1:], 0, self.trees[-1])
        # The threshold leaves at most a share of 1 - PRECISION of the impersonal examples above it, and never falls below 0.5.
        found = (rows.filter(held_out & (F.col("label") == 0)).groupBy("kind")
                 .agg(F.percentile(self.score(F.col("f")), PRECISION).alias("limit")).collect())
        rows.unpersist()
        self.limits = {r["kind"]: max(0.5, r["limit"] + 1e-6) for r in found}

    def score(self, features_: Column) -> Column:
        step = lambda tree: lambda at, _: 2 * at + F.when(F.get(features_, F.get(tree["feature"], at)) <= F.get(tree["limit"], at), 1).otherwise(2)
        leaf = lambda tree: F.get(tree["value"], F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.lit(0), step(tree)))
        trees = F.from_json(F.lit(json.dumps(self.trees)), "array<struct<weight:double,feature:array<int>,limit:array<double>,value:array<double>>>")
        return 1 / (1 + F.exp(F.aggregate(trees, F.lit(0.0), lambda sum_, tree: sum_ + tree["weight"] * leaf(tree)) * -2))

    def accepts(self, candidate: Column) -> Column:
        limit = reduce(lambda rest, kind: F.when(candidate["kind"] == kind, self.limits[kind]).otherwise(rest), self.limits, F.lit(1.0))
        return self.score(candidate["features"]) >= limit


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text, one row per input row.

    Returns ``doc_id``, ``base`` and ``spans``: arrays of kind, start and end
    in code points, ends exclusive. ``base`` holds the exact kinds in the order
    of ``EXACT``, then by start; ``spans`` adds accepted candidates that touch
    none of them, each kind again in order. Of overlapping accepted
    candidates the first kind's stays. Needs ``doc_id`` and ``text``; a null
    or empty text has no spans.
    """
    judge = CandidateJudge(docs.sparkSession)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = lambda kind: F.transform(exact_spans(F.col("text"), kind), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = rows.select(
        "doc_id", "text", F.concat(*[named(kind) for kind in EXACT]).alias("base"),
        F.when(F.col("text").rlike(CANDIDATE_HINT), F.filter(candidates(F.col("text")), judge.accepts)).alias("more"))
    touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    plain = F.transform(F.coalesce("more", F.array().cast(rows.schema["more"].dataType)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    added = let(F.filter(plain, lambda s: ~F.exists("base", lambda b: touches(s, b))), lambda new: F.aggregate(
        new, none, lambda kept, s: F.when(F.exists(kept, lambda k: touches(s, k)), kept).otherwise(F.array_append(kept, s))))
    order = [*EXACT, *[k for k in CANDIDATES if k not in EXACT]]
    rows = rows.select("doc_id", "base", added.alias("added"))
    of_kind = lambda kind: F.array_sort(F.filter(F.concat("base", "added"), lambda s: s["kind"] == kind))
    every = F.when(F.size("added") == 0, F.col("base")).otherwise(F.concat(*[of_kind(kind) for kind in order]))
    return rows.select("doc_id", "base", every.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, in order of start, replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.when(
        s["start"] < acc["at"], acc).otherwise(F.struct(s["end"].alias("at"), F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"))))
    return let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.char_length(text))))
