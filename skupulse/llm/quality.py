"""A quality classifier made of sparse rules.

Shallow trees, grown on statistics of labelled texts, propose rules: every
path from a root to a node is a conjunction of comparisons. A logistic
regression with a lasso penalty keeps the few rules that matter. They
compile into one column expression, so a corpus is scored in a plain scan.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.llm.tables import documents, stored

TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO = 12, 3, 0.003
THRESHOLD = 0.3

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all are defined for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    return {
        "length": length,
        "letters": left(r"[^\p{L}]+"),
        "capitals": left(r"[^\p{Lu}]+"),
        "digits": left(r"[^0-9]+"),
        "symbols": left(r"[\p{L}0-9\s.,]+"),
        "words": F.size(F.split(text, " ")),
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))),
        "lines": F.size(F.split(text, "\n")),
        "distinct_lines": F.size(F.array_distinct(F.split(text, "\n"))),
    }


SHARES = {
    "letter_share": ("letters", "length"), "capital_share": ("capitals", "letters"),
    "digit_share": ("digits", "length"), "symbol_share": ("symbols", "length"),
    "word_length": ("length", "words"), "distinct_word_share": ("distinct_words", "words"),
    "distinct_line_share": ("distinct_lines", "lines"), "line_length": ("length", "lines"),
}
FEATURES = ["length", *SHARES]


def with_features(docs: DataFrame) -> DataFrame:
    """Adds one double column per feature."""
    counted = docs.select("*", F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()])
                          .alias("text_counts"))
    count = {name: F.col(f"text_counts.{name}").cast("double") for name in statistics(F.lit(""))}
    return counted.select(
        *docs.columns, F.log1p(count["length"]).alias("length"),
        *[(count[a] / F.greatest(count[b], F.lit(1.0))).alias(name) for name, (a, b) in SHARES.items()])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of comparisons, and an intercept."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality from the feature columns."""
        total = reduce(lambda a, b: a + b, [
            F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules],
            F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule])


def tree_paths(described: str) -> set[tuple[Condition, ...]]:
    """All paths from a root to a node, from the printed form of the trees."""
    found, path = set(), []
    for line in described.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [(depth, c) for depth, c in path if depth < len(m[1])]
            path.append((len(m[1]), (FEATURES[int(m[2])], m[3], float(m[4]))))
            found.add(tuple(sorted(c for _, c in path)))
    return found


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit on rows with the feature columns and ``quality`` (0 or 1).

    Without rows, or with one class only, the score is that class's share.
    """
    classes = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(classes) < 2:
        return RuleEnsemble([], {0: -10.0, 1: 10.0}.get(next(iter(classes), None), 0.0))
    forest = RandomForestClassifier(
        labelCol="quality", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=7,
        featureSubsetStrategy="0.5", subsamplingRate=0.7)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    rules = sorted(tree_paths(forest.fit(assembled).toDebugString))
    if not rules:
        share = classes[1] / (classes[0] + classes[1])
        return RuleEnsemble([], math.log(share / (1 - share)))
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = labelled.select("quality", *[
        holds(rule).cast("double").alias(name) for rule, name in zip(rules, names, strict=True)])
    fired = VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("quality", "features")
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=LASSO,
                               standardization=False, maxIter=60).fit(fired)
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleEnsemble(kept, float(lasso.intercept))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of their id."""
    usable = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
    return fit_rules(stored(with_features(chosen).drop("text"), "quality-features"))


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """row (the columns of each document) and score (0 to 1; higher: better).
    Null texts score as empty ones, and repeated rows score alike."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return with_features(rows).select("row", model.score().alias("score"))


def accepted(docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, all columns as they were."""
    scored = score_documents(docs, model).withColumn("task", F.spark_partition_id())
    # Naming the task keeps this filter above the statistics: pushed below
    # them, it would compute a text's statistics anew for every rule.
    return scored.where((F.col("score") >= threshold) & (F.col("task") >= 0)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score; held_out marks those whose
    labels the classifier has never seen."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
