"""A text-quality classifier made of readable rules.

Decision trees over text statistics propose rules: each path from a root is
a conjunction of comparisons. A logistic regression with an L1 penalty keeps the
few that matter and weighs them. The kept rules become one Spark column
expression, so that scoring is a plain projection.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from voltgrid.llm.common import stored
from voltgrid.session import ship_package

STATISTICS = ("words", "word_length", "upper", "digits", "marks", "signs", "foreign", "distinct_words", "top_word",
              "distinct_lines", "line_words")
# The classifier learns from at most this many labelled rows, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.001
REJECT_BELOW = 0.3

_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_MARKS = b".,;:'\"()?-"
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS)
_BEYOND_ASCII = bytes(range(128, 256))


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text: counts and shares of its bytes, words and lines; zeros if it has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    size, count, lines = len(data), len(words), data.split(b"\n")
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    frequency = Counter(words)
    return (float(count), size / count, share(_UPPER), share(_DIGITS), share(_MARKS), share(_SIGNS),
            share(_BEYOND_ASCII), len(frequency) / count, max(frequency.values()) / count, len(set(lines)) / len(lines),
            count / len(lines))


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def statistics_of(texts: pa.Array) -> pa.Array:
    columns = zip(*[text_statistics(text.as_py()) for text in texts])
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns] or [pa.array([], pa.float64())] * len(STATISTICS),
                                      names=list(STATISTICS))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, "<=" or ">", threshold) that must all hold."""

    intercept: float
    rules: tuple[tuple[frozenset[tuple[str, str, float]], float], ...] = ()

    def score(self, statistics: str) -> Column:
        """Probability of good quality from a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[tuple[str, str, float]], statistics: str) -> Column:
    condition = F.lit(True)
    for name, comparison, threshold in sorted(rule):
        value = F.col(statistics)[name]
        condition = condition & (value <= threshold if comparison == "<=" else value > threshold)
    return condition


def tree_rules(description: str) -> set[frozenset[tuple[str, str, float]]]:
    """Every path from a root, and every beginning of one, in the text form of a tree ensemble."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", description, re.M):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], comparison, float(threshold))))
        rules.add(frozenset(condition for _, condition in path))
    return rules


def fit_rules(examples: DataFrame) -> RuleModel:
    """Fits the ensemble to columns ``statistics`` and ``label`` (0 or 1).

    With a single class, or no rows, the score is the same for all: the share of
    good rows, counting one more of each class.
    """
    counts = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        good, bad = counts.get(1.0, 0) + 1, counts.get(0.0, 0) + 1
        return RuleModel(math.log(good / bad))
    vector = array_to_vector(F.array(*[F.col("statistics")[name] for name in STATISTICS]))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt").fit(
        examples.select("label", vector.alias("features")))
    rules = sorted(tree_rules(forest.toDebugString), key=lambda rule: sorted(rule))
    if not rules:
        return RuleModel(math.log(counts[1.0] / counts[0.0]))
    applied = array_to_vector(F.array(*[holds(rule, "statistics").cast("double") for rule in rules]))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=100).fit(
        examples.select("label", applied.alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients) if weight]
    return RuleModel(float(lasso.intercept), tuple(kept))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text, stored for learning and scoring."""
    ship_package(docs.sparkSession)
    return stored(docs.select(F.col("doc_id").cast("bigint"), statistics_of("text").alias("statistics")), "text-statistics")


def training_labels(labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``label`` to learn from: at most ``training_rows``, without held-out ids and null labels."""
    usable = (labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double").alias("label"))
              .where(~held_out() & F.col("label").isin(0.0, 1.0)))
    return stored(usable.orderBy(F.xxhash64("doc_id"), "label").limit(training_rows), "quality-labels")


def learn_quality(statistics: DataFrame, chosen: DataFrame) -> RuleModel:
    """Fits the classifier to the ``training_labels`` and the statistics of their documents."""
    # At most training_rows small rows: one partition spares a task per partition in every round of the fit.
    examples = statistics.join(chosen, "doc_id").select("statistics", "label").coalesce(1)
    return fit_rules(stored(examples, "quality-examples"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of good quality) and ``predicted``, a row per document.

    Null and empty texts are scored by their statistics, all zero. Null ids are
    scored but never learned from. Repeated rows each have a score. Other
    columns are ignored, and an empty table gives no rows.
    """
    statistics = measured(docs)
    model = learn_quality(statistics, training_labels(labels))
    return statistics.select("doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_BELOW).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    chosen = training_labels(labels)
    examples = docs.select(F.col("doc_id").cast("bigint"), "text").join(chosen, "doc_id", "left_semi")
    model = learn_quality(measured(examples), chosen)
    rows = docs.select(F.struct("*").alias("doc"), statistics_of("text").alias("statistics"))
    return rows.where(model.score("statistics") >= REJECT_BELOW).select("doc.*")
