"""Text quality as a sparse ensemble of rules over simple text statistics.

Shallow trees of a random forest, trained on labelled documents, propose conjunctive rules such as
"many shouted words and few distinct ones". A lasso logistic regression keeps the few rules that
matter and weighs them. The result is compiled into one Spark column expression, so scoring is a plain
projection over the corpus. All labelled rows are used; training runs on Spark.

A null or empty text has all statistics at zero and is scored by the same rules.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefold.session import materialize

TREES = 20
DEPTH = 3
PENALTY = 0.0005
ACCEPT = 0.3


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def statistics(text: Column) -> Column:
    """A struct of text statistics, in shares of a text's words so that length matters little."""
    body = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        per_word = lambda pattern: F.regexp_count(body, F.lit(pattern)) / n
        return F.struct(
            F.size(words).cast("double").alias("words"), (F.length(body) / n).alias("word_chars"),
            per_word(r"\p{Lu}{2,}+").alias("shouted"), per_word(r"[#$%&*=~^_]{2,}+").alias("symbol_runs"),
            per_word(r"!{2,}+").alias("exclaimed"), per_word(r"[|]++").alias("separators"),
            per_word(r"[0-9]++").alias("numbers"), (F.size(F.array_distinct(words)) / n).alias("distinct_words"))

    return _with(F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""), measure)


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` hold: (statistic, whether above, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self, values: Column) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & (values[name] > limit if above else values[name] <= limit)
        return out.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    bias: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """The chance (0 to 1) that a text is of good quality, given its statistics."""
        total = sum((rule.column(values) * w for rule, w in self.weights.items()), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str, names: list[str]) -> list[Rule]:
    """Every path from the root of a printed tree, to inner nodes and leaves alike, as a rule."""
    rules, path = [], []
    for indent, feature, sign, limit in re.findall(r"(?m)^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree):
        path = [t for t in path if t[0] < len(indent)] + [(len(indent), (names[int(feature)], sign == ">", float(limit)))]
        tightest = {}  # of the tests on one statistic in one direction only the strictest counts
        for _, (name, above, bound) in path:
            tightest[name, above] = (max if above else min)(bound, tightest.get((name, above), bound))
        rules.append(Rule(tuple((*k, b) for k, b in sorted(tightest.items()))))
    return rules


def train(labelled: DataFrame, names: list[str]) -> RuleEnsemble:
    """Fit the ensemble to rows of statistics ``names`` and a 0/1 ``label``.

    With labels of one class only, or none, every text gets that class's smoothed share.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)), {})
    rows = labelled.select(F.col("label").cast("double"), *names)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7)
    trees = forest.fit(rows.withColumn("features", array_to_vector(F.array(*names)))).trees
    rules = list(dict.fromkeys(r for t in trees for r in tree_rules(t.toDebugString, names)))
    values = F.struct(*names)
    held = rows.withColumn("features", array_to_vector(F.array(*[r.column(values) for r in rules])))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _measured(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*"), "statistics")


def _train_on(measured: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Labels given more than once count as good only if they agree; null labels are left out."""
    known = (labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("label")))
    return train(measured.join(known, "doc_id"), measured.columns[1:])


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of ``docs`` (doc_id, text)."""
    measured = _measured(docs)
    ensemble = _train_on(measured, labels)
    chance = ensemble.score(F.struct(*measured.columns[1:]))
    return (measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), chance.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the ensemble accepts, with all their columns; texts are not shuffled."""
    ensemble = _train_on(_measured(docs), labels)
    return docs.filter(_with(statistics(docs["text"]), ensemble.score) >= ACCEPT)
