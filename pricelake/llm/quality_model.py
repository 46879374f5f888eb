"""A quality classifier made of rules that people can read.

Shallow decision trees find which conditions on text statistics tell good
documents from bad. Every path of a tree becomes a rule, a conjunction of
conditions. A logistic regression with an L1 penalty weighs the rules and drops
most. What is left is compiled to one Spark column, so scoring needs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import WORD, map_texts

STATISTICS = ["words", "word_length", "distinct_words", "symbols", "capitals", "digits", "stops", "exclamations",
              "bars", "words_per_line", "short_words", "repeated_lines"]


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text: counts, means and shares; all 0 without words."""
    text = text or ""
    words = WORD.findall(text)
    if not words:
        return (0.0,) * len(STATISTICS)
    n, lines = len(words), [line for line in text.split("\n") if line]
    letters = sum(map(len, words))
    return (float(n), letters / n, len(set(words)) / n, sum(map(text.count, "#*$%&<>{}[]\\~^")) / n,
            sum(map(str.isupper, words)) / n, sum(map(text.count, "0123456789")) / letters, text.count(".") / n,
            text.count("!") / n, text.count("|") / n, n / len(lines), sum(len(w) < 4 for w in words) / n,
            1 - len(set(lines)) / len(lines))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``STATISTICS`` of each whole ``text`` in place of the text."""
    return map_texts(docs, "text", lambda: statistics, ", ".join(f"{s} double" for s in STATISTICS))


def tree_paths(description: str) -> list[str]:
    """The paths of the printed trees as SQL conditions, from one condition down to whole paths."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"{STATISTICS[int(found[3])]} {found[4]} {found[5]}D")]
            rules[" AND ".join(c for _, c in path)] = None
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a document's score is the logistic function of the sum of those that hold."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The score as a column over the ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, label: str = "quality", trees: int = 12, depth: int = 3, penalty: float = 0.002,
        seed: int = 7) -> RuleEnsemble:
    """Learn rules from the ``STATISTICS`` of labelled documents (``label`` 0 or 1; other rows are left out).

    Without rows of both labels nothing can be learnt: the score is then the
    share of label 1, or 0.5 without any row.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(*STATISTICS, F.col(label).cast("double").alias("label")).cache()
    try:
        n, good = rows.agg(F.count("*"), F.sum("label")).first()
        if not n or good in (0, n):
            return RuleEnsemble(0.0 if not n else 30.0 if good else -30.0, {})
        vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
        rules = tree_paths(forest.fit(vectors).toDebugString)
        held = rows.select("label", *[F.expr(rule).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)])
        vectors = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
        lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(vectors)
        weights = {rule: w for rule, w in zip(rules, lasso.coefficients.toArray().tolist(), strict=True) if w}
        return RuleEnsemble(lasso.intercept, weights)
    finally:
        rows.unpersist()
