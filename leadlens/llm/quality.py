"""Text quality scores from a sparse ensemble of rules over text statistics.

Small random-forest trees are grown on labelled texts. Each path from a root to a node is a
rule: a conjunction of thresholds on statistics. A logistic regression with an L1 penalty
gives most rules weight zero; the rest compile to plain column expressions, so scoring needs
no model object on the executors.

The statistics come from one pass over each whole text.

Odd input: null and empty texts have statistics of zero and get a score like any other. Rows
with a null label are not learned from; with fewer than two label values every score is the
mean label, or 0.5 without any labels. Extra columns pass through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "n_bytes", "n_words", "word_bytes", "longest_word", "distinct_words", "top_word", "repeats", "letters",
    "capitals", "digits", "blanks", "lines", "stops", "symbols", "top_symbol", "beyond_ascii",
)


def _classes() -> np.ndarray:
    """Byte classes as rows of a 0/1 matrix over the 256 byte values."""
    letters = [*range(65, 91), *range(97, 123), *range(128, 256)]
    groups = [letters, range(65, 91), range(48, 58), [9, 10, 11, 12, 13, 32], [10], [44, 46]]
    known = set(letters) | set(range(48, 58)) | {9, 10, 11, 12, 13, 32, 44, 46}
    groups += [sorted(set(range(256)) - known), range(128, 256)]
    table = np.zeros((len(groups), 256))
    for row, group in zip(table, groups, strict=True):
        row[list(group)] = 1
    return table


def _describe(text: bytes | None, classes: np.ndarray) -> list[float]:
    if not text:
        return [0.0] * len(STATISTICS)
    n, words = len(text), text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, capitals, digits, blanks, lines, stops, symbols, beyond = classes @ counts / n
    seen: dict[bytes, int] = {}
    repeats, last = 0, None
    for word in words:
        seen[word] = seen.get(word, 0) + 1
        repeats += word == last
        last = word
    w = max(1, len(words))
    longest = max(map(len, words), default=0)
    top_symbol = (classes[6] * counts).max() / n
    return [
        n, len(words), (1 - blanks) * n / w, longest, len(seen) / w, max(seen.values(), default=0) / w, repeats / w,
        letters, capitals, digits, blanks, lines, stops, symbols, top_symbol, beyond,
    ]


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of whole texts; shares are per byte or per word."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classes = _classes()
        for texts in batches:
            yield pd.DataFrame([_describe(t, classes) for t in texts], columns=list(STATISTICS), dtype="float64")

    return describe(text.cast("binary"))


@dataclass(frozen=True)
class Rule:
    """Holds where every ``(statistic, is_above, threshold)`` does."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [(F.col(s) > t) if above else (F.col(s) <= t) for s, above, t in self.tests])


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(tree: str) -> list[Rule]:
    """Every path of a tree, given as the indented text that Spark prints for it."""
    rules, path = [], []
    for line in tree.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[3])], found[4] == ">", float(found[5])))]
            rules.append(Rule(tuple(sorted(p[1] for p in path))))
    return rules


def fit_rules(labelled: DataFrame, label: str = "quality", trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from all rows of ``labelled``, which has the statistics and a 0/1 ``label``."""
    known = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    rate, least, most = known.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if least == most:
        rate = min(max(0.5 if rate is None else rate, 1e-6), 1 - 1e-6)
        return RuleEnsemble(math.log(rate / (1 - rate)), {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known).select("label", "features", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, subsamplingRate=0.7).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)}, key=lambda r: r.tests)
    names = [f"rule_{i}" for i in range(len(rules))]
    held = known.select("label", *(r.column().cast("double").alias(n) for r, n in zip(rules, names, strict=True)))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(rows)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)
