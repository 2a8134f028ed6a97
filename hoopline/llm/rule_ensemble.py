"""Quality classifier: a sparse ensemble of rules over text statistics.

Boosted trees are grown on a bounded sample of labelled documents. Every path from a root to a node is
a rule, a conjunction of bounds on statistics; a lasso logistic regression gives most rules no weight.
What remains is compiled into one Spark expression, so scoring runs inside the scan of the documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.staging import free_name, stored


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    n = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))
    return {
        "chars": F.length(text).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.when(F.length(text) > 0, F.size(F.array_distinct(words)) / F.size(words)).otherwise(0.0),
        "capitals": count(r"\p{Lu}") / n,
        "symbols": count(r"#$%&*|!<>{}=_~^\\@+") / n,
        "digits": count(r"0-9") / n,
        "stops": count(r".,;:?") / n,
        "lines": count(r"\n") / n,
    }


#: Names of the statistics, in the order of the trees' features.
FEATURES = ["chars", "word_length", "distinct_words", "capitals", "symbols", "digits", "stops", "lines"]
Condition = tuple[int, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; ``score`` is the chance of label 1."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, stats: Column) -> Column:
        """The model as an expression over a struct of ``statistics``."""
        total = reduce(add, [F.when(holds(rule, stats), weight).otherwise(0.0) for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    tests = [stats[FEATURES[f]] <= v if sign == "<=" else stats[FEATURES[f]] > v for f, sign, v in rule]
    return reduce(and_, tests)


def tree_rules(described: str) -> set[tuple[Condition, ...]]:
    """The path to every node below a root, from the text form of a tree ensemble."""
    rules, path = set(), []
    for line in described.splitlines():
        if "Tree" in line:
            path = []
        elif found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            path = [(depth, test) for depth, test in path if depth < len(found[1])]
            path.append((len(found[1]), (int(found[2]), found[3], float(found[4]))))
            rules.add(tuple(sorted({test for _, test in path})))
    return rules


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct of statistics. The generator keeps filters on scores from being moved
    beneath it, where the optimizer would compute every statistic once per use."""
    stats = F.struct(*[c.alias(k) for k, c in statistics(F.col("text")).items()])
    return docs.select("*", F.explode(F.array(stats)).alias(name))


def fit_rules(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 3, sparsity: float = 0.002) -> RuleModel:
    """Learn from rows of text and label (0 or 1), at most about ``sample_rows`` of them.

    Null labels are ignored and rows may repeat. Without rows of both labels the model gives every text
    the share of label 1, or 0.5 when there is none.
    """
    rows = labelled.where("label is not null")
    n = rows.count()
    if n > sample_rows:
        rows = rows.sample(sample_rows / n, seed=7)
    sample = with_statistics(rows.select("text", F.col("label").cast("double")), "stats").select("label", "stats.*")
    sample = stored(sample, "quality-sample")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleModel({None: 0.0, 0.0: -10.0, 1.0: 10.0}[share], ())
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted(tree_rules(boosted.toDebugString))
    held = sample.select("label", F.struct(*FEATURES).alias("stats"))
    marks = held.select("label", *[holds(r, F.col("stats")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    marks = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(marks)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=sparsity, standardization=False, maxIter=40).fit(marks.select("label", "features"))
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleModel(float(lasso.intercept), tuple(weights))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per document: doc_id and score, the chance that its text is good.

    Whole texts are read; null and empty ones are scored like any other. Repeated rows are scored
    alike, a null doc_id stays null, an empty table gives no rows, and other columns are ignored.
    """
    scored = with_statistics(docs.select("doc_id", "text"), "stats")
    return scored.select("doc_id", model.score(F.col("stats")).alias("score"))


def keep_good(docs: DataFrame, model: RuleModel, least: float = 0.5) -> DataFrame:
    """The documents scored ``least`` or more, with all their columns."""
    stats = free_name(docs, "stats")
    return with_statistics(docs, stats).where(model.score(F.col(stats)) >= least).select(*docs.columns)
