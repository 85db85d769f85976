"""Score the quality of texts by a sparse ensemble of rules.

A text is described by a few statistics: how long its words are, how often words and
lines repeat, how much of it is capitals, digits and symbols.  Shallow trees grown on
labelled texts suggest rules, each the conditions on the way to one node.  A logistic
regression with an absolute-value penalty keeps the few rules that matter, and these
are compiled into one column expression, so scoring is a plain projection.

Labels and texts only: ids, languages and sources play no part in a score.  Null texts
count as empty and are scored like any text.  With labels of one kind only, or none,
every score is their mean, or one half.  Repeated rows are scored alike; extra columns
are kept by :func:`good_documents` and ignored elsewhere.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITESPACE, WORD, read, stage, text_or_empty

MOST_LABELS = 20_000  # labelled texts used for training
THRESHOLD = 0.3
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 7


def statistics(text: Column) -> dict[str, Column]:
    """The statistics of a text; shares are of its characters, words or lines."""
    n_chars = F.greatest(F.length(text), F.lit(1))
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / n_chars
    parts = lambda separator: F.split(text, separator, -1)
    distinct = lambda items: F.size(F.array_distinct(items)) / F.size(items)
    return {
        "log_length": F.log1p(F.length(text)),
        "characters_per_word": n_chars / (1 + F.regexp_count(text, F.lit(WORD))),
        "capitals": share(r"\P{Lu}+"),
        "digits": share(r"[^0-9]+"),
        "symbols": share(r"[^#$%&*|<>{}\[\]=_~^\\@+]+"),
        "exclamations": share(r"[^!?]+"),
        "distinct_words": distinct(parts(WHITESPACE)),
        "distinct_lines": distinct(parts("\n")),
    }


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a list of (statistic, whether above, limit)."""

    intercept: float
    rules: list[tuple[list[tuple[str, bool, float]], float]] = field(default_factory=list)

    def score(self, statistic=F.col) -> Column:
        """The chance of label 1; ``statistic`` gives the column of a statistic's name."""
        total = reduce(Column.__add__, [F.when(_holds(rule, statistic), weight).otherwise(0.0)
                                        for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: list[tuple[str, bool, float]], statistic=F.col) -> Column:
    return reduce(Column.__and__, [statistic(name) > limit if above else statistic(name) <= limit
                                   for name, above, limit in rule])


def tree_rules(description: str, names: list[str]) -> list[list[tuple[str, bool, float]]]:
    """The conditions that lead to each node of a tree, from Spark's printed form of it."""
    rules, path = [], []
    for line in description.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.append([condition for _, condition in path])
    return rules


def train(labelled: DataFrame, seed: int = SEED) -> RuleEnsemble:
    """Rules and weights from ``labelled``: the statistics and ``label``, 0 or 1."""
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    names = [c for c in labelled.columns if c != "label"]
    n, ones = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        share = (ones + 1e-6) / (n + 2e-6) if n else 0.5
        return RuleEnsemble(math.log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=3, seed=seed).fit(vectors)
    rules = {str(r): r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)}
    rules = list(rules.values())
    held = labelled.select("label", *[_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fit = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(
        VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held))
    return RuleEnsemble(float(fit.intercept), [(r, float(w)) for r, w in zip(rules, fit.coefficients.toArray())
                                               if abs(w) > 1e-6])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int = MOST_LABELS) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, none of them held out.

    With more labels than that, those with the smallest hashes of their ids are used.
    """
    chosen = (labels.filter(~held_out() & F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def train_on_documents(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    texts = training_texts(docs, labels, "quality")
    described = texts.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return train(stage(described, "quality-training").coalesce(4))  # few rows by now


def score_quality(docs: DataFrame, model: RuleEnsemble, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score``, from 0 to 1."""
    described = docs.select(F.col(id_col), text_or_empty(text_col).alias("text")).select(
        id_col, *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return described.select(id_col, model.score().alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, all columns as they were."""
    model = train_on_documents(docs, labels)
    # Bound to a variable of the predicate, the statistics are computed once for each text;
    # as columns they would be repeated for every rule when Spark moves the filter to the scan.
    described = F.array(F.struct(*[c.alias(n) for n, c in statistics(text_or_empty()).items()]))
    return docs.filter(F.exists(described, lambda text: model.score(lambda name: text[name]) >= threshold))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and the decision it leads to."""
    docs = read(spark, folder, "documents")
    model = train_on_documents(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
