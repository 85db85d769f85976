"""Filter texts by a learned list of readable rules.

Two fixed limits come first: texts of few words and texts that mostly repeat themselves
fail.  The others are judged by a decision list.  Each of its rules joins a few conditions
such as "more than 12 % capitals and at most 40 words" and rejects the texts that meet
them; a text that no rule rejects stays.

The rules are found one after another from labelled texts (sequential covering, after
Cohen, Fast Effective Rule Induction).  Two thirds of the texts grow a rule: it gains the
condition that singles out poor texts best, until no good text meets it.  The last third
prunes it: conditions that don't hold up there are cut from its end.  The texts that a
rule rejects are set aside and the next rule is sought, until one would reject too many
good texts.  All of this is columns and aggregates of small, bounded tables.

Null texts count as empty; empty and blank texts fail.  Without labels of both kinds there
are no rules, and only the fixed limits apply.  Repeated rows are judged alike, extra
columns ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITESPACE, WORD, let, read, stage, text_or_empty
from reelhouse.llm.text_quality import training_texts

FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
WINDOW = 5  # words
LIMITS = 40  # limits tried for each statistic and label
LEAST_PRECISION = 0.9  # share of poor texts among those that a rule rejects

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(text: Column, window: int = WINDOW) -> Column:
    """The number of words that lie in runs of ``window`` words found more than once in ``text``."""
    runs = F.regexp_extract_all(F.regexp_replace(text, WHITESPACE, " "),
                                F.lit(rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{window - 1}}}))"), F.lit(1))

    def covered(places: Column) -> Column:
        """Words in runs that start at ``places``, which are sorted."""
        return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda done, at: F.struct(
            (done["words"] + at + window - F.greatest(at, done["end"])).alias("words"), (at + window).alias("end")))["words"]

    def found_again(ordered: Column) -> Column:
        same = lambda run, other: F.coalesce(run["run"] == F.get(ordered, other)["run"], F.lit(False))
        return F.filter(ordered, lambda run, k: same(run, k - 1) | same(run, k + 1))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            covered(F.sort_array(F.transform(let(ordered, found_again), lambda run: run["at"]))))

    return let(runs, count)


def counts(text: Column) -> dict[str, Column]:
    """:data:`COUNTS` of a text: words, their characters, symbols, lines that repeat an earlier
    one, and :func:`repeated_words`."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return {name: value.cast("long") for name, value in zip(COUNTS, [
        F.regexp_count(text, F.lit(WORD)),
        F.length(F.regexp_replace(text, WHITESPACE, "")),
        F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        repeated_words(text)])}


def described(texts: DataFrame) -> DataFrame:
    """``texts`` with :data:`COUNTS` and the further characters that :func:`statistics` need, without ``text``."""
    text = F.col("text")
    letters = lambda others: F.length(F.regexp_replace(text, others, ""))
    return texts.select("*", *[value.alias(name) for name, value in counts(text).items()],
                        letters(r"\P{Lu}+").alias("n_capitals"), letters(r"[^0-9]+").alias("n_digits"),
                        letters(r"[^!?]+").alias("n_exclamations"),
                        F.size(F.array_distinct(F.split(text, WHITESPACE))).alias("n_distinct")).drop("text")


def statistics() -> dict[str, Column]:
    """What rules look at, from the columns of :func:`described`."""
    of_words, of_chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "characters_per_word": F.col("word_chars") / of_words,
        "symbols": F.col("n_symbols") / of_chars,
        "capitals": F.col("n_capitals") / of_chars,
        "digits": F.col("n_digits") / of_chars,
        "exclamations": F.col("n_exclamations") / of_chars,
        "distinct_words": F.col("n_distinct") / of_words,
        "repeated_words": F.col("n_repeat_words") / of_words,
        "repeated_lines": F.col("n_dup_lines") / of_words,
    }


def fails_limits() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


Condition = tuple[str, bool, float]  # statistic, whether above, limit


@dataclass
class DecisionList:
    """Rules in the order in which they are tried; each rejects the texts that meet all its conditions."""

    rules: list[list[Condition]] = field(default_factory=list)

    def rejecting_rule(self, statistic=F.col) -> Column:
        """The number of the first rule that rejects a text, from 1, or null."""
        tried = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            tried = F.when(_meets(rule, statistic), number).otherwise(tried)
        return tried

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}"
                                                     for name, above, limit in rule) for rule in self.rules)


def _meets(rule: list[Condition], statistic=F.col) -> Column:
    return reduce(Column.__and__, [statistic(name) > limit if above else statistic(name) <= limit
                                   for name, above, limit in rule], F.lit(True))


def learn(labelled: DataFrame, least_precision: float = LEAST_PRECISION) -> DecisionList:
    """Rules for the texts of label 0 from ``labelled``: statistics, ``label`` and ``prunes``, a third of the rows."""
    names = [c for c in labelled.columns if c not in ("label", "prunes")]
    shares = F.array(*[F.lit((n + 0.5) / LIMITS) for n in range(LIMITS)])
    seen = {name: set() for name in names}
    for row in labelled.groupBy("label").agg(*[F.percentile_approx(n, shares, F.lit(1000)).alias(n) for n in names]).collect():
        for name in names:
            seen[name] |= set(row[name])
    # Halfway between neighbouring values, so that a rule leaves room on both sides.
    limits = {name: [(a + b) / 2 for a, b in pairwise(sorted(values))] for name, values in seen.items()}
    left, found = labelled, DecisionList()
    poor = lambda rows: F.count(F.when(rows & (F.col("label") == 0), 1))
    good = lambda rows: F.count(F.when(rows & (F.col("label") == 1), 1))
    while True:
        rule = _grow(left.filter(~F.col("prunes")), names, limits)
        if not rule:
            return found
        starts = range(1, len(rule) + 1)
        tested = left.agg(*[count(_meets(rule[:n]) & F.col("prunes")) for n in starts for count in (poor, good)]).first()
        hits = [(tested[2 * n - 2], tested[2 * n - 1], n) for n in starts]
        p, n, length = max(hits, key=lambda hit: ((hit[0] - hit[1]) / max(1, hit[0] + hit[1]), hit[0], -hit[2]))
        if not p or p < least_precision * (p + n):
            return found
        found.rules.append(rule[:length])
        left = left.filter(~_meets(rule[:length]))


def _grow(rows: DataFrame, names: list[str], limits: dict[str, list[float]]) -> list[Condition]:
    """The conditions that single out rows of label 0, most telling first."""
    def cell(name: str) -> Column:
        """How many of a statistic's limits lie below its value."""
        tried = F.array(*[F.lit(limit) for limit in limits[name]]).cast("array<double>")
        return F.struct(F.lit(name).alias("name"), F.size(F.filter(tried, lambda limit: limit < F.col(name))).alias("below"))

    cells_of = [cell(name) for name in names]
    rule: list[Condition] = []
    while True:
        cells = (rows.filter(_meets(rule)).select("label", F.explode(F.array(*cells_of)).alias("at"))
                 .groupBy("at.name", "at.below").pivot("label", [0, 1]).count().na.fill(0).collect())
        of = {name: [[0, 0] for _ in range(len(limits[name]) + 1)] for name in names}
        for name, place, n_poor, n_good in cells:
            of[name][place] = [n_poor, n_good]
        all_poor, all_good = (sum(cell[label] for cell in of[names[0]]) for label in (0, 1))
        if not all_poor or not all_good:
            return rule if all_poor else []
        best = (1e-9, None)
        for name in names:
            for k, limit in enumerate(limits[name]):
                under = [sum(cell[label] for cell in of[name][:k + 1]) for label in (0, 1)]
                for above, p, n in ((False, *under), (True, all_poor - under[0], all_good - under[1])):
                    gain = p * (math.log2(p / (p + n)) - math.log2(all_poor / (all_poor + all_good))) if p else 0
                    if gain > best[0] + 1e-9:
                        best = (gain, (name, above, limit))
        if best[1] is None:
            return rule
        rule.append(best[1])


def learn_from_documents(docs: DataFrame, labels: DataFrame) -> DecisionList:
    """Rules from a bounded number of labelled documents that pass the fixed limits."""
    texts = (training_texts(docs, labels, "quality")
             .select("text", F.col("label").cast("int").alias("label"), (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("prunes")))
    # Stored before the filter, which Spark would otherwise apply to all texts ahead of the join with the labels.
    rows = stage(described(texts), "rule-training").filter(~fails_limits())
    return learn(rows.select("label", "prunes", *[c.alias(n) for n, c in statistics().items()]))


def judge_texts(docs: DataFrame, rules: DecisionList, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, :data:`COUNTS`, ``base_failed``, ``kept``, and the number of the
    ``rule`` that rejects the text."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    judged = described(texts).select("id", *COUNTS, fails_limits().alias("base_failed"), *[
        c.alias(f"share_{n}") for n, c in statistics().items()])
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), rules.rejecting_rule(lambda n: F.col(f"share_{n}"))))
    return judged.select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def rules_on_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the fixed limits and the learned rules say about every document."""
    docs = read(spark, folder, "documents")
    return judge_texts(docs, learn_from_documents(docs, read(spark, folder, "labels")))
