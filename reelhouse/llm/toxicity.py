"""Score the toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits
written for letters become plain letters, everything else separates words.  The
lexicon holds beginnings of words, since abuse is inflected and compounded; it is
learned from labelled texts, where an entry weighs the logarithm of how much more
often toxic texts use it.  Longer words and two-word phrases that begin with an entry
but are no more common in toxic texts are its exceptions and cancel it.  One
Aho-Corasick automaton finds entries and exceptions in a single pass.  The weight a
text gathers and its density by length give the score.

Labels and texts only: ids, languages and sources play no part in a score.  Null and
empty texts score like texts without a hit.  Without labels of both kinds the lexicon
is empty and every score is the mean of the labels, or 0 if there are none.  Repeated
rows are learned from once and scored alike; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read, stage, text_or_empty
from reelhouse.llm.text_quality import held_out, training_texts

THRESHOLD = 0.5
MOST_LABELS = 8_000  # labelled texts the lexicon is learned from
SHORTEST, LONGEST = 3, 10  # letters of an entry
LEAST_TEXTS = 4  # toxic texts that must use an entry
LEAST_RATIO = 3.0  # how much more often they must use it
MOST_ENTRIES = 1000
MOST_CANDIDATES = 20_000  # strongest candidates looked at for the lexicon

#: Letters and signs that are written for others: Cyrillic and Greek look-alikes, digits, symbols.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s",
              "ј": "j", "ԁ": "d", "һ": "h", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
              "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
              "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}


def folded(text: Column) -> Column:
    """Words of plain letters, each after one space; repeated signs such as ``$$$`` are no letters."""
    plain = F.regexp_replace(F.lower(text), r"[@$]{2,}|[@$](?!\p{L})", " ")
    plain = F.translate(plain, "".join(LOOKALIKES), "".join(LOOKALIKES.values()))
    return F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{M}]+", " "))


@dataclass
class Lexicon:
    """Weights of entries, and of exceptions (negative), with the scale of the score."""

    weights: dict[str, float]
    scale: tuple[float, float, float]  # intercept, factor of the total, factor of the density

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found


def signals(automaton, text: str) -> tuple[float, float]:
    """The weight a folded text gathers, damped, and its density among the words."""
    total = sum(weight for _, weight in automaton.iter(text)) if len(automaton) else 0.0
    return math.log1p(max(total, 0.0)), max(total, 0.0) / math.sqrt(16 + text.count(" "))


def _rates(texts: DataFrame, terms: Column, least: int) -> DataFrame:
    """``term``, its uses in ``toxic`` and ``clean`` texts and how many toxic ``texts`` use it.

    Each text lists its terms once more without repeats; so one sum by term, begun before
    rows are exchanged, counts both.
    """
    def listed(each: Column, use: int) -> Column:
        return F.transform(each, lambda t: F.struct(t.alias("term"), F.lit(use).alias("use")))

    label = F.col("label").cast("long")
    return (texts.select(label.alias("label"), F.inline(F.concat(listed(terms, 1), listed(F.array_distinct(terms), 0))))
            .groupBy("term")
            .agg(F.sum(label * (1 - F.col("use"))).alias("texts"), F.sum(label * F.col("use")).alias("toxic"),
                 F.sum((1 - label) * F.col("use")).alias("clean"))
            .filter((F.col("texts") >= least) | (F.col("clean") >= least)))


def learn(texts: DataFrame) -> Lexicon:
    """A lexicon from ``texts``: folded ``text`` and ``label``, 0 or 1; a bounded number of rows."""
    texts = stage(texts.select("text", "label").distinct(), "toxicity-training")
    words = F.filter(F.split("text", " "), lambda w: F.length(w) >= SHORTEST)
    sums = dict((int(r[0]), (r[1], r[2])) for r in texts.groupBy("label").agg(
        F.count("*"), F.sum(F.size(words))).collect())
    n_texts = sum(n for n, _ in sums.values())
    if len(sums) < 2:
        share = sums.get(1, (0, 0))[0] / n_texts if n_texts else 0.0
        return Lexicon({}, (math.log((share + 1e-6) / (1 - share + 1e-6)), 0.0, 0.0))
    per_toxic = sums[0][1] / max(1, sums[1][1])  # words of clean texts for each word of toxic ones
    ratio = (F.col("toxic") + 0.0) * per_toxic / (F.col("clean") + 1.0)

    beginnings = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, F.lit(1), n))))
    strongest = (_rates(texts, beginnings, LEAST_TEXTS)
                 .filter((F.col("texts") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
                 .withColumn("strength", F.col("texts") * F.log(ratio))
                 .orderBy(F.desc("strength"), F.desc(F.length("term")), "term").limit(MOST_CANDIDATES)
                 .select("term", F.log(ratio).alias("weight")).collect())
    entries: dict[str, float] = {}
    parts: set[str] = set()  # all beginnings of the entries
    for term, weight in strongest:
        starts = {term[:n] for n in range(SHORTEST, len(term) + 1)}
        if term not in parts and starts.isdisjoint(entries) and len(entries) < MOST_ENTRIES:
            entries[term] = weight
            parts |= starts

    # Words and phrases that begin with an entry but are as common in clean texts.
    entry_of = F.array_max(F.filter(F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: F.substring("term", F.lit(1), n)),
        lambda start: start.isin(list(entries)))) if entries else F.lit(None)
    phrases = F.concat(words, F.filter(F.zip_with(
        words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)), lambda p: F.instr(p, " ") > 0))
    own = F.filter(phrases, lambda p: F.exists(F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: F.substring(p, F.lit(1), n)),
        lambda start: start.isin(list(entries)))) if entries else F.array().cast("array<string>")
    exceptions = (_rates(texts, own, LEAST_TEXTS).filter((F.col("clean") >= LEAST_TEXTS) & (ratio <= 1))
                  .withColumn("entry", entry_of).filter("term != entry")
                  .orderBy(F.desc("clean"), "term").limit(MOST_ENTRIES).select("term", "entry").collect())
    weights = {f" {term}": weight for term, weight in entries.items()}
    for term, entry in sorted(map(tuple, exceptions), key=lambda e: len(e[0])):
        if not any(f" {term} ".startswith(other) for other in weights if weights[other] < 0):
            weights[f" {term} "] = -entries[entry]
    return Lexicon(weights, _fit(texts, Lexicon(weights, (0.0, 0.0, 0.0))))


def _fit(texts: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two signals, by Newton's method."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [signals(automaton, text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["total", "density"]).assign(label=batch["label"].to_numpy())

    rows = texts.select("text", "label").mapInPandas(measure, "total double, density double, label double").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["total"], rows["density"]])
    y, w, ridge = rows["label"].to_numpy(), np.zeros(3), np.diag([1e-6, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ w)
    return tuple(map(float, w))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score``, from 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, (base, of_total, of_density) = lexicon.automaton(), lexicon.scale
        for texts in batches:
            found = np.array([signals(automaton, text) for text in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(base + found @ [of_total, of_density], -500, 500))))

    return docs.select(F.col(id_col), score(folded(text_or_empty(text_col))).alias("score"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and the decision it leads to."""
    docs = read(spark, folder, "documents")
    texts = training_texts(docs, read(spark, folder, "labels"), "toxic", MOST_LABELS)
    lexicon = learn(texts.select(folded(F.col("text")).alias("text"), "label"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
