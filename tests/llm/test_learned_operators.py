from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import text_quality, toxicity
from tests.llm.inputs import documents, odd_documents


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = text_quality.quality_of_documents(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right, n = scored.join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count("*")).first()
    assert n > 50 and right >= 0.93


def test_rules_follow_the_printed_tree():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 1 <= 0.5)
   If (feature 0 <= 2.0)
    Predict: 0.0
   Else (feature 0 > 2.0)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 1.0
"""
    low = ("b", False, 0.5)
    assert text_quality.tree_rules(tree, ["a", "b"]) == [
        [low], [low, ("a", False, 2.0)], [low, ("a", True, 2.0)], [("b", True, 0.5)]]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1, 0), (2, 1, 0), (3, 1, 0)], 1.0)])
def test_quality_without_labels_of_both_kinds(spark, labels, score):
    docs = odd_documents(spark)
    model = text_quality.train_on_documents(docs, _labels(spark, labels))
    scores = [r.score for r in text_quality.score_quality(docs, model).collect()]
    assert len(scores) == 14 and scores == pytest.approx([score] * 14, abs=1e-3)
    kept = text_quality.good_documents(docs, _labels(spark, labels))
    assert kept.schema == docs.schema and kept.count() == 14


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up words stand for abuse; "glorpton" is a harmless place name.
    filler = ["green hills and slow rivers", "the market opens early", "glorpton has a fine harbour",
              "she wrote a long letter home", "glorpton lies by the sea"]
    texts = [f"{filler[i % 5]} {i}" + (" you glorpish glorp" if i % 4 == 0 else "") for i in range(400)]
    train = documents(spark, texts).select(toxicity.folded(F.col("text")).alias("text"),
                                           (F.col("doc_id") % 4 == 0).cast("double").alias("label"))
    lexicon = toxicity.learn(train)
    tests = ["you GL0RP", "glоrpish people", "glorpton harbour", "quiet evening", "", None]
    scores = [r.score for r in toxicity.score_toxicity(documents(spark, tests), lexicon)
              .orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False]
    assert toxicity.score_toxicity(odd_documents(spark), lexicon).count() == 14


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.toxicity_of_documents(spark, folder).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    ahead = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert len(toxic) > 50 and ahead / (len(toxic) * len(clean)) >= 0.95


def test_toxic_texts_are_counted_once_each(spark):
    texts = spark.createDataFrame([("aa aa aa", 1.0)] + [(f"aa b{n}", 1.0) for n in range(99)] + [("aa aa", 0.0)],
                                  "text string, label double")
    found = {r.term: tuple(r)[1:] for r in toxicity._rates(texts, F.split("text", " "), 2).collect()}
    assert found == {"aa": (100, 102, 2)}


def test_toxicity_without_labels(spark):
    lexicon = toxicity.learn(spark.createDataFrame([], "text string, label double"))
    scores = [r.score for r in toxicity.score_toxicity(odd_documents(spark), lexicon).collect()]
    assert scores == pytest.approx([0.0] * 14, abs=1e-3)
