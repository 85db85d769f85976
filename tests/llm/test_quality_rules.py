from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import quality_rules
from tests.llm.inputs import ODD_TEXTS, documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def _texts():
    random = np.random.default_rng(2)
    letters = np.array(list("ab \n\t")), np.array(list("abc漢🙂 \n\r\x0b\x85 #&é$"))
    made = ["".join(random.choice(letters[i % 2], random.integers(1, 160))) for i in range(200)]
    return [*ODD_TEXTS, *made, "a b c d e\na  b c d e", "a b c d e f a b c d e f g", "x\nx \nx\n\nx", "a/12/" * 4000]


def test_counts_equal_counting_by_hand(spark):
    texts = _texts()
    got = quality_rules.judge_texts(documents(spark, texts), quality_rules.DecisionList()).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality_rules.COUNTS) for r in got] == [_counts(t) for t in texts]
    for row in got:
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (not row.base_failed)


def test_rules_single_out_made_up_poor_texts(spark):
    """Texts of label 0 are capitals, or long and full of digits; noise in the labels stays out of the rules."""
    random = np.random.default_rng(6)
    rows = []
    for i in range(900):
        capitals, digits, words = random.random(), random.random(), float(random.integers(10, 500))
        poor = capitals > 0.7 or (digits > 0.6 and words > 300)
        rows.append((capitals, digits, words, int(not poor) if i % 100 else 0, i % 3 == 0))
    table = spark.createDataFrame(rows, "capitals double, digits double, words double, label int, prunes boolean")
    rules = quality_rules.learn(table)
    assert len(rules.rules) >= 2 and str(rules).count("reject if") == len(rules.rules)
    judged = table.withColumn("rejected", rules.rejecting_rule().isNotNull())
    wrong = judged.filter(F.col("rejected") != ((F.col("capitals") > 0.7) | ((F.col("digits") > 0.6) & (F.col("words") > 300))))
    assert wrong.count() < 45


def test_without_labels_of_both_kinds_there_are_no_rules(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int")
    for given in (labels, labels.limit(0)):
        assert quality_rules.learn_from_documents(docs, given).rules == []
    judged = quality_rules.judge_texts(docs, quality_rules.DecisionList())
    assert judged.count() == docs.count() and judged.filter("doc_id is null").count() == 2
    assert quality_rules.judge_texts(docs.limit(0), quality_rules.DecisionList()).count() == 0
