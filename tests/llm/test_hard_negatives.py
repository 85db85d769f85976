from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rows int"


def _expected(rows):
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows}
    found = []
    for anchor, (own, v) in whole.items():
        if anchor % 20:
            continue
        scored = sorted((-int(w @ v), i, label) for i, (label, w) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [(n, i) for n, i, label in scored if label != own and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fitting)]
    return sorted(found)


@pytest.mark.parametrize("block,batch,step", [(8192, 512, 1024), (60, 4, 7)])
def test_negatives_equal_scoring_everything(spark, monkeypatch, block, batch, step):
    for name, value in (("BLOCK", block), ("BATCH", batch), ("STEP", step), ("CLUSTER", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(8, 6))[random.integers(0, 8, 500)] + random.normal(size=(500, 6)) / 3).round(1)
    vectors[100:140] = vectors[0]  # ties, one of them an anchor
    vectors[60] = 0
    labels = random.integers(0, 4, 500).tolist()
    labels[20] = 9  # an anchor without positives
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    unfit = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(1000 + 20 * i, v, 1, "x", 1) for i, v in enumerate(unfit)]
                                  + [(2000, [9.0] * 6, None, "x", 1)], SCHEMA)
    found = hard_negatives.mine_negatives(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_rows_that_repeat_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (None, [0.5, 0.5], 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives.mine_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)] * 2
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def test_no_join_gathers_vectors_on_the_driver(spark, capsys):
    table = spark.createDataFrame([(i, [float(i % 7), 1.0], i % 2, "x", 1) for i in range(50)], SCHEMA)
    hard_negatives.mine_negatives(table, F.col("id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lists_stop_early_for_tight_clusters():
    random = np.random.default_rng(5)
    middle = np.eye(16)[0] * 1000
    anchors = (middle + random.normal(size=(20, 16)) * 10).astype(int)
    vectors = np.vstack([middle + random.normal(size=(50, 16)) * 20, random.normal(size=(950, 16)) * 300]).astype(int)
    shared = hard_negatives.SharedList(anchors, vectors)
    scores = anchors @ vectors[shared.order].T
    assert (scores <= shared.length[:, None] * shared.bound + 1e-3).all()
    assert (np.sort(scores, axis=1)[:, -5] > shared.length * shared.bound[200]).all()
