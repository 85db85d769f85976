"""Mine hard negatives for contrastive training, exactly.

An anchor's positives are the vectors of its own label that score highest with it.  Its
hard negatives for one of them are the highest-scoring vectors of other labels whose
score lies between two shares of the positive's.

Anchors that point in similar directions form clusters, and the anchors of a cluster
share the order in which they look at the vectors (Abuzaid et al., To Index or Not to
Index).  No anchor is further than some angle from the middle of its cluster; so a
vector's angle with the middle, less that angle, bounds its score with every one of them.
The vectors of a block are sorted by this bound once for each cluster.  Every anchor
walks down the list until the bound falls below the worst score it still has a use for.

Blocks of vectors meet batches of anchors one pair at a time, and each pair keeps only
what can still be among the best, so no task holds more than a block and a batch.  There
are many more pairs than their stored batches suggest, so these joins ask for a shuffle;
Spark would otherwise gather one side on the driver.

Rows without id or label and vectors that are null, empty or hold null or non-finite
components take no part.  Vectors are compared with those of their own length only, and
inner products must fit into 56 bits.  Ties go to the smaller id.  A row that repeats an
id is a candidate of its own, but not for anchors of that id; an anchor id that repeats
stands for the smallest label and vector among its rows.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import stage

POSITIVES, NEGATIVES = 5, 10
SHARES = 30, 90  # per cent of the positive's score that a negative must lie between
SCALE = 256
BLOCK, BATCH = 8192, 512  # vectors in a block, anchors in a batch, about
STEP = 1024  # vectors an anchor looks at before it asks whether to go on
SAMPLE, CLUSTER = 4096, 64  # anchors that the clusters are fitted to, of them in a cluster
ANY = 1 << 62

SOUGHT = "array<struct<positive:long,low:long,high:long>>"
FOUND = "anchor_id long, positive long, vec_id long, score long"


def labelled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector``, of whole numbers: each component times ``scale``, rounded down."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                    & ~F.exists("vector", unfit))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(length > 0, length, 1.0)


def cluster_middles(anchors: DataFrame, sample: int, size: int) -> dict[int, np.ndarray]:
    """Directions that anchors gather around, by vector length, from at most ``sample`` of them.

    They only decide which anchors share a list.
    """
    chosen = anchors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    middles = {}
    for dims in sorted(set(map(len, chosen))):
        points = _directions(np.stack([v for v in chosen if len(v) == dims]).astype(float))
        middle = points[::size]
        for _ in range(10):
            nearest = (points @ middle.T).argmax(axis=1)
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, points)
            middle = np.where(sums.any(axis=1, keepdims=True), _directions(sums), middle)
        middles[dims] = middle
    return middles


def in_batches(anchors: DataFrame, middles: dict[int, np.ndarray], size: int) -> DataFrame:
    """``anchors`` with ``batch``: some of one cluster, about ``size`` of them at most."""
    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: int((middles[len(v)] @ v).argmax()) if len(v) in middles else 0).astype("int32")

    clustered = stage(anchors.withColumn("cluster", nearest("vector")), "anchors")
    parts = clustered.groupBy("cluster").agg(F.ceil(F.count("*") / size).alias("parts"))  # a row for each cluster
    return clustered.join(F.broadcast(parts), "cluster").withColumn(
        "batch", F.concat_ws("-", "cluster", F.pmod(F.xxhash64("id"), "parts"))).drop("cluster", "parts")


def _gathered(rows: DataFrame, *by: str, columns: dict[str, str]) -> DataFrame:
    """The rows of each group as flat arrays; ``columns`` names them."""
    each = F.collect_list(F.struct(*columns))
    return rows.groupBy(F.size("vector").alias("dims"), *by).agg(each.alias("rows")).select(
        "dims", *by, *[(F.flatten(F.col(f"rows.{c}")) if c in ("vector", "sought") else F.col(f"rows.{c}")).alias(name)
                       for c, name in columns.items()])


class SharedList:
    """The vectors of a block in the order in which the anchors of one cluster look at them."""

    def __init__(self, anchors: np.ndarray, vectors: np.ndarray):
        directions = _directions(anchors.astype(float))
        middle = _directions(directions.sum(axis=0, keepdims=True))[0]
        angle = lambda cosines: np.arccos(np.clip(cosines, -1, 1))
        self.length = np.sqrt((anchors.astype(float) ** 2).sum(axis=1))
        apart = angle(directions[self.length > 0] @ middle).max(initial=0.0) + 1e-6
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        bound = norms * np.cos(np.maximum(angle(_directions(vectors.astype(float)) @ middle) - apart, 0))
        self.order = np.argsort(-bound, kind="stable")
        self.bound = bound[self.order] * (1 + 1e-9)
        #: whether products are exact in floating point, which is much faster
        self.exact = self.length.max(initial=0) * norms.max(initial=0) < 1 << 52

    def scores(self, anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        if self.exact:
            return (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
        return anchors @ vectors.T


def walk(pair, top: int, same_label: bool, step: int = STEP) -> pd.DataFrame:
    """What a block holds of the ``top`` vectors that each anchor of a batch seeks.

    An anchor may seek several times, each time scores from ``low`` to ``high``.
    """
    anchors = np.asarray(pair.anchor_vectors).reshape(-1, pair.dims)
    vectors = np.asarray(pair.vectors).reshape(-1, pair.dims)
    ids, labels = np.asarray(pair.ids), np.asarray(pair.labels)
    anchor_ids, anchor_labels = np.asarray(pair.anchor_ids), np.asarray(pair.anchor_labels)
    of = np.repeat(np.arange(len(anchors)), pair.n_sought)
    positive, floor, high = (np.array([s[name] for s in pair.sought], np.int64) for name in ("positive", "low", "high"))
    shared = SharedList(anchors, vectors)
    best = np.full((len(of), top), -ANY)
    found = [np.empty((3, 0), np.int64)]
    for at in range(0, len(vectors), step):
        alive = np.flatnonzero((floor <= shared.length[of] * shared.bound[at] + 1e-3) & (floor <= high))
        if not len(alive):
            break
        rows, who = shared.order[at:at + step], of[alive]
        walking, place = np.unique(who, return_inverse=True)
        scores = shared.scores(anchors[walking], vectors[rows])[place]
        fits = ((scores >= floor[alive, None]) & (scores <= high[alive, None]) & (ids[rows] != anchor_ids[who, None])
                & ((labels[rows] == anchor_labels[who, None]) == same_label))
        best[alive] = np.partition(np.hstack([best[alive], np.where(fits, scores, -ANY)]), -top, axis=1)[:, -top:]
        floor[alive] = np.maximum(floor[alive], best[alive].min(axis=1))
        seeker, row = np.nonzero(fits & (scores >= floor[alive, None]))
        found.append(np.stack([alive[seeker], rows[row], scores[seeker, row]]))
    seeker, row, score = np.hstack(found)
    order = np.lexsort((ids[row], -score, seeker))
    seeker, row, score = seeker[order], row[order], score[order]
    kept = np.arange(len(seeker)) - np.searchsorted(seeker, seeker) < top
    seeker, row, score = seeker[kept], row[kept], score[kept]
    return pd.DataFrame({"anchor_id": anchor_ids[of[seeker]], "positive": positive[seeker],
                         "vec_id": ids[row], "score": score})


def _seek(anchors: DataFrame, blocks: DataFrame, n_blocks: int, top: int, same_label: bool) -> DataFrame:
    """:data:`FOUND` with ``rank``: the ``top`` vectors for each entry of the anchors' ``sought``."""
    step = STEP

    def walk_pairs(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pairs:
            for pair in frame.itertuples():
                yield walk(pair, top, same_label, step)

    batches = _gathered(anchors.withColumn("n_sought", F.size("sought")), "batch", columns={
        "id": "anchor_ids", "label": "anchor_labels", "vector": "anchor_vectors", "n_sought": "n_sought",
        "sought": "sought"})
    visits = batches.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return (visits.hint("merge").join(blocks, ["dims", "block"]).mapInPandas(walk_pairs, FOUND)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` picks the anchors by column ``id``.
    """
    rows = stage(labelled_vectors(vectors, id_col, vector_col, label_col), "labelled-vectors")
    n_blocks = max(1, -(-rows.count() // BLOCK))
    blocks = stage(_gathered(rows.withColumn("block", (F.monotonically_increasing_id() % n_blocks).cast("int")), "block",
                             columns={"id": "ids", "label": "labels", "vector": "vectors"}), "blocks")
    anchors = (rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*"))
    anchors = stage(in_batches(anchors, cluster_middles(anchors, SAMPLE, CLUSTER), BATCH), "anchor-batches")

    anything = F.array(F.struct(F.lit(0).alias("positive"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    nearest = stage(_seek(anchors.withColumn("sought", anything.cast(SOUGHT)), blocks, n_blocks, positives, True)
                    .select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    # No score lies between two shares of a negative one.
    limits = F.struct("positive", F.expr(f"({shares[0]} * positive_score + 99) div 100").alias("low"),
                      F.expr(f"{shares[1]} * positive_score div 100").alias("high"))
    sought = (nearest.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(limits).cast(SOUGHT).alias("sought")))
    return (_seek(anchors.hint("merge").join(sought, "id"), blocks, n_blocks, negatives, False)
            .join(nearest.hint("merge"), ["anchor_id", "positive"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
