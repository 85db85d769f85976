"""Find the vectors with the highest inner products, exactly.

Components become whole numbers.  The index keeps a block of vectors as posting
segments: for each impact (the leading binary digit of a component's size) the vectors
and dimensions that have it.  A batch of queries goes through the segments from the
highest impact down and adds their quantised products to the scores.  What a vector
still holds back is known by its length, so after each impact every score has a lower
and an upper bound.  Once few enough vectors can still belong to the result, or no
segments are left, exactly these are scored in whole numbers; all others are proven out.

Blocks of queries meet blocks of vectors, one pair in a task at a time, and each pair
keeps only its own best, so no task holds more than a block of each.

Vectors that are null, empty or hold null or non-finite components take no part.
Vectors are compared with those of their own length only.  Ties go to the smaller id;
a row that repeats an id is a candidate of its own, but not for queries of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import read, stage

TOP = 20
SCALE = 64
BLOCK, BATCH = 8192, 512  # vectors in a block of the index, queries in a batch
FEW = 8  # a batch is rescored once at most FEW * top vectors a query are possible


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, of whole numbers: each component times ``scale``, rounded down."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", unfit))
            .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))


def blocks_of(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """``vectors`` packed by length into blocks of about ``size``: ``dims``, ``ids`` and ``data``."""
    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(frame["vector"].to_numpy()).astype(np.int64)
        return pd.DataFrame({"dims": [data.shape[1]], f"{name}_block": [frame["block"].iloc[0]],
                             f"{name}_ids": [frame["id"].to_numpy(np.int64).tobytes()], name: [data.tobytes()]})

    n_blocks = max(1, -(-vectors.count() // size))
    return (vectors.withColumns({"dims": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(n_blocks))})
            .groupBy("dims", "block")
            .applyInPandas(packed, f"dims int, {name}_block long, {name}_ids binary, {name} binary"))


class ImpactIndex:
    """A block of vectors as posting segments by impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        impact = np.frexp(size.astype(np.float64))[1]  # 0 for 0, k for 2**(k-1) .. 2**k - 1
        rest = vectors.astype(np.float64)
        #: for each impact, highest first: quantised postings, and the length of what lies below
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        for k in sorted(set(np.unique(impact).tolist()) - {0}, reverse=True):
            middle = 0.75 * 2.0 ** k if k > 1 else 1.0
            postings = np.where(impact == k, np.sign(vectors) * middle, 0.0).astype(np.float32)
            rest = rest - postings
            self.segments.append((postings, np.sqrt((rest * rest).sum(axis=1))))

    def possible(self, queries: np.ndarray, top: int) -> np.ndarray:
        """Whether each vector can be among the ``top`` of each query, ties included."""
        scores = np.zeros((len(queries), len(self.vectors)))
        alive = np.ones(scores.shape, bool)
        if len(self.vectors) <= top:
            return alive
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None]
        for postings, rest in self.segments:
            scores += queries.astype(np.float32) @ postings.T
            slack = length * rest * (1 + 1e-6) + np.abs(scores) * 1e-5 + 1e-3  # rounding of the sums too
            lowest = np.partition(scores - slack, -top, axis=1)[:, -top][:, None]
            alive = scores + slack >= lowest
            if alive.sum() <= FEW * top * len(queries):
                break
        return alive

    def best(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, top: int) -> pd.DataFrame:
        """The ``top`` vectors of the block for each query, other ids than its own."""
        found = []
        for at, alive in enumerate(self.possible(queries, top + 1)):
            members = np.flatnonzero(alive & (ids != query_ids[at]))
            scores = self.vectors[members] @ queries[at]
            order = np.lexsort((ids[members], -scores))[:top]
            found.append((np.full(len(order), query_ids[at]), ids[members][order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


def search(vectors: DataFrame, is_query: Column, top: int = TOP, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``top`` vectors of each query.

    ``is_query`` picks the queries by column ``id``.
    """
    whole = stage(whole_vectors(vectors, id_col, vector_col), "vectors")
    index = stage(blocks_of(whole, BLOCK, "vectors"), "index")
    batches = blocks_of(whole.filter(is_query), BATCH, "queries")

    def search_pairs(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, built = None, None
        for frame in pairs:
            for pair in frame.itertuples():
                if at != (pair.dims, pair.vectors_block):
                    at = (pair.dims, pair.vectors_block)
                    built = ImpactIndex(np.frombuffer(pair.vectors, np.int64).reshape(-1, pair.dims))
                yield built.best(np.frombuffer(pair.queries, np.int64).reshape(-1, pair.dims),
                                 np.frombuffer(pair.queries_ids, np.int64),
                                 np.frombuffer(pair.vectors_ids, np.int64), top)

    # Every batch visits every block of its dimension.
    visits = batches.join(index.select("dims", "vectors_block"), "dims")
    best = (visits.join(index, ["dims", "vectors_block"])
            .mapInPandas(search_pairs, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them."""
    return search(read(spark, folder, "embeddings"), F.col("id") % 20 == 0)
