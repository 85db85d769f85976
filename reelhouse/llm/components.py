"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from ``links`` (``a``, ``b``).

    Nodes are numbers.  Each round links the larger neighbours of a node to the
    smallest one, then the smaller ones, until every node points at its component
    (Kiveris et al., Connected Components in MapReduce and Beyond).  Nodes that are
    the smallest of their component are not listed.
    """
    def hang(edges: DataFrame) -> DataFrame:
        """Each edge (a, b) with ``least``, the smallest of a and its neighbours."""
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least.select("a", F.least("a", "least").alias("least")), "a")

    edges = stage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = hang(larger)
        edges = stage(smaller.select("a", F.col("least").alias("b"))
                      .unionByName(smaller.filter("b != least").select(F.col("b").alias("a"),
                                                                       F.col("least").alias("b")))
                      .distinct(), "links")
