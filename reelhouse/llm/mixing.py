"""Mix sources to target weights by Pareto order sampling.

A source's target is a number of words.  Divided by the words the source has, it
is the expected number of copies of each document: whole copies are certain, and
the fraction left over is a chance of one more.  Documents are ranked by the odds
of a random number over the odds of that chance (a Pareto order sample), and the
source takes them in that order until the target is met, so its share is fixed
and not merely expected.

No source is ever sorted as a whole.  The rank falls into one of ``CELLS`` cells,
sums by cell show in which cell the target is met, and only this cell is looked at
closer, then sorted.  A source of few, unequal documents can still miss its target
by half a document; up to ``REPAIRS`` documents are then added or taken out, each
time the one that brings the source closest.  The random numbers are hashes of the
documents: reruns agree.

Null and blank texts have no words and are never repeated.  A null source is a
source like any other.  Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, read, row_key, stage, text_or_empty, uniform

CELL_BITS = 12  # 4096 cells, each of 4096 smaller ones
CELLS = 1 << CELL_BITS
REPAIRS = 3
SEED = 20251


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source of ``sizes`` (source, size).

    Sources take ``weights`` in turn by the order of their names, null last, and share
    ``total_share`` of all words by weight.  No target passes ``most_copies`` times
    its source; what is cut off is shared again among the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # a row per source
    given = F.array(*[F.lit(float(w)) for w in weights])
    sources = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .withColumn("weight", F.get(given, F.pmod(F.row_number().over(by_name) - 1,
                                                              F.lit(len(weights)))))
                    .withColumn("most", F.col("source_size") * most_copies), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, None
    while True:
        is_full = F.col("most") <= F.col("weight") * per_weight
        now = sources.agg(F.count(F.when(is_full, 1)), F.sum(F.when(is_full, F.col("most")).otherwise(0.0)),
                          F.sum(F.when(is_full, 0.0).otherwise(F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, per_weight = now[0], (words * total_share - now[1]) / now[2]
    return sources.select("source", "source_size",
                          F.least("most", F.col("weight") * per_weight).alias("target"))


def _cell_at_target(ranked: DataFrame, left: DataFrame) -> DataFrame:
    """The cell in which each source's words reach ``left``, and the words to take of it."""
    order = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.groupBy("source_key", "cell").agg(F.sum("size").alias("words"))
            .withColumn("through", F.sum("words").over(order)).join(left, "source_key")
            .filter(F.col("through") >= F.col("left")).groupBy("source_key")
            .agg(F.min("cell").alias("at"),
                 F.min_by(F.col("left") - F.col("through") + F.col("words"), "cell").alias("left")))


def _last_taken(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the ``rank`` of the last document taken, and the words ``missing``."""
    coarse = _cell_at_target(ranked.withColumn("cell", F.shiftright("rank.cell", CELL_BITS)),
                             sources.select("source_key", "left"))
    inside = (ranked.join(coarse, "source_key")
              .filter(F.shiftright("rank.cell", CELL_BITS) == F.col("at")).drop("at", "left"))
    fine = _cell_at_target(inside.withColumn("cell", F.col("rank.cell")),
                           coarse.select("source_key", "left"))
    order = Window.partitionBy("source_key").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    nearest = F.col("through") - F.col("size") / 2 < F.col("left")
    before = F.struct(F.col("at").alias("cell"), F.lit(-1.0).alias("place"),
                      F.lit(-1).cast("long").alias("row"))
    return (inside.join(fine, "source_key").filter(F.col("rank.cell") == F.col("at"))
            .withColumn("through", F.sum("size").over(order))
            .groupBy("source_key")
            .agg(F.coalesce(F.max(F.when(nearest, F.col("rank"))), F.first(before)).alias("last"),
                 (F.first("left") - F.coalesce(F.max(F.when(nearest, F.col("through"))), F.lit(0)))
                 .alias("missing")))


def mix(docs: DataFrame, targets: DataFrame | None = None, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, ``row_key``, ``size``, ``source_size``, ``target``, ``copies``.

    ``targets`` has ``source``, ``source_size`` and ``target``; by default those of
    :func:`source_targets`.
    """
    sized = stage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        row_key(id_col, source_col, text_col).alias("row_key"),
        F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    targets = targets if targets is not None else source_targets(sized)
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = stage(targets.withColumn("source_key", source_key).drop("source")
                    .withColumn("whole", F.floor(copies)).withColumn("chance", copies - F.floor(copies))
                    .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    # Odds of u over odds of the chance, as a place between 0 and 1.
    u = uniform("row_key", seed=seed)
    odds = u / (1 - u) * (1 - F.col("chance"))
    place = odds / (odds + F.col("chance"))
    cell = F.least(F.floor(place * (CELLS * CELLS)), F.lit(CELLS * CELLS - 1))
    ranked = stage(
        sized.withColumn("source_key", source_key)
        .join(sources.select("source_key", "chance"), "source_key")
        .select("id", "row_key", "source_key", "size", "row",
                F.struct(cell.alias("cell"), place.alias("place"), "row").alias("rank")), "ranks")
    partly = sources.filter("chance > 0")  # others take all documents equally often
    plan = stage(sources.join(_last_taken(ranked, partly), "source_key", "left")
                 .withColumn("changed", F.array().cast("array<bigint>")), "plan")
    taken = (F.coalesce(F.col("rank") <= F.col("last"), F.lit(False))
             != F.array_contains("changed", F.col("row")))
    for _ in range(REPAIRS):
        adds = F.when(taken, -F.col("size")).otherwise(F.col("size"))
        best = (ranked.join(plan, "source_key").filter(F.col("size") > 0)
                .filter(F.abs(F.col("missing") - adds) < F.abs("missing"))
                .groupBy("source_key")
                .agg(F.min(F.struct(F.abs(F.col("missing") - adds).alias("off"), "row_key", "row",
                                    adds.alias("adds"))).alias("best")))
        plan = stage(plan.join(best, "source_key", "left").select(
            *[c for c in plan.columns if c not in ("missing", "changed")],
            (F.col("missing") - F.coalesce("best.adds", F.lit(0))).alias("missing"),
            F.when(F.col("best").isNull(), F.col("changed"))
            .otherwise(F.array_append("changed", F.col("best.row"))).alias("changed")), "plan")
    return ranked.join(plan, "source_key").select(
        F.col("id").alias(id_col), "row_key", "size", "source_size", "target",
        (F.col("whole") + taken.cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it has copies."""
    each = stage(mix(docs, id_col=id_col, text_col=text_col, source_col=source_col)
                 .filter("copies > 0").select(
                     F.col("row_key").alias("__row_key"),
                     F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("__copy")), "copies")
    return (docs.withColumn("__row_key", row_key(id_col, source_col, text_col)).dropDuplicates(["__row_key"])
            .join(each, "__row_key").select(*docs.columns))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times all documents takes from each."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
