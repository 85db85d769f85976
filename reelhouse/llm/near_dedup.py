"""Group documents that share most of their five-word shingles.

Two documents are linked if their sets of shingles have a similarity of ``SIMILARITY``
or more.  Candidates come from MinHash signatures: the values at which the signatures of
linked documents differ number ``ERRORS`` at most, but for one pair in thirty thousand
just at the limit.  So they agree in all others, and by the pigeonhole principle they meet
even if each is listed only under its rarest values, all but ``VALUES - ERRORS - 1`` of those
it shares with anyone.  A passage that many documents share is then no key of documents
that are mostly their own.

Documents that meet are joined into candidate groups, and within a group links are
confirmed on the full sets of shingles.  A search from document to document compares
each only with those not yet reached, so no group is written out as pairs.  Groups
above ``BLOCK`` are compared by pairs of blocks.

Documents with equal sets are one node throughout.  Fewer than five words are one
shingle; null, empty and blank texts have none and are linked with nothing.  Null ids
come last when the smallest id is sought.  Extra columns are kept by
:func:`drop_near_copies` and ignored elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read, row_key, stage, text_or_empty
from reelhouse.llm.components import components

WORDS = 5
SIMILARITY = 75  # per cent
VALUES = 64  # in a signature
ERRORS = 30
PACK = 1000  # documents confirmed together
BLOCK = 1000  # documents of one group compared at once
BUCKETS = 1 << 20  # of row keys; at most 8 MB are broadcast

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2 ** 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 2 ** 63, VALUES, np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ each[k:len(words) - width + k + 1]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashed: np.ndarray) -> np.ndarray:
    """For each of ``VALUES`` hash functions the least value over the shingles."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashed), 1024):
        np.minimum(least, ((hashed[at:at + 1024, None] ^ MASKS) * FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def set_id(hashed: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(hashed.tobytes())


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``row_key``, ``n_shingles``, ``set_id`` and ``signature`` for each row of ``docs``."""
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                        text_or_empty(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text, hashes) for text in batch.column("text").to_pylist()]
            values = np.concatenate([signature(s) for s in sets]) if sets else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(set_id, sets), pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * VALUES, pa.array(values))],
                ["id", "row_key", "n_shingles", "set_id", "signature"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, row_key string, n_shingles long, set_id binary, signature array<int>")


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """``node`` and ``group`` of all nodes that meet others, from ``node`` and ``signature``.

    Of a node's keys that others have too, ``VALUES - ERRORS`` must agree with those of
    a node it is linked to; so one of its rarest will do, however common the others are.
    """
    must_agree = VALUES - ERRORS
    keys = nodes.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", F.xxhash64("place", "value").alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    rarest = (keys.join(counts, "key").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
              .filter(F.size("keys") >= must_agree)
              .select("node", F.explode(F.slice("keys", F.lit(1), F.size("keys") - (must_agree - 1))).alias("k"))
              .select("node", "k.key"))
    meet = stage(rarest, "keys")
    first = meet.groupBy("key").agg(F.min("node").alias("b"))
    found = components(meet.join(first, "key").select(F.col("node").alias("a"), "b"))
    return found.select("node", F.col("component").alias("group")).unionByName(
        found.select(F.col("component").alias("node"), F.col("component").alias("group")).distinct())


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it is linked to, directly or through others."""
    first, size = np.arange(len(sets)), np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(size) - size
    marked = np.zeros(len(shingle), bool)
    left, codes, at = np.arange(len(sets)), shingle, starts  # those not reached yet
    waiting: list[int] = []
    while len(left):
        one = waiting.pop() if waiting else int(left[0])
        own = shingle[starts[one]:starts[one] + size[one]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], at, dtype=np.int64)
        marked[own] = False
        reached = (100 * both >= SIMILARITY * (size[one] + size[left] - both)) | (left == one)
        if reached.any():
            new = left[reached & (left != one)]
            first[new] = first[one]
            waiting += new.tolist()
            codes = codes[np.repeat(~reached, size[left])]
            left = left[~reached]
            at = np.cumsum(size[left]) - size[left]
    return first


def confirmed_links(docs: DataFrame, members: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``a`` and ``b``: links on full sets that connect what is connected.

    ``members`` has ``row_key``, ``node`` and ``group``.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    packs = max(1, -(-members.count() // PACK))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Small groups share a pack; of a large one every two blocks meet in a pack of their own.
    placed = (members.join(sizes, "group").withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .filter("blocks = 1 or own != other")
              .select("row_key", "node", "group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs)))
                      .otherwise(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))).alias("pack")))
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(BUCKETS)).cast("int").alias("bucket")
    texts = (docs.select(row_key(id_col, text_col).alias("row_key"), text_or_empty(text_col).alias("text"))
             .withColumn("bucket", bucket)
             .join(F.broadcast(members.select(bucket).distinct()), "bucket", "left_semi").drop("bucket"))

    def confirm(pack: pd.DataFrame) -> pd.DataFrame:
        hashes, found = WordHashes(), []
        for _, group in pack.groupby("group", sort=False):
            nodes = group["node"].to_numpy()
            first = nodes[linked_sets([shingles(text, hashes) for text in group["text"]])]
            found.append(pd.DataFrame({"a": nodes, "b": first})[nodes != first])
        return pd.concat(found)

    return texts.join(placed, "row_key").groupBy("pack").applyInPandas(confirm, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``row_key``, ``n_shingles``, ``component_id``, ``kept``, ``keep_key``.

    ``component_id`` is the smallest id among all documents reachable by links,
    ``keep_key`` the row key of the document that has it.
    """
    signed = stage(signatures(docs, id_col, text_col), "signatures")
    entry = F.struct(F.col("id").isNull().alias("last"), "id", "row_key")
    nodes = stage(signed.filter("n_shingles > 0").groupBy("set_id")
                  .agg(F.min(entry).alias("entry"), F.first("signature").alias("signature"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    members = stage(candidate_groups(nodes.select("node", "signature"))
                    .join(nodes.select("node", "entry.row_key"), "node"), "members")
    linked = stage(components(confirmed_links(docs, members, text_col, id_col)), "components")
    placed = nodes.select("set_id", "node", "entry").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = (placed.join(linked.select("component").distinct(), "component", "left_semi")
             .groupBy("component").agg(F.min("entry").alias("first")))
    groups = placed.join(first, "component", "left").select(
        "set_id", F.coalesce("first", "entry").alias("keep"))
    found = signed.drop("signature").join(groups, "set_id", "left")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("id")).otherwise(F.col("keep.id"))
    return found.select(
        F.col("id").alias(id_col), "row_key", "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        F.when(alone, F.col("row_key")).otherwise(F.col("keep.row_key")).alias("keep_key"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document for each group of near copies, all its columns as they were."""
    kept = near_copies(docs, id_col, text_col).filter("row_key = keep_key").select(
        F.col("row_key").alias("__row_key"))
    return (docs.withColumn("__row_key", row_key(id_col, text_col))
            .join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).select(*docs.columns))


def near_copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near copies it belongs to."""
    return near_copies(read(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")
