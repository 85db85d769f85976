"""Find documents with equal texts by merging digest runs in a tree.

Each input partition holds a run: the digests of its texts, each with the
smallest identifier and the number of rows.  In every round the runs of
``FAN_IN`` neighbouring partitions meet, sorted by digest, and are merged into
one, so however many copies a text has, no merge sees more than ``FAN_IN`` entries
of it.  Texts move only as digests.  An entry counts as equal only if length and
a second hash agree with the SHA-256 digest.

Null texts count as empty.  Of equal texts the row with the smallest id stays,
null ids coming last; of rows that repeat it, one stays.  Extra columns are kept
by :func:`drop_copies` and ignored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITESPACE, read, stage, text_or_empty

FAN_IN_BITS = 6  # 64 runs meet in a merge
ROUNDS = 3  # the last merges what remains: 64 runs for 262,144 partitions

IDENTITY = ["digest", "length", "check"]


def normalised(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space."""
    return F.regexp_replace(text, WHITESPACE, " ")


def merge_runs(leaves: DataFrame, fan_in_bits: int = FAN_IN_BITS, rounds: int = ROUNDS) -> DataFrame:
    """The smallest entry and the number of rows for each text of ``leaves``.

    ``leaves`` has a row per document: ``run``, the :data:`IDENTITY` columns,
    ``entry`` (a struct, ordered) and ``n``.
    """
    runs = leaves
    for level in range(rounds):
        merged = F.lit(0) if level == rounds - 1 else F.shiftright("run", fan_in_bits)
        runs = (runs.withColumn("run", merged).groupBy("run", *IDENTITY)
                .agg(F.min("entry").alias("entry"), F.sum("n").alias("n")))
    return runs.drop("run")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_or_empty(text_col)).alias("text"))
    leaves = stage(texts.select(
        F.struct(F.col("id").isNull().alias("last"), "id",
                 F.monotonically_increasing_id().alias("row")).alias("entry"),
        F.spark_partition_id().alias("run"), F.unhex(F.sha2("text", 256)).alias("digest"),
        F.length("text").alias("length"), F.xxhash64("text").alias("check"),
        F.lit(1).cast("long").alias("n")), "digests")
    first = merge_runs(leaves).select(*IDENTITY, F.col("entry").alias("keep"), F.col("n").alias("size"))
    return leaves.join(first, IDENTITY).select(
        F.col("entry.id").alias(id_col), F.col("keep.id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("entry.row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, all its columns as they were.

    Rows are found again by id and digest together, a key that no group of
    copies makes hot; rows that repeat id and text share it, and one remains.
    """
    key = lambda digest: F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), digest)
    kept = exact_copies(docs, id_col, text_col).filter("kept").select(
        key(F.col("text_sha256")).alias("__row_key"))
    keyed = docs.withColumn("__row_key", key(F.sha2(normalised(text_or_empty(text_col)), 256)))
    return (keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"])
            .select(*docs.columns))


def copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stands for all documents with its text."""
    return exact_copies(read(spark, folder, "documents"))
