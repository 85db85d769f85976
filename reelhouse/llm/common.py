"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.lake import new_lake

#: Runs of the six ASCII white-space characters, and the words between them.
WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps start from stored columns, so a lost executor costs one task
    of the step that runs, not the steps before it.
    """
    path = new_lake(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def uniform(*columns: Column | str, seed: int) -> Column:
    """A reproducible number strictly between 0 and 1 for each value of ``columns``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52))
    return (draw.cast("double") + 0.5) / float(1 << 52)


def row_key(id_col: str, *columns: str) -> Column:
    """Text that tells rows of a table apart: the id, and hashes of ``columns``.

    Rows share a key only if they agree in id and ``columns``, so no group of
    equal texts makes a key hot.
    """
    return F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("null")),
                       F.hex(F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])))
