"""Keep one row per key: the latest delivery or version wins.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so repeated
deliveries are dropped map-side before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[Column | str],
                   order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (put the newest first).

    NULL keys form one group, as in SQL grouping.
    """
    w = Window.partitionBy(*_as_cols(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_with_fallback(df: DataFrame, id_col: str, compound: Sequence[str],
                        order: Sequence[Column]) -> DataFrame:
    """Deduplicate on ``id_col``, or on the ``compound`` key where the id is NULL.

    Rows with an id never merge with rows without one.  Rows without an id are
    spread over the window partitions by their compound key instead of all
    landing in one NULL-id partition.
    """
    has_no_id = F.col(id_col).isNull()
    keys = [F.col(id_col)] + [F.when(has_no_id, F.col(c)) for c in compound]
    return latest_per_key(df, keys, order)


#: Bits that tell whether a key may be among given ones; they take 16 MB at most, however many keys there are.
FILTER_BITS = 1 << 26


def flag_keys(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``df`` with column ``name``: true where ``key`` is among ``keys``, and for a few other rows.

    ``key`` and the one column of ``keys`` are hash values.  The keys are broadcast as bits, 64
    to a number, so neither side is exchanged as a whole.
    """
    slot = lambda value: F.pmod(value, F.lit(FILTER_BITS))
    bits = (keys.select(slot(F.col(keys.columns[0])).alias("__slot"))
            .groupBy(F.shiftright("__slot", 6).alias("__word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(__slot & 63 as int)))").alias("__bits")))
    rows = df.withColumn("__at", slot(key))
    found = F.expr("getbit(__bits, cast(__at & 63 as int)) = 1")
    return (rows.join(F.broadcast(bits), F.shiftright("__at", 6) == F.col("__word"), "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop("__at", "__word", "__bits"))
