"""Landing of the daily batch exports in the raw (bronze) layer.

Each export is read with its declared schema and appended to its raw table
with audit columns: the run timestamp and the file each row came from.  A
run is one partition of each raw table, replaced as a unit, so re-running a
run never lands a row twice; a landing log records the row count per feed
and run and lets a repeated run skip feeds it has already landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import ts_lit
from reelhouse.sources.feeds import BATCH_FEEDS, FEED_SCHEMAS, feed_path
from reelhouse.sources.lake import append_table, path_exists

RUN_COL = "_run"
LANDED_AT = "_landed_at"
SOURCE_FILE = "_source_file"

LOG_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField(RUN_COL, T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
])


def run_id(run_ts: dt.datetime) -> str:
    """Partition value of a run: its UTC timestamp as compact text."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def _log_path(bronze: str) -> str:
    return f"{bronze.rstrip('/')}/_landing_log"


def landed_runs(spark: SparkSession, bronze: str, run: str) -> set[str]:
    """Feeds already landed for ``run`` (a handful of names from the landing log)."""
    if not path_exists(spark, _log_path(bronze)):
        return set()
    log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(bronze))
    return {r.feed for r in log.filter(F.col(RUN_COL) == run).select("feed").distinct().collect()}


def land_feed(spark: SparkSession, export_root: str, bronze: str, feed: str,
              run_ts: dt.datetime, fmt: str = "parquet") -> None:
    """Append one export to its raw table as the partition of this run.

    The run's partition is written by dynamic overwrite, so a retried run
    replaces what it landed before instead of adding to it.
    """
    run = run_id(run_ts)
    rows = (spark.read.schema(FEED_SCHEMAS[feed]).format(fmt).load(feed_path(export_root, feed))
            .select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                    ts_lit(run_ts).alias(LANDED_AT), F.lit(run).alias(RUN_COL)))
    target = f"{bronze.rstrip('/')}/{feed}"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_COL).parquet(target))
    landed = spark.read.parquet(target).filter(F.col(RUN_COL) == run)
    count = landed.agg(F.count(F.lit(1)).alias("row_count"))
    append_table(count.select(F.lit(feed).alias("feed"), F.lit(run).alias(RUN_COL),
                              ts_lit(run_ts).alias("landed_at"),
                              F.col("row_count").cast("bigint")),
                 _log_path(bronze))


def land_batch_feeds(spark: SparkSession, export_root: str, bronze: str, run_ts: dt.datetime,
                     feeds: Sequence[str] = BATCH_FEEDS, fmt: str = "parquet") -> DataFrame:
    """Land the daily exports; return the run's landed rows as (feed, source_key, landed_at).

    ``source_key`` is each feed's first column as text, exactly as exported.
    Feeds already landed for this run are skipped.
    """
    run = run_id(run_ts)
    done = landed_runs(spark, bronze, run)
    for feed in feeds:
        if feed not in done:
            land_feed(spark, export_root, bronze, feed, run_ts, fmt)
    frames = []
    for feed in feeds:
        key = FEED_SCHEMAS[feed].fields[0].name
        landed = spark.read.parquet(f"{bronze.rstrip('/')}/{feed}").filter(F.col(RUN_COL) == run)
        frames.append(landed.select(F.lit(feed).alias("feed"),
                                    F.col(key).cast("string").alias("source_key"),
                                    F.col(LANDED_AT).alias("landed_at")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_log(spark: SparkSession, bronze: str) -> DataFrame:
    """Row counts per feed and run, as recorded by the landing job."""
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(bronze))
