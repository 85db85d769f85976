"""Helpers shared by the named jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import utc_date
from reelhouse.sources.lake import (
    keep_schema,
    new_lake,
    overwrite_table,
    path_exists,
    read_table,
    replace_dates,
    replace_run,
    table_path,
)

#: The feeds whose rows are checked one by one.
EVENT_FEEDS = ("user_events_raw", "ad_events_raw")


def publish(spark: SparkSession, df: DataFrame, name: str, layer: str,
            partition_by: Sequence[str] = (), lake: str | None = None,
            run_ts: dt.datetime | None = None) -> DataFrame:
    """Write ``df`` as table ``layer/name`` of a lake and return the stored table.

    Without ``lake`` a fresh folder under the shared workspace is used.  The
    returned DataFrame reads the written files, so later steps start from
    stored data rather than from the lineage that produced it.  With ``run_ts`` the
    rows are those of one run: others stay, and a repeated run replaces its own.
    """
    lake = lake or new_lake(spark, name)
    path = table_path(lake, layer, name)
    if run_ts is not None:
        return replace_run(spark, df, path, run_ts)
    overwrite_table(df, path, partition_by)
    return read_table(spark, path, df.columns)


def store_quarantine(rejected: DataFrame, lake: str, since: dt.date | None = None,
                     feeds: Sequence[str] = EVENT_FEEDS) -> DataFrame:
    """Store rejected rows by feed and arrival date and return them from the table.

    ``rejected`` holds all rows of the raw ``feeds`` that arrived from ``since`` on, or
    ever, and break a rule.  They replace what was stored for that time, also on dates
    without rejected rows; so storing them again adds nothing.
    """
    spark = rejected.sparkSession
    path = table_path(lake, "quality", "quarantine_events")
    rows = rejected.withColumn("arrival_date", utc_date("ingestion_timestamp"))
    stored = spark.read.parquet(path) if path_exists(spark, path) else None
    for feed in feeds:
        dates = []
        if stored is not None:
            there = stored.filter(F.col("source_table") == feed)
            there = there.filter(F.col("arrival_date") >= since) if since else there
            dates = [row[0] for row in there.select("arrival_date").distinct().collect()]  # one per calendar day
        replace_dates(spark, rows.filter(F.col("source_table") == feed).drop("source_table"),
                      f"{path}/source_table={feed}", "arrival_date", dates)
    keep_schema(rows, path, ["source_table", "arrival_date"])
    return read_table(spark, path, rejected.columns)
