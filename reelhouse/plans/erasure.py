"""Remove viewers from every stored layer of a lake.

The raw tables are stored by arrival date, snapshots by month.  Only the partitions in which
a row of an erased viewer arrived are rewritten, and only the event dates that such a row can have had an
effect on are built anew from the rows left.  An erased row may have been the latest
copy of an event or the first event of a session; so all dates of these events and
sessions count, also where another viewer's row takes the place.

Jobs stage intermediate rows in the shared workspace.  Its clean-up, which belongs to
the cluster, must follow an erasure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import clean_id, utc_date
from reelhouse.plans import refresh
from reelhouse.plans.layers import RUN_TS, Layers
from reelhouse.sources.feeds import FEED_SCHEMAS
from reelhouse.sources.lake import new_lake, overwrite_table, replace_dates, stage_columns, table_path

#: Raw feeds with a viewer in each row, and what identifies their events.
USER_FEEDS = {"user_events_raw": "event_id", "ad_events_raw": "ad_event_id", "payment_raw": "payment_id",
              "user_profile_raw": None, "subscription_raw": None}
#: Derived tables with a viewer in their rows.
USER_TABLES = ("dim_user", "dim_subscription", "fact_playback", "fact_sessions", "fact_search", "fact_qoe",
               "fact_ad_events", "fact_payments")
ARRIVED = "ingest_date"
#: Small exports whose rows arrived over years; a folder for each date would hold next to nothing.
SNAPSHOT_FEEDS = ("content_raw", "user_profile_raw", "subscription_raw", "campaign_raw")


def store_raw(spark: SparkSession, layers: Layers, lake: str) -> Layers:
    """Store the raw feeds of ``layers`` by arrival date and return layers over the stored ones.

    Snapshot feeds are stored by the first day of their arrival month, few files for each.
    """
    def by_arrival(feed: str, rows: DataFrame) -> DataFrame:
        date = utc_date("ingestion_timestamp")
        if feed not in SNAPSHOT_FEEDS:
            return rows.withColumn(ARRIVED, date)
        return rows.withColumn(ARRIVED, F.trunc(date, "month")).hint("rebalance", ARRIVED)

    refresh.run_concurrently([
        partial(overwrite_table, by_arrival(feed, rows), table_path(lake, "bronze", feed), [ARRIVED])
        for feed, rows in layers.raw.items()])
    return stored_raw(spark, layers, lake)


def stored_raw(spark: SparkSession, layers: Layers, lake: str) -> Layers:
    return layers.with_raw(**{feed: spark.read.parquet(table_path(lake, "bronze", feed)).select(*schema.names)
                              for feed, schema in FEED_SCHEMAS.items() if feed in layers.raw})


def _days(*frames: DataFrame) -> list[dt.date]:
    """The distinct dates of one-column frames, one per calendar day at most."""
    return sorted({row[0] for frame in frames for row in frame.distinct().collect()} - {None})


def _touched(rows: DataFrame, erased: DataFrame, id_col: str) -> list[DataFrame]:
    """Event dates of ``erased`` rows, and of all ``rows`` of the same events and sessions."""
    found = [erased.select(utc_date("event_ts"))]
    for column in [id_col, *(["session_id"] if "session_id" in rows.columns else [])]:
        key = clean_id(F.col(column).cast("string")).alias("key")
        found.append(rows.select(key, utc_date("event_ts").alias("date")).join(
            erased.select(key).dropna().distinct(), "key", "left_semi").select("date"))
    return found


def erase(spark: SparkSession, layers: Layers, lake: str, user_ids: Sequence[str], run_ts=RUN_TS) -> DataFrame:
    """Remove the viewers ``user_ids`` from a lake whose raw tables :func:`store_raw` stored.

    Returns ``table_name``, ``rows_before`` and ``rows_after``.  Unknown ids change nothing,
    and a run that was cut short can be repeated.
    """
    layers = stored_raw(spark, layers, lake)
    is_erased = lambda user: F.coalesce(F.trim(user).isin(list(user_ids)), F.lit(False))
    count = lambda: {**{feed: layers.raw[feed].count() for feed in USER_FEEDS},
                     **{name: spark.read.parquet(table_path(lake, "silver", name)).count() for name in USER_TABLES}}
    before = count()

    # The dates are found before anything is removed, and in the derived tables too, so that
    # a repeated run still finds those that an interrupted one left.
    dates = []
    for feed, id_col in USER_FEEDS.items():
        if id_col:
            rows = layers.raw[feed]
            dates += _touched(rows, rows.filter(is_erased(F.col("user_id"))), id_col)
    for name, date_col in [("events", "event_date"), *refresh.FACTS.items()]:
        stored = spark.read.parquet(table_path(lake, "silver", name))
        if "user_id" in stored.columns:
            dates.append(stored.filter(is_erased(F.col("user_id"))).select(date_col))
    dates = _days(*dates)

    for feed in USER_FEEDS:
        _remove(spark, table_path(lake, "bronze", feed), ARRIVED, is_erased(F.col("user_id")))
    for feed in ("user_events_raw", "ad_events_raw"):
        _remove(spark, table_path(lake, "quality", f"quarantine_events/source_table={feed}"), "arrival_date",
                is_erased(F.get_json_object("payload", "$.user_id")))

    left = stored_raw(spark, layers, lake)
    refresh.refresh_dimensions(spark, left, lake)
    for start, end in refresh.date_runs(dates):
        refresh.refresh_facts(spark, left, lake, start, end)
        refresh.refresh_marts(spark, lake, start, end, layers.as_of, run_ts)
    layers = left
    after = count()
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint")


def _remove(spark: SparkSession, path: str, date_col: str, erased: Column) -> None:
    """Rewrite the partitions of ``path`` that hold ``erased`` rows without them."""
    stored = spark.read.parquet(path)
    dates = _days(stored.filter(erased).select(date_col))
    if dates:
        left = stage_columns(spark, stored.filter(F.col(date_col).isin(dates) & ~erased), "left")
        replace_dates(spark, left, path, date_col, dates)


def erase_users(spark: SparkSession, root: str, lake: str | None = None,
                user_ids: Sequence[str] = ("u00000000000", "u00000000001")) -> DataFrame:
    """Remove viewers from every layer of a lake and return the row counts before and after.

    Without ``lake``, a fresh one with its own copy of the raw feeds under ``root`` is made
    first; the given files stay as they are.
    """
    layers = Layers.open(spark, root)
    if lake is None:
        lake = new_lake(spark, "erasure")
        layers = store_raw(spark, layers, lake)
        refresh.build_lake(spark, layers, lake)
    return erase(spark, layers, lake, user_ids)
