"""Deduplication against a brute-force pick of the surviving copy on random deliveries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.facts import dedup_events, dedup_whole_events, standardize_events
from reelhouse.sources.feeds import USER_EVENTS_RAW
from reelhouse.sources.lake import new_lake

BASE = dt.datetime(2025, 11, 10, tzinfo=dt.timezone.utc)

delivery = st.fixed_dictionaries({
    "event_id": st.sampled_from([None, "", " e1", "e1", "e2", "e3 "]),
    "user_id": st.sampled_from(["u1", "u2"]),
    "session_id": st.sampled_from([None, "s1"]),
    "content_id": st.sampled_from([None, "c1"]),
    "event_type": st.sampled_from(["play", " PLAY", "pause"]),
    "event_ts": st.integers(0, 2).map(lambda m: BASE + dt.timedelta(minutes=m)),
    "watch_time_sec": st.sampled_from([None, "5", "7"]),
    "ingestion_timestamp": st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h)),
    "source_file": st.sampled_from(["a", "b"]),
})


def key(row):
    eid = (row["event_id"] or "").strip() or None
    if eid is not None:
        return ("id", eid)
    return ("fb", row["user_id"], row["session_id"], row["content_id"],
            row["event_type"].strip().lower(), row["event_ts"])


def brute_force(rows):
    """Latest (ingestion_timestamp, source_file) per event key."""
    best = {}
    for r in rows:
        k = key(r)
        rank = (r["ingestion_timestamp"], r["source_file"])
        best[k] = max(best.get(k, rank), rank)
    return best


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=12))
def test_one_survivor_per_event_with_the_latest_delivery(spark, rows):
    names = [f.name for f in USER_EVENTS_RAW.fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], USER_EVENTS_RAW)
    out = dedup_events(standardize_events(df)).collect()
    want = brute_force(rows)
    assert len(out) == len(want)
    for r in out:
        k = ("id", r.event_id) if r.event_id else (
            "fb", r.user_id, r.session_id, r.content_id, r.event_type,
            r.event_ts.replace(tzinfo=dt.timezone.utc) if r.event_ts.tzinfo is None else r.event_ts)
        ing = r.ingestion_timestamp
        ing = ing.replace(tzinfo=dt.timezone.utc) if ing.tzinfo is None else ing
        assert (ing, r.source_file) == want[k]


def test_events_without_copies_stay_in_their_task(spark):
    """Four files of one day each, with a few copies on the last day, give hardly more files than days."""
    days = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id % 50 = 7, null, concat('e', id)) as event_id", "concat('u', id) as user_id", "'play' as event_type",
        "timestamp_seconds(1762000000 + id div 1000 * 86400) as event_ts",
        "timestamp_seconds(1762000100 + id div 1000 * 86400) as ingestion_timestamp", "'a' as source_file")
    resent = days.filter("user_id like '%99'").withColumn("source_file", F.lit("b"))
    rows = spark.createDataFrame([], USER_EVENTS_RAW).unionByName(days.unionByName(resent), allowMissingColumns=True)
    events = standardize_events(rows)
    path = new_lake(spark, "test-whole-events")
    dedup_whole_events(events).write.partitionBy("event_date").parquet(path)
    stored = spark.read.parquet(path)
    want = dedup_events(events).select(*stored.columns)
    assert stored.count() == 4000
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
    in_place = stored.filter("user_id not like '%99'").select("event_date", F.input_file_name()).distinct()
    assert in_place.count() == 4
