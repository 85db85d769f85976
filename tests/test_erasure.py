"""After an erasure the lake is what a full build gives from the rows left."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans import erasure, refresh
from reelhouse.plans.layers import FACTS, Layers
from reelhouse.sources.lake import new_lake, read_table, table_path
from tests.test_lake_jobs import rows_of


def test_erased_viewers_leave_no_trace(spark, odd):
    lake = new_lake(spark, "test-erasure")
    given = Layers.open(spark, odd)
    layers = erasure.store_raw(spark, given, lake)
    refresh.build_lake(spark, layers, lake)
    quarantined = given.raw["user_events_raw"].filter("trim(watch_time_sec) = '-1'").select(F.trim("user_id")).first()[0]
    ids = ["u00000000000", quarantined]
    gone = F.coalesce(F.trim("user_id").isin(ids), F.lit(False))
    left = given.with_raw(**{feed: given.raw[feed].filter(~gone) for feed in erasure.USER_FEEDS})

    counts = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase(spark, layers, lake, ids).collect()}
    assert set(counts) == {*erasure.USER_FEEDS, *erasure.USER_TABLES}
    for feed in erasure.USER_FEEDS:
        assert counts[feed] == (given.raw[feed].count(), left.raw[feed].count())
    for name in [*erasure.USER_TABLES, "events"]:
        want = getattr(left, name)
        got = read_table(spark, table_path(lake, "silver", name), want.columns)
        assert rows_of(got) == rows_of(want), name
    assert all(counts[name][1] == getattr(left, name).count() for name in FACTS if name in counts)
    payloads = spark.read.parquet(table_path(lake, "quality", "quarantine_events"))
    assert payloads.filter(F.trim(F.get_json_object("payload", "$.user_id")).isin(ids)).count() == 0
    mart = left.content_daily_kpis
    assert rows_of(read_table(spark, table_path(lake, "gold", "content_daily_kpis"), mart.columns)) == rows_of(mart)

    again = erasure.erase(spark, layers, lake, [*ids, "nobody"]).collect()
    assert all(r.rows_before == r.rows_after == counts[r.table_name][1] for r in again)


def test_snapshots_are_stored_in_few_files(spark, smallest):
    lake = new_lake(spark, "test-snapshots")
    given = Layers.open(spark, smallest)
    profiles = spark.range(4000).selectExpr("concat('u', id) as user_id",
                                            "timestamp_seconds(1700000000 + id * 7919 % 4000 * 8640) as ingestion_timestamp")
    profiles = given.raw["user_profile_raw"].limit(0).unionByName(profiles, allowMissingColumns=True)
    stored = erasure.store_raw(spark, given.with_raw(user_profile_raw=profiles.repartition(4)), lake).raw["user_profile_raw"]
    assert rows_of(stored) == rows_of(profiles)
    assert len(stored.inputFiles()) <= 15  # 400 days in 14 months, and the empty partition
