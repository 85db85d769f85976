"""Writes, landing, refresh and merge jobs: laws that must hold on stored tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelhouse.functions import ts_lit
from reelhouse.operators.marts import CONTENT_DAILY_KPIS_COLUMNS
from reelhouse.plans import refresh
from reelhouse.plans.layers import FACTS, MARTS, Layers
from reelhouse.sources.feeds import BATCH_FEEDS, FEED_SCHEMAS, read_feed
from reelhouse.sources.ingest import land_batch_feeds
from reelhouse.sources.lake import new_lake, read_table, replace_partitions, table_path
from tests.helpers import event, raw, ts

D = dt.date


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_replace_partitions_clears_emptied_dates(spark):
    path = table_path(new_lake(spark, "test"), "gold", "t")
    old = spark.createDataFrame([(D(2025, 11, d), d) for d in (1, 2, 3)], "kpi_date date, v int")
    old.write.partitionBy("kpi_date").parquet(path)
    new = spark.createDataFrame([(D(2025, 11, 2), 20), (D(2025, 11, 9), 90)], "kpi_date date, v int")
    for _ in range(2):
        emptied = replace_partitions(spark, new, path, "kpi_date", "2025-11-02", "2025-11-03")
        got = sorted(tuple(r) for r in read_table(spark, path, ["kpi_date", "v"]).collect())
        assert got == [(D(2025, 11, 1), 1), (D(2025, 11, 2), 20)]
        assert emptied == [D(2025, 11, 3)]


def test_batch_landing_is_idempotent(spark, smallest):
    bronze = table_path(new_lake(spark, "test-bronze"), "bronze", "")
    run_ts = dt.datetime(2025, 12, 12, tzinfo=dt.timezone.utc)
    first = land_batch_feeds(spark, smallest, bronze, run_ts).groupBy("feed").count()
    second = land_batch_feeds(spark, smallest, bronze, run_ts).groupBy("feed").count()
    want = {f: read_feed(spark, smallest, f).count() for f in BATCH_FEEDS}
    assert {r.feed: r["count"] for r in first.collect()} == want
    assert {r.feed: r["count"] for r in second.collect()} == want


def _cut(spark, root, cutoff):
    full = Layers.open(spark, root)
    return full.with_raw(**{n: df.filter(F.col("ingestion_timestamp") < ts_lit(cutoff))
                            for n, df in full.raw.items()})


def test_rolling_refresh_equals_full_build_in_window(spark, smallest):
    cutoff = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)
    start, end = D(2025, 11, 27), D(2025, 11, 30)
    lake = new_lake(spark, "test-refresh")
    refresh.build_lake(spark, _cut(spark, smallest, cutoff), lake)
    before = read_table(spark, table_path(lake, "gold", "content_daily_kpis"),
                        CONTENT_DAILY_KPIS_COLUMNS)
    outside_before = rows_of(before.filter(~F.col("kpi_date").between(start, end)))
    full = Layers.open(spark, smallest)
    for _ in range(2):
        refresh.refresh_facts(spark, full, lake, start, end)
        refresh.refresh_marts(spark, lake, start, end, end)
        stored = refresh.StoredLayers(spark, lake)
        for name, date_col in FACTS.items():
            in_window = F.col(date_col).between(start, end)
            got = getattr(stored, name).filter(in_window)
            assert rows_of(got) == rows_of(getattr(full, name).filter(in_window)), name
        after = read_table(spark, table_path(lake, "gold", "content_daily_kpis"),
                           CONTENT_DAILY_KPIS_COLUMNS)
        in_window = F.col("kpi_date").between(start, end)
        assert rows_of(after.filter(in_window)) == rows_of(full.content_daily_kpis.filter(in_window))
        assert rows_of(after.filter(~in_window)) == outside_before
        events = read_table(spark, table_path(lake, "silver", "events"), full.events.columns)
        in_window_events = F.col("event_date").between(start, end)
        assert rows_of(events.filter(in_window_events)) == \
            rows_of(full.events.filter(in_window_events))
        audience = stored.mart("audience_daily_engagement")
        want = full.audience_daily_engagement
        assert rows_of(audience.filter(in_window), want.columns) == rows_of(want.filter(in_window))


def test_merge_rows_upserts_with_null_keys(spark):
    cols = "kpi_date date, campaign_id bigint, placement string, ad_format string, v int"
    stored = spark.createDataFrame([(D(2025, 11, 1), None, "p", "f", 1), (D(2025, 11, 1), 2, "p", "f", 1)], cols)
    new = spark.createDataFrame([(D(2025, 11, 1), None, "p", "f", 5), (D(2025, 11, 2), 3, None, "f", 7)], cols)
    merged = refresh.merge_rows(stored, new, ["campaign_id", "placement", "ad_format"])
    want = {(D(2025, 11, 1), None, "p", "f", 5), (D(2025, 11, 1), 2, "p", "f", 1),
            (D(2025, 11, 2), 3, None, "f", 7)}
    assert set(map(tuple, merged.collect())) == want
    twice = refresh.merge_rows(merged, new, ["campaign_id", "placement", "ad_format"])
    assert set(map(tuple, twice.collect())) == want


def _assert_refresh_equals_full_build(spark, layers, before, start, end):
    """Facts and marts refreshed for a window equal those of a full build there."""
    lake = new_lake(spark, "test-window")
    refresh.build_lake(spark, before, lake)
    refresh.refresh_facts(spark, layers, lake, start, end)
    refresh.refresh_marts(spark, lake, start, end, end)
    stored = refresh.StoredLayers(spark, lake)
    for name, date_col in FACTS.items():
        inside = F.col(date_col).between(start, end)
        assert rows_of(getattr(stored, name).filter(inside)) == \
            rows_of(getattr(layers, name).filter(inside)), name
    inside = F.col("kpi_date").between(start, end)
    want = layers.content_daily_kpis
    assert rows_of(stored.mart("content_daily_kpis").filter(inside), want.columns) == rows_of(want.filter(inside))


@pytest.mark.parametrize("start, end", [(D(2025, 11, 20), D(2025, 11, 25)), (D(2025, 11, 3), D(2025, 11, 3))])
def test_refresh_takes_copies_on_other_dates_into_account(spark, odd, start, end):
    cutoff = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)
    _assert_refresh_equals_full_build(spark, Layers.open(spark, odd), _cut(spark, odd, cutoff), start, end)


def _events_only(spark, rows):
    """Layers over made-up client events; every other feed is empty."""
    return Layers(spark, {name: raw(spark, name, rows if name == "user_events_raw" else [])
                          for name in FEED_SCHEMAS})


def test_refresh_moves_events_and_rebuilds_long_sessions(spark):
    moved = [event(event_id="m", session_id="a", event_ts=ts("2025-11-10T10:00:00")),
             event(event_id="m", session_id="a", event_ts=ts("2025-11-18T10:00:00"),
                   ingestion_timestamp=ts("2025-11-18T10:00:05"))]
    long = [event(session_id="long", event_ts=ts(f"2025-11-{day}T12:00:00")) for day in (10, 12, 14)]
    layers = _events_only(spark, moved + long)
    for day in (D(2025, 11, 10), D(2025, 11, 18)):
        _assert_refresh_equals_full_build(spark, layers, _events_only(spark, moved[:1]), day, day)


def test_tables_without_rows_can_be_read(spark):
    lake = new_lake(spark, "test-empty")
    refresh.build_lake(spark, _events_only(spark, []), lake)
    stored = refresh.StoredLayers(spark, lake)
    for name in FACTS:
        assert getattr(stored, name).count() == 0
    for name in MARTS:
        assert stored.mart(name).count() == 0


def test_runs_can_be_repeated(spark, smallest):
    lake, layers = new_lake(spark, "test-repeat"), Layers.open(spark, smallest)
    quarantine = table_path(lake, "quality", "quarantine_events")
    counts = rows_of(refresh.build_lake(spark, layers, lake))
    rejected = rows_of(spark.read.parquet(quarantine), ["source_table", "event_id", "payload"])
    assert rows_of(refresh.build_lake(spark, layers, lake)) == counts
    for _ in range(2):
        first = rows_of(refresh.backfill(spark, layers, lake, "2025-11-20", "2025-11-21"))
        assert rows_of(spark.read.parquet(quarantine), ["source_table", "event_id", "payload"]) == rejected
    assert rows_of(refresh.backfill(spark, layers, lake, "2025-11-20", "2025-11-21")) == first


def test_an_unreadable_dimension_raises_and_stays(spark, smallest):
    lake = new_lake(spark, "test-unreadable")
    path = table_path(lake, "silver", "dim_geo")
    spark.createDataFrame([("not a dimension",)], "other string").write.parquet(path)
    with pytest.raises(AnalysisException):
        refresh.merge_attribute_dims(spark, Layers.open(spark, smallest), lake)
    assert spark.read.parquet(path).columns == ["other"]
