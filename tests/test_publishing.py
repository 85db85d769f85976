"""Marts are published only if they pass their data tests."""

from __future__ import annotations

import datetime as dt

from reelhouse.plans import publishing
from reelhouse.plans.refresh import StoredLayers
from reelhouse.sources.lake import new_lake, overwrite_table, table_path

DAY = dt.date(2025, 11, 10)
SCHEMA = "kpi_date date, query string, searches bigint"


def run(spark, lake, number, discovery, quality_rows):
    """Store two made-up marts as one build and publish them."""
    build = table_path(lake, "builds", str(number))
    frames = {"discovery_daily": spark.createDataFrame(discovery, SCHEMA),
              "qoe_daily_summary": spark.createDataFrame(
                  quality_rows, "kpi_date date, platform string, device_type string, errors bigint")}
    for name, df in frames.items():
        overwrite_table(df, table_path(build, "gold", name), ["kpi_date"])
    stored = StoredLayers(spark, build)
    marts = {name: stored.mart(name) for name in frames}
    at = dt.datetime(2025, 11, 10 + number, tzinfo=dt.timezone.utc)
    return publishing.publish_if_sound(spark, marts, build, lake, DAY, at)


def test_a_failed_mart_keeps_its_published_version(spark):
    lake = new_lake(spark, "publishing-test")
    good = [(DAY, "web", None, 1)]
    runs = [
        run(spark, lake, 1, [(DAY, None, 1), (DAY, None, 2), (None, "a", 1)], good),
        run(spark, lake, 2, [(DAY, None, 1), (DAY, "a", 2)], [*good, (DAY, "web", "tv", 2)]),
        run(spark, lake, 3, [(dt.date(2025, 11, 9), "old", 1)], []),
    ]
    outcomes = [{r.mart: (r.failed_tests, r.published, r.live_rows) for r in each.collect()} for each in runs]
    assert outcomes == [
        {"discovery_daily": (["missing_key", "duplicate_key"], False, 0), "qoe_daily_summary": ([], True, 1)},
        {"discovery_daily": ([], True, 2), "qoe_daily_summary": ([], True, 2)},
        {"discovery_daily": (["stale"], False, 2), "qoe_daily_summary": (["stale"], False, 2)},
    ]
    live = publishing.published_mart(spark, lake, "discovery_daily")
    assert {(r.query, r.searches) for r in live.collect()} == {(None, 1), ("a", 2)}
    metrics = spark.read.parquet(table_path(lake, "quality", "dq_metrics"))
    assert metrics.count() == 3 * 2 * 3
    assert metrics.filter("rule = 'duplicate_key'").agg({"failed_rows": "sum"}).first()[0] == 1
