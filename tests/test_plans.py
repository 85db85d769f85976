"""Physical plans: no Python evaluation, no cartesian products, filters reach the scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, quality, refresh, reports, tables
from reelhouse.plans.layers import Layers
from reelhouse.sources.lake import new_lake, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["top_content_by_engagement", "dau_by_platform", "worst_zero_result_queries",
           "placement_rpm", "genre_completion_rate", "returning_user_trend", "power_users",
           "search_funnel", "executive_cards", "content_matrix", "country_activity"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, smallest, name):
    text = plan_text(getattr(reports, name)(spark, smallest))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in text, node


@pytest.mark.parametrize("job", [tables.sessions_by_inactivity_gap, quality.check_unique_ids,
                                 quality.alert_dq_spike, quality.stream_lag])
def test_other_jobs_have_no_python_or_cartesian_nodes(spark, smallest, job):
    text = plan_text(job(spark, smallest))
    assert "CartesianProduct" not in text and "EvalPython" not in text


def test_refresh_finds_the_ids_of_its_window_in_a_narrow_bounded_scan(spark, smallest):
    # The bounds choose ids only: all copies of an event are read, whatever their dates.
    window = refresh.events_for_dates(Layers.open(spark, smallest), dt.date(2025, 11, 27),
                                      dt.date(2025, 11, 30))
    text = plan_text(window.fact_playback)
    scans = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(event_ts" in scan and "LessThan(event_ts" in scan
               and "ReadSchema: struct<session_id:string,event_ts:timestamp>" in scan for scan in scans)


def test_refresh_exchanges_ids_but_not_whole_raw_rows(spark, smallest, monkeypatch):
    monkeypatch.setattr(refresh, "stage_columns", lambda spark, df, purpose: F.broadcast(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # as if the tables were large
    try:
        window = refresh.events_for_dates(Layers.open(spark, smallest), dt.date(2025, 11, 27), dt.date(2025, 11, 30))
        text = plan_text(window.raw["user_events_raw"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    first = next(line for line in text.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in first
    for i, line in enumerate(lines := text.splitlines()):
        if "Exchange hashpartitioning" in line:
            assert "props#" not in lines[i + 1]


def test_stored_mart_reads_prune_partitions_and_columns(spark, smallest):
    lake = new_lake(spark, "test-plan")
    tables.ad_daily_yield(spark, smallest, lake=lake)
    stored = refresh.StoredLayers(spark, lake).mart("ad_daily_yield")
    from reelhouse.operators import analyses
    text = plan_text(analyses.placement_rpm(stored, "2025-11-30", 14))
    assert "PartitionFilters: [isnotnull(kpi_date" in text
    assert "ReadSchema: struct<placement:string,ad_format:string,impressions:bigint,revenue_usd:decimal(28,6)>" in text


def test_power_user_cutoff_is_a_scalar_subquery(spark, smallest):
    text = plan_text(reports.power_users(spark, smallest))
    assert "Subquery" in text and "Join" not in text


def test_repeated_deliveries_are_cut_before_the_shuffle(spark, smallest):
    lines = plan_text(Layers.open(spark, smallest).events).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(event_id" in line)
    partial = next(i for i, line in enumerate(lines)
                   if "WindowGroupLimit" in line and line.rstrip().endswith("Partial"))
    assert exchange < partial


def test_sessions_aggregate_partially_before_the_shuffle(spark, smallest):
    text = plan_text(Layers.open(spark, smallest).fact_sessions)
    assert text.count("Aggregate") >= 2


def test_replayed_payloads_come_from_the_stored_events(spark, smallest):
    text = plan_text(jobs.replay_schema_drift(spark, smallest))
    assert "silver/events" in text and "Window" not in text
