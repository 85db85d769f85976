"""Invariants over whole tables: unique grains, idempotent dedup, split laws, row counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import facts
from reelhouse.plans import refresh
from reelhouse.plans.layers import Layers

GRAINS = {
    "content_daily_kpis": ["kpi_date", "content_id"],
    "audience_daily_engagement": ["kpi_date", "country", "region", "platform", "device_type"],
    "subscription_daily_summary": ["kpi_date", "plan_name"],
    "ad_daily_yield": ["kpi_date", "campaign_id", "placement", "ad_format"],
    "discovery_daily": ["kpi_date", "query"],
    "qoe_daily_summary": ["kpi_date", "platform", "device_type"],
    "dim_content": ["content_id"],
    "dim_user": ["user_id"],
    "dim_subscription": ["subscription_id"],
    "dim_campaign": ["campaign_id"],
    "dim_geo": ["country", "region"],
    "dim_device": ["device_type", "os", "app_version"],
    "dim_platform": ["platform"],
    "fact_sessions": ["session_id"],
    "fact_ad_events": ["ad_event_id"],
    "fact_payments": ["payment_id"],
    "fact_social_signals": ["signal_id"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(request, spark):
    import os
    return Layers.open(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.mark.parametrize("table", sorted(GRAINS))
def test_tables_are_unique_on_their_grain(layers, table):
    df = getattr(layers, table)
    keys = GRAINS[table]
    assert df.count() == df.select(*keys).distinct().count()


def test_event_ids_are_unique_and_dedup_is_idempotent(layers):
    events = layers.events
    with_id = events.filter(F.col("event_id").isNotNull())
    assert with_id.count() == with_id.select("event_id").distinct().count()
    again = facts.dedup_events(events)
    assert again.count() == events.count()


def test_valid_plus_rejected_is_the_input(layers):
    raw = layers.raw["user_events_raw"]
    assert layers.valid_events.count() + layers.rejected_events.count() == raw.count()


def test_facts_partition_the_deduplicated_events(layers):
    events = layers.events
    playback = layers.fact_playback.count()
    search = layers.fact_search.count()
    qoe_only = events.filter(F.col("event_type").isin("buffer", "error")).count()
    assert playback + search + qoe_only == events.count()


def test_views_keep_every_row(layers):
    assert layers.playback_enriched.count() == layers.fact_playback.count()
    assert layers.sessions_enriched.count() == layers.fact_sessions.count()


def test_marts_reconcile_with_facts(layers):
    rec = refresh.reconcile(layers, "2025-10-01", "2025-12-31")
    assert rec.filter(~F.col("matches")).count() == 0
