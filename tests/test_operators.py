"""Hand-computed cases for the cleaning, dedup, dimension, fact, mart and view operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import local_date, utc_date
from reelhouse.operators import analyses, dedup, dimensions, facts, marts, quality, views
from reelhouse.plans.layers import Layers
from tests.helpers import event, raw, ts

D = dt.date


def test_utc_and_local_dates(spark):
    df = spark.createDataFrame([(ts("2024-01-02T01:00:00"),)], "t timestamp")
    row = df.select(utc_date("t").alias("u"), local_date("t", "America/New_York").alias("ny")).first()
    assert row.u == D(2024, 1, 2)
    assert row.ny == D(2024, 1, 1)


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2025-11-30T23:30:00"),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == D(2025, 11, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dedup_with_fallback_key(spark):
    rows = [("a", "x", 1), ("a", "x", 2), (None, "y", 1), (None, "y", 1), (None, "z", 1)]
    df = spark.createDataFrame(rows, "id string, k string, v int")
    out = dedup.dedup_with_fallback(df, "id", ["k"], [F.col("v").desc()])
    assert out.count() == 3
    assert out.filter("id = 'a'").first().v == 2


def test_geo_keys_tell_missing_sides_apart(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "country string, region string")
    keys = [r.geo_key for r in dimensions.dim_geo(df).collect()]
    assert len(set(keys)) == 2


def test_dim_content_takes_latest_version_whole(spark):
    rows = [
        {"content_id": " c1 ", "title": "Old", "genre": "Drama", "updated_at": ts("2025-01-01"),
         "ingestion_timestamp": ts("2025-01-02")},
        {"content_id": "c1", "title": " New ", "genre": None, "updated_at": ts("2025-02-01"),
         "ingestion_timestamp": ts("2025-02-02")},
        {"content_id": "c2", "title": "  ", "genre": "  COMEDY ", "updated_at": ts("2025-01-01"),
         "ingestion_timestamp": ts("2025-01-02")},
    ]
    out = {r.content_id: r for r in dimensions.dim_content(raw(spark, "content_raw", rows)).collect()}
    assert out["c1"].title == "New" and out["c1"].genre is None
    assert out["c2"].title is None and out["c2"].genre == "comedy"


def test_scd1_merge_never_lets_an_older_change_win(spark):
    def profile(uid, country, updated, ingested):
        return {"user_id": uid, "country": country, "updated_at": ts(updated),
                "ingestion_timestamp": ts(ingested), "signup_ts": ts("2024-01-01")}
    stored = dimensions.dim_user(raw(spark, "user_profile_raw", [
        profile("u1", "Spain", "2025-11-10", "2025-11-10"),
        profile("u2", "France", "2025-11-01", "2025-11-01")]))
    changes = raw(spark, "user_profile_raw", [
        profile("u1", "Chile", "2025-11-05", "2025-11-20"),
        profile("u2", "Italy", "2025-11-12", "2025-11-20"),
        profile("u3", "Peru", "2025-11-12", "2025-11-20")])
    merged = dimensions.merge_dim_user(stored, changes)
    got = {r.user_id: r.country for r in merged.collect()}
    assert got == {"u1": "spain", "u2": "italy", "u3": "peru"}
    again = dimensions.merge_dim_user(merged, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_quarantine_reasons_and_split_law(spark):
    rows = [event(), event(event_ts=None, user_id=" "), event(event_type="seek"),
            event(watch_time_sec="n/a"), event(watch_time_sec=" 42 "), event(watch_time_sec="-1"),
            event(event_type=None), event(event_type=" PLAY ", watch_time_sec="")]
    df = raw(spark, "user_events_raw", rows)
    valid, rejected = quality.split_valid(df, quality.user_event_rules())
    assert valid.count() + rejected.count() == df.count()
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    assert reasons == sorted([("missing_event_ts", "missing_user_id"), ("bad_event_type",),
                              ("bad_watch_time",), ("bad_watch_time",), ("bad_event_type",)])


def test_session_crossing_midnight_belongs_to_its_first_day(spark):
    rows = [event(event_ts=ts("2025-11-10T23:50:00"), session_id="s9"),
            event(event_ts=ts("2025-11-11T00:10:00"), session_id="s9")]
    events = facts.silver_events(raw(spark, "user_events_raw", rows))
    s = facts.fact_sessions(events).first()
    assert (s.session_date, s.total_events) == (D(2025, 11, 10), 2)


def test_content_measures(spark):
    rows = [event(watch_time_sec="10"), event(watch_time_sec=None),
            event(event_type="complete", watch_time_sec="20")]
    layers = Layers(spark, {
        "user_events_raw": raw(spark, "user_events_raw", rows),
        "ad_events_raw": raw(spark, "ad_events_raw", []),
        "social_signals_raw": raw(spark, "social_signals_raw", []),
        "content_raw": raw(spark, "content_raw", []),
    })
    r = layers.content_daily_kpis.first()
    assert (r.views, r.unique_viewers, r.watch_time_sec, r.completion_rate) == (2, 1, 30, 0.5)
    assert r.ad_revenue_usd == Decimal("0") and r.sentiment_avg is None and r.ctr is None


def test_ad_yield_ratios(spark):
    rows = [{"ad_event_id": f"a{i}", "event_type": "impression", "event_ts": ts("2025-11-10"),
             "campaign_id": 1, "revenue_usd": Decimal("0.005"),
             "ingestion_timestamp": ts("2025-11-10")} for i in range(4)]
    fact = facts.fact_ad_events(raw(spark, "ad_events_raw", rows))
    r = views.kpi_ad_daily(marts.ad_daily_yield(fact)).first()
    assert (r.ctr, r.rpm, r.revenue_per_click) == (0.0, 5.0, None)


def test_latest_ad_delivery_wins(spark):
    rows = [{"ad_event_id": "a1", "event_type": "Click ", "event_ts": ts("2025-11-10"),
             "revenue_usd": Decimal("1"), "ingestion_timestamp": ts("2025-11-10")},
            {"ad_event_id": " a1", "event_type": "click", "event_ts": ts("2025-11-10"),
             "revenue_usd": Decimal("2"), "ingestion_timestamp": ts("2025-11-11")}]
    r = facts.fact_ad_events(raw(spark, "ad_events_raw", rows)).first()
    assert (r.ad_event_id, r.event_type, r.revenue_usd) == ("a1", "click", Decimal("2.000000"))


def _sessions(spark, rows):
    schema = ("session_id string, user_id string, session_date date, total_events bigint, "
              "total_watch_time_sec bigint, country string, region string, platform string, "
              "device_type string")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("scope,expected", [("segment", [2 / 3, 0.0]), ("day", [2 / 3, 2.0])])
def test_bounce_rate_scopes(spark, scope, expected):
    day = D(2025, 11, 10)
    rows = [("a1", "u1", day, 5, 0, "es", "eu", "web", "tv")]
    rows += [(f"b{i}", "u2", day, 1 if i < 2 else 4, 0, "es", "eu", "ios", "phone") for i in range(3)]
    se = _sessions(spark, rows)
    mart = marts.audience_daily_engagement(se)
    out = views.kpi_audience_daily(mart, se, bounce_scope=scope).orderBy("platform").collect()
    assert [r.bounce_rate for r in out] == pytest.approx(expected)


def test_engagement_score(spark):
    df = spark.createDataFrame([(10, 5, None, 2)],
                               "views bigint, unique_viewers bigint, likes bigint, shares bigint")
    df = df.withColumn("ingestion_timestamp", F.current_timestamp())
    assert views.kpi_content_daily(df).first().engagement_score == pytest.approx(4.9)


def test_subscription_view(spark):
    df = spark.createDataFrame([(D(2025, 11, 30), "basic", 0, 1, 2)],
                               "kpi_date date, plan_name string, active_subscriptions bigint, "
                               "new_subscriptions bigint, cancellations bigint")
    df = df.withColumn("ingestion_timestamp", F.current_timestamp())
    r = views.kpi_subscription_daily(df).first()
    assert (r.net_subscriber_change, r.churn_rate) == (-1, None)


def test_returning_users(spark):
    rows = [("a", D(2025, 11, 1)), ("a", D(2025, 11, 8)), ("b", D(2025, 11, 1)), ("b", D(2025, 11, 9))]
    sessions = spark.createDataFrame(rows, "user_id string, session_date date")
    out = {r.kpi_date: r.returning_users_7d for r in views.returning_users_daily(sessions).collect()}
    assert out[D(2025, 11, 8)] == 1 and out[D(2025, 11, 9)] == 0


def test_top_content_window_has_eight_dates(spark):
    as_of = D(2025, 11, 30)
    rows = [(as_of - dt.timedelta(days=d), "c1", None, None, 1.0) for d in (8, 7, 0)]
    df = spark.createDataFrame(rows, "kpi_date date, content_id string, genre string, "
                                     "content_type string, engagement_score double")
    assert analyses.top_content(df, as_of).first().score == 2.0


def test_dau_by_platform_sums_segments(spark):
    day = D(2025, 11, 30)
    df = spark.createDataFrame([(day, "web", 1), (day, "web", 1)],
                               "kpi_date date, platform string, dau bigint")
    assert analyses.dau_by_platform(df, day).first().dau == 2


def test_worst_zero_result_threshold_is_inclusive(spark):
    y = D(2025, 11, 29)
    df = spark.createDataFrame([(y, "q99", 99, 0, 1.0), (y, "q100", 100, 0, 1.0)],
                               "kpi_date date, query string, searches bigint, clickthroughs bigint, "
                               "zero_result_rate double")
    assert [r.query for r in analyses.worst_zero_result_queries(df, D(2025, 11, 30)).collect()] == ["q100"]


def test_placement_rpm_is_a_ratio_of_sums(spark):
    day = D(2025, 11, 30)
    df = spark.createDataFrame([(day, "pre", "v", Decimal("1"), 100), (day, "pre", "v", Decimal("1"), 900)],
                               "kpi_date date, placement string, ad_format string, "
                               "revenue_usd decimal(28,6), impressions bigint")
    assert analyses.placement_rpm(df, day).first().rpm == pytest.approx(2.0)


def test_power_users_keep_ties(spark):
    day = D(2025, 11, 30)
    df = spark.createDataFrame([(f"u{i}", day, 100) for i in range(50)],
                               "user_id string, session_date date, total_watch_time_sec bigint")
    assert analyses.power_users(df, day).count() == 50
    assert analyses.power_users(df, day, exact=True).count() == 50
    assert analyses.power_users(df.filter("false"), day, exact=True).isEmpty()


@pytest.mark.parametrize("values", [[7], [0, 1], [-2 ** 63, 2 ** 63 - 1, 5], [3] * 9 + [4],
                                    [n * n % 9973 for n in range(3000)]])
def test_exact_percentile_equals_a_sort(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
    for p in (0, 0.29, 0.99):
        reached = [v for v in sorted(values) if sum(w <= v for w in values) >= p * len(values) - 1e-9]
        assert analyses.exact_percentile(df, "v", p) == reached[0], p
    assert analyses.exact_percentile(df.filter("v is null"), "v", 0.5) is None


def test_search_funnel_days(spark):
    d1, d2 = D(2025, 11, 29), D(2025, 11, 30)
    search = spark.createDataFrame([(d1, "c1"), (d1, None)], "event_date date, clicked_content_id string")
    plays = spark.createDataFrame([(d2, "play")], "event_date date, event_type string")
    out = analyses.search_funnel(search, plays, d2).collect()
    assert [(r.d, r.searches, r.clickthroughs, r.plays) for r in out] == [(d1, 2, 1, None)]


def test_subscription_history_counts_from_dates(spark):
    rows = [(1, "basic", "active", D(2025, 10, 1), None), (2, "basic", "cancelled", D(2025, 11, 2), D(2025, 11, 4)),
            (3, None, "active", D(2025, 11, 3), None), (4, "basic", "active", None, None)]
    subs = spark.createDataFrame(rows, "subscription_id bigint, plan_name string, status string, "
                                       "start_date date, end_date date")
    out = {(r.kpi_date, r.plan_name): (r.active_subscriptions, r.new_subscriptions, r.cancellations)
           for r in marts.subscription_daily_history(subs, D(2025, 11, 1), D(2025, 11, 5)).collect()}
    assert len(out) == 10
    assert out[(D(2025, 11, 1), "basic")] == (1, 0, 0)
    assert out[(D(2025, 11, 2), "basic")] == (2, 1, 0)
    assert out[(D(2025, 11, 4), "basic")] == (1, 0, 1)
    assert out[(D(2025, 11, 3), None)] == (1, 1, 0)
