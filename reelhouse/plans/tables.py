"""Jobs that build and publish one silver or gold table from the raw feeds.

Each job builds its table, writes it to a lake folder with the layout the
table is stored in (date-partitioned facts and marts, whole-table
dimensions) and returns the stored table.  ``lake`` defaults to a fresh
folder under the shared workspace (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import as_date, date_lit, utc_date
from reelhouse.operators import audience_value, dimensions, facts, marts, views
from reelhouse.operators.quality import quarantine_records, rule_counts, user_event_rules
from reelhouse.plans.common import publish, store_quarantine
from reelhouse.plans.layers import RUN_TS, Layers
from reelhouse.sources.feeds import read_feed
from reelhouse.sources.lake import new_lake, read_table, replace_partitions, table_path


# --- dimensions (replaced whole) ---------------------------------------------------

def dim_content(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current content dimension from the versioned catalog export."""
    return publish(spark, Layers.open(spark, root).dim_content, "dim_content", "silver", lake=lake)


def dim_user(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current viewer dimension from the versioned profile exports."""
    return publish(spark, Layers.open(spark, root).dim_user, "dim_user", "silver", lake=lake)


def dim_subscription(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current subscription dimension."""
    return publish(spark, Layers.open(spark, root).dim_subscription, "dim_subscription", "silver",
                   lake=lake)


def dim_campaign(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current ad campaign dimension."""
    return publish(spark, Layers.open(spark, root).dim_campaign, "dim_campaign", "silver",
                   lake=lake)


def dim_device(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Device combinations seen in valid events, with their surrogate keys."""
    return publish(spark, Layers.open(spark, root).dim_device, "dim_device", "silver", lake=lake)


def dim_geo(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Country and region pairs seen in valid events, with their surrogate keys."""
    return publish(spark, Layers.open(spark, root).dim_geo, "dim_geo", "silver", lake=lake)


def dim_platform(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Client platforms seen in valid events, with their surrogate keys."""
    return publish(spark, Layers.open(spark, root).dim_platform, "dim_platform", "silver",
                   lake=lake)


# --- quality -----------------------------------------------------------------------

def quarantine_user_events(spark: SparkSession, root: str, lake: str | None = None,
                           run_ts=RUN_TS) -> DataFrame:
    """Raw client events failing a rule, with their reasons, stored in quarantine.

    The checked and failed counts per rule of the same run are stored in
    ``dq_metrics``; only rows passing every rule reach the event facts.
    """
    lake = lake or new_lake(spark, "quarantine")
    layers = Layers.open(spark, root)
    counts = rule_counts(layers.raw["user_events_raw"], "user_events_raw", user_event_rules(),
                         run_ts)
    publish(spark, counts, "dq_metrics", "quality", lake=lake, run_ts=run_ts)
    records = quarantine_records(layers.rejected_events, "user_events_raw", "event_id")
    return store_quarantine(records, lake, feeds=["user_events_raw"]).filter("source_table = 'user_events_raw'")


# --- facts (partitioned by their date) -----------------------------------------------

def _fact(spark: SparkSession, root: str, name: str, date_col: str, lake: str | None):
    df = getattr(Layers.open(spark, root), name)
    return publish(spark, df, name, "silver", partition_by=[date_col], lake=lake)


def fact_playback(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Deduplicated playback events."""
    return _fact(spark, root, "fact_playback", "event_date", lake)


def fact_sessions(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One row per client session."""
    return _fact(spark, root, "fact_sessions", "session_date", lake)


def fact_search(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Deduplicated search events."""
    return _fact(spark, root, "fact_search", "event_date", lake)


def fact_qoe(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Errors and buffering events."""
    return _fact(spark, root, "fact_qoe", "event_date", lake)


def fact_ad_events(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Validated ad impressions and clicks; rejected rows go to quarantine with reasons."""
    lake = lake or new_lake(spark, "fact_ad_events")
    layers = Layers.open(spark, root)
    _, rejected = facts.split_ad_events(layers.raw["ad_events_raw"])
    store_quarantine(quarantine_records(rejected, "ad_events_raw", "ad_event_id"), lake, feeds=["ad_events_raw"])
    return publish(spark, layers.fact_ad_events, "fact_ad_events", "silver",
                   partition_by=["event_date"], lake=lake)


def fact_payments(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One row per payment with its latest status."""
    return _fact(spark, root, "fact_payments", "event_date", lake)


def fact_social_signals(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One row per scored social post."""
    return _fact(spark, root, "fact_social_signals", "event_date", lake)


def sessions_by_inactivity_gap(spark: SparkSession, root: str, gap_minutes: int = 30
                               ) -> DataFrame:
    """Sessions from each user's event times with an inactivity gap."""
    return facts.sessions_by_gap(Layers.open(spark, root).events, gap_minutes * 60)


def dim_date(spark: SparkSession, root: str, fiscal_start_month: int = 1,
             holidays: tuple[str, ...] = ()) -> DataFrame:
    """Calendar spanning the event dates of the valid client events, with fiscal
    periods and caller-supplied holidays, for joining on ``kpi_date``."""
    dates = Layers.open(spark, root).valid_events.select(utc_date("event_ts").alias("event_date"))
    return dimensions.dim_date(dates, "event_date", fiscal_start_month, holidays)


# --- marts (partitioned by kpi_date) -------------------------------------------------

def _mart(spark: SparkSession, layers: Layers, name: str, lake: str | None) -> DataFrame:
    return publish(spark, getattr(layers, name), name, "gold", partition_by=["kpi_date"], lake=lake)


def content_daily_kpis(spark: SparkSession, root: str, run_ts=RUN_TS, lake: str | None = None
                       ) -> DataFrame:
    """Daily per-title mart."""
    return _mart(spark, Layers.open(spark, root, run_ts=run_ts), "content_daily_kpis", lake)


def audience_daily_engagement(spark: SparkSession, root: str, run_ts=RUN_TS,
                              lake: str | None = None) -> DataFrame:
    """Daily audience mart."""
    return _mart(spark, Layers.open(spark, root, run_ts=run_ts), "audience_daily_engagement", lake)


def subscription_daily_summary(spark: SparkSession, root: str, as_of="2025-11-30",
                               run_ts=RUN_TS, lake: str | None = None) -> DataFrame:
    """Subscription snapshot mart for ``as_of``: replaces that one date partition
    of the stored mart and returns the partition."""
    layers = Layers.open(spark, root, run_ts=run_ts, as_of=as_date(as_of))
    path = table_path(lake or new_lake(spark, "subscriptions"), "gold",
                      "subscription_daily_summary")
    df = layers.subscription_daily_summary
    replace_partitions(spark, df, path, "kpi_date", as_of, as_of)
    return read_table(spark, path, df.columns).filter(F.col("kpi_date") == date_lit(as_of))


def ad_daily_yield(spark: SparkSession, root: str, run_ts=RUN_TS, lake: str | None = None
                   ) -> DataFrame:
    """Daily ad yield mart."""
    return _mart(spark, Layers.open(spark, root, run_ts=run_ts), "ad_daily_yield", lake)


def discovery_daily(spark: SparkSession, root: str, run_ts=RUN_TS, lake: str | None = None
                    ) -> DataFrame:
    """Daily search mart."""
    return _mart(spark, Layers.open(spark, root, run_ts=run_ts), "discovery_daily", lake)


def qoe_daily_summary(spark: SparkSession, root: str, run_ts=RUN_TS, lake: str | None = None
                      ) -> DataFrame:
    """Daily playback-quality mart."""
    return _mart(spark, Layers.open(spark, root, run_ts=run_ts), "qoe_daily_summary", lake)


def subscription_daily_history(spark: SparkSession, root: str, start="2025-11-01",
                               end="2025-11-30") -> DataFrame:
    """Active, new and cancelled subscriptions per plan for every date in a range."""
    return marts.subscription_daily_history(Layers.open(spark, root).dim_subscription, start, end)


def qualified_views_daily(spark: SparkSession, root: str, min_watch_sec: int = 10) -> DataFrame:
    """Plays and plays watched at least ``min_watch_sec`` per title and date."""
    return marts.qualified_views_daily(Layers.open(spark, root).fact_playback, min_watch_sec)


def retention_cohorts(spark: SparkSession, root: str, origin="2025-11-01", period_days: int = 7
                      ) -> DataFrame:
    """Retention of users grouped by the period of their first session."""
    return marts.retention_cohorts(Layers.open(spark, root).fact_sessions, origin, period_days)


def payment_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payments, paying users and amounts per date, currency and status."""
    return marts.payment_daily_summary(Layers.open(spark, root).fact_payments)


def content_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Scored posts, mentions and mean sentiment per date and title."""
    layers = Layers.open(spark, root)
    return marts.content_sentiment_daily(layers.fact_social_signals, layers.dim_content)


def qoe_error_codes(spark: SparkSession, root: str) -> DataFrame:
    """Error events and affected users per date, error code, platform and device."""
    return marts.qoe_error_codes(Layers.open(spark, root).fact_qoe)


def campaign_pacing(spark: SparkSession, root: str, as_of="2025-11-30") -> DataFrame:
    """Campaign spend to date against budget and flight progress."""
    layers = Layers.open(spark, root)
    return marts.campaign_pacing(layers.fact_ad_events, layers.dim_campaign, as_of)


def search_outcomes_daily(spark: SparkSession, root: str, window_minutes: int = 30) -> DataFrame:
    """Searches per date and query by what followed: a play, a click, or neither."""
    layers = Layers.open(spark, root)
    return marts.search_outcomes_daily(layers.fact_search, layers.fact_playback,
                                       read_feed(spark, root, "search_results_raw"), window_minutes)


def subscription_churn_cohorts(spark: SparkSession, root: str, as_of="2025-11-30") -> DataFrame:
    """Monthly churn of the subscriptions started in the same month, per plan."""
    return marts.subscription_churn_cohorts(Layers.open(spark, root).dim_subscription, as_of)


def viewer_value(spark: SparkSession, root: str) -> DataFrame:
    """Payments and ad revenue of every viewer in US dollars."""
    layers = Layers.open(spark, root)
    return audience_value.viewer_value(layers.fact_payments, layers.fact_ad_events, layers.dim_user,
                                       read_feed(spark, root, "fx_rates_raw"))


def campaign_reach_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many viewers each campaign reached, by how often they saw it."""
    return audience_value.campaign_reach_frequency(Layers.open(spark, root).fact_ad_events)


def peak_concurrent_streams(spark: SparkSession, root: str) -> DataFrame:
    """The most streams open at the same moment, per date and title."""
    return audience_value.peak_concurrent_streams(Layers.open(spark, root).fact_playback)


# --- views ---------------------------------------------------------------------------

def _view(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    df = getattr(layers, name)
    df.createOrReplaceTempView(name)
    return df


def kpi_content_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per-title mart plus engagement score, published as a named view."""
    return _view(spark, Layers.open(spark, root), "kpi_content_daily")


def kpi_audience_daily(spark: SparkSession, root: str, bounce_max_events: int = 1,
                       bounce_scope: str = "segment") -> DataFrame:
    """Audience mart plus sessions per user and bounces, published as a named view."""
    layers = Layers.open(spark, root)
    df = views.kpi_audience_daily(layers.audience_daily_engagement, layers.sessions_enriched,
                                  bounce_max_events, bounce_scope)
    df.createOrReplaceTempView("kpi_audience_daily")
    return df


def kpi_discovery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Search mart plus no-click rate, published as a named view."""
    return _view(spark, Layers.open(spark, root), "kpi_discovery_daily")


def kpi_ad_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ad yield mart plus revenue per click, published as a named view."""
    return _view(spark, Layers.open(spark, root), "kpi_ad_daily")


def kpi_subscription_daily(spark: SparkSession, root: str) -> DataFrame:
    """Subscription mart plus net change and churn, published as a named view."""
    return _view(spark, Layers.open(spark, root), "kpi_subscription_daily")


def returning_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily active and returning users, published as a named view."""
    return _view(spark, Layers.open(spark, root), "returning_users_daily")


def playback_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Playback events with title and viewer attributes, published as a named view."""
    return _view(spark, Layers.open(spark, root), "playback_enriched")


def sessions_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with geography, device and platform attributes, published as a named view."""
    return _view(spark, Layers.open(spark, root), "sessions_enriched")
