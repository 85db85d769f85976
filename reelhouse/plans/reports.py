"""Analyst queries and dashboard datasets over a folder of raw feeds.

Each job takes ``(spark, root)`` plus its parameters and returns the report
DataFrame.  ``root`` is a folder of raw feeds, from which the needed layers are
built, or opened layers: ``refresh.StoredMarts(spark, lake)`` reports on a stored lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions import as_date
from reelhouse.operators import analyses, dashboards, related, search_titles, views
from reelhouse.plans.layers import Layers


def top_content_by_engagement(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 7,
                              k: int = 10) -> DataFrame:
    """Top titles by summed daily engagement score over the last ``days`` days."""
    return analyses.top_content(Layers.open(spark, root).kpi_content_daily, as_of, days, k)


def dau_by_platform(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 30
                    ) -> DataFrame:
    """Daily active users per platform, summed over audience segments."""
    return analyses.dau_by_platform(Layers.open(spark, root).audience_daily_engagement, as_of, days)


def worst_zero_result_queries(spark: SparkSession, root: str | Layers, as_of="2025-11-30",
                              min_searches: int = 100, k: int = 50) -> DataFrame:
    """Yesterday's busiest queries with the highest no-click rate."""
    return analyses.worst_zero_result_queries(Layers.open(spark, root).kpi_discovery_daily,
                                              as_of, min_searches, k)


def placement_rpm(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 14) -> DataFrame:
    """Revenue, impressions and RPM per placement and format."""
    return analyses.placement_rpm(Layers.open(spark, root).ad_daily_yield, as_of, days)


def genre_completion_rate(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 7
                          ) -> DataFrame:
    """Completion rate per genre as summed completions over summed views."""
    return analyses.genre_completion(Layers.open(spark, root).content_daily_kpis, as_of, days)


def returning_user_trend(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 30,
                         lookback: int = 7) -> DataFrame:
    """Daily returning-user rate over the last ``days`` days.

    Sessions are read from ``lookback`` days before the window so the first
    days of the window see their full lookback.
    """
    sessions = analyses.sessions_since(Layers.open(spark, root).fact_sessions, as_of, days, lookback)
    return analyses.returning_user_trend(views.returning_users_daily(sessions, lookback), as_of, days)


def power_users(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 30,
                p: float = 0.99, exact: bool = False) -> DataFrame:
    """Users whose watch time reaches the ``p`` percentile, approximate unless ``exact``."""
    return analyses.power_users(Layers.open(spark, root).fact_sessions, as_of, days, p, exact=exact)


def search_funnel(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 7) -> DataFrame:
    """Daily search -> clickthrough -> play funnel."""
    layers = Layers.open(spark, root)
    return analyses.search_funnel(layers.fact_search, layers.fact_playback, as_of, days)


def views_by_local_date(spark: SparkSession, root: str | Layers, tz: str = "America/New_York"
                        ) -> DataFrame:
    """Daily plays and viewers by calendar date in a business time zone."""
    return analyses.views_by_local_date(Layers.open(spark, root).fact_playback, tz)


def related_titles(spark: SparkSession, root: str | Layers, k: int = 10) -> DataFrame:
    """For every title the ``k`` titles whose audiences overlap most with its own."""
    layers = Layers.open(spark, root)
    return related.related_titles(layers.fact_playback, layers.dim_content, k)


def search_title_matches(spark: SparkSession, root: str | Layers, max_edits: int = 1) -> DataFrame:
    """What viewers type, matched to catalog titles up to ``max_edits`` typing errors."""
    layers = Layers.open(spark, root)
    return search_titles.search_title_matches(layers.fact_search, layers.dim_content, max_edits)


def executive_cards(spark: SparkSession, root: str | Layers, as_of="2025-11-30") -> DataFrame:
    """One-row executive overview."""
    layers = Layers.open(spark, root, as_of=as_date(as_of))
    return dashboards.executive_cards(layers.fact_sessions, layers.content_daily_kpis,
                                      layers.ad_daily_yield, layers.subscription_daily_summary,
                                      layers.discovery_daily, as_of)


def ad_revenue_trend(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 14
                     ) -> DataFrame:
    """Daily ad revenue, impressions and RPM."""
    return dashboards.ad_revenue_trend(Layers.open(spark, root).ad_daily_yield, as_of, days)


def qoe_errors_7d(spark: SparkSession, root: str | Layers, as_of="2025-11-30", days: int = 7) -> DataFrame:
    """Error and buffering events over the last ``days`` days."""
    return dashboards.qoe_errors(Layers.open(spark, root).qoe_daily_summary, as_of, days)


def content_matrix(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30"
                   ) -> DataFrame:
    """Content page table per title over a date range."""
    layers = Layers.open(spark, root)
    return dashboards.content_matrix(layers.kpi_content_daily, layers.fact_playback,
                                     layers.dim_content, start, end)


def content_trend(spark: SparkSession, root: str | Layers, content_ids: Sequence[str] | None = None
                  ) -> DataFrame:
    """Daily views and completion rate for chosen titles."""
    return dashboards.content_trend(Layers.open(spark, root).content_daily_kpis, content_ids)


def audience_trend(spark: SparkSession, root: str | Layers) -> DataFrame:
    """Daily active users and sessions across all segments."""
    return dashboards.audience_trend(Layers.open(spark, root).sessions_enriched)


def session_depth(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30"
                  ) -> DataFrame:
    """Mean session watch time and events per session by platform and device."""
    return dashboards.session_depth(Layers.open(spark, root).sessions_enriched, start, end)


def ad_performance_by_campaign(spark: SparkSession, root: str | Layers, start="2025-11-01",
                               end="2025-11-30") -> DataFrame:
    """Ads page table by campaign, placement and format, with campaign names."""
    layers = Layers.open(spark, root)
    return dashboards.ad_performance(layers.ad_daily_yield, layers.dim_campaign, start, end)


def placement_rpm_trend(spark: SparkSession, root: str | Layers) -> DataFrame:
    """Daily RPM per placement."""
    return dashboards.placement_rpm_trend(Layers.open(spark, root).ad_daily_yield)


def top_search_queries(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30",
                       k: int = 20) -> DataFrame:
    """The most-searched queries with CTR and no-click rate."""
    return dashboards.top_search_queries(Layers.open(spark, root).discovery_daily, start, end, k)


def search_trend(spark: SparkSession, root: str | Layers) -> DataFrame:
    """Daily searches and clickthroughs."""
    return dashboards.search_trend(Layers.open(spark, root).discovery_daily)


def zero_result_queries(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30",
                        k: int = 20) -> DataFrame:
    """Queries with the highest no-click rate over a date range."""
    return dashboards.zero_result_queries(Layers.open(spark, root).discovery_daily, start, end, k)


def country_activity(spark: SparkSession, root: str | Layers) -> DataFrame:
    """Active users and sessions per date and country."""
    return dashboards.country_activity(Layers.open(spark, root).sessions_enriched)


def content_kpis_by_slice(spark: SparkSession, root: str | Layers, start="2025-11-24", end="2025-11-30",
                          genres: Sequence[str] = (), content_types: Sequence[str] = (),
                          languages: Sequence[str] = ()) -> DataFrame:
    """Per-title totals over a date range, sliced by genre, type and language."""
    layers = Layers.open(spark, root)
    return dashboards.content_kpis_by_slice(layers.kpi_content_daily, layers.dim_content, start,
                                            end, genres, content_types, languages)


def audience_kpis_by_slice(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30",
                           countries: Sequence[str] = ("brazil", "mexico"),
                           platforms: Sequence[str] = ("ios", "android"),
                           device_types: Sequence[str] = ()) -> DataFrame:
    """The audience page under its slicers."""
    return dashboards.audience_kpis_by_slice(Layers.open(spark, root).sessions_enriched, start, end,
                                             countries, platforms, device_types)


def ad_kpis_by_slice(spark: SparkSession, root: str | Layers, start="2025-11-01", end="2025-11-30",
                     campaign_ids: Sequence[int] = (),
                     placements: Sequence[str] = ("pre_roll", "mid_roll"),
                     ad_formats: Sequence[str] = ("video_15s",)) -> DataFrame:
    """The ads page under its slicers."""
    return dashboards.ad_kpis_by_slice(Layers.open(spark, root).ad_daily_yield, start, end,
                                       campaign_ids, placements, ad_formats)
