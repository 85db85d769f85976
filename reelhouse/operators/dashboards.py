"""Datasets behind the dashboard pages (overview, content, audience, ads, discovery).

Rates over several rows are ratios of sums, never means of daily rates.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import date_lit, ratio
from reelhouse.operators.analyses import exact_score_sum, trailing
from reelhouse.operators.marts import rpm


def in_range(col: str, start, end):
    return F.col(col).between(date_lit(start), date_lit(end))


def executive_cards(sessions: DataFrame, content_daily: DataFrame, ad_yield: DataFrame,
                    subscription_daily: DataFrame, discovery: DataFrame,
                    as_of="2025-11-30") -> DataFrame:
    """One row of overview cards.

    The five inputs are projected to one narrow shape, filtered to the dates
    each card needs, unioned and reduced by a single global aggregation, so
    the result is exactly one row even when an input has no rows.
    """
    today = date_lit(as_of)
    yesterday = F.date_sub(today, 1)
    none_s = F.lit(None).cast("string")
    none_l = F.lit(None).cast("bigint")
    none_m = F.lit(None).cast("decimal(28,6)")

    def shape(df, user_today=none_s, user_yesterday=none_s, watch=none_l, revenue=none_m,
              active=none_l, cancels=none_l, clicks=none_l, searches=none_l):
        return df.select(user_today.alias("user_today"), user_yesterday.alias("user_yesterday"),
                         watch.cast("bigint").alias("watch"),
                         revenue.cast("decimal(28,6)").alias("revenue"),
                         active.cast("bigint").alias("active"),
                         cancels.cast("bigint").alias("cancels"),
                         clicks.cast("bigint").alias("clicks"),
                         searches.cast("bigint").alias("searches"))

    d = F.col("session_date")
    parts = [
        shape(sessions.filter(d.isin(today, yesterday) & F.col("user_id").isNotNull()),
              user_today=F.when(d == today, F.col("user_id")),
              user_yesterday=F.when(d == yesterday, F.col("user_id"))),
        shape(content_daily.filter(trailing("kpi_date", as_of, 7)), watch=F.col("watch_time_sec")),
        shape(ad_yield.filter(trailing("kpi_date", as_of, 7)), revenue=F.col("revenue_usd")),
        shape(subscription_daily.filter(F.col("kpi_date") == today),
              active=F.col("active_subscriptions"), cancels=F.col("cancellations")),
        shape(discovery.filter(F.col("kpi_date") == yesterday),
              clicks=F.col("clickthroughs"), searches=F.col("searches")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.agg(
        F.count_distinct("user_today").alias("dau_today"),
        F.count_distinct("user_yesterday").alias("dau_yesterday"),
        F.coalesce(F.sum("watch"), F.lit(0)).cast("bigint").alias("watch_time_7d_sec"),
        F.coalesce(F.sum("revenue"), F.lit(Decimal(0))).cast("decimal(38,6)")
        .alias("ad_revenue_7d_usd"),
        F.coalesce(F.sum("active"), F.lit(0)).cast("bigint").alias("active_subscriptions"),
        ratio(F.sum("cancels"), F.sum("active")).alias("churn_rate"),
        ratio(F.sum("clicks"), F.sum("searches")).alias("search_ctr_yesterday"),
    )


def ad_revenue_trend(ad_yield: DataFrame, as_of="2025-11-30", days: int = 14) -> DataFrame:
    """Daily ad revenue, impressions and RPM for the overview chart."""
    return (ad_yield.filter(trailing("kpi_date", as_of, days))
            .groupBy("kpi_date")
            .agg(F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("impressions").cast("bigint").alias("impressions"))
            .select("kpi_date", "revenue_usd", "impressions",
                    rpm("revenue_usd", "impressions").alias("rpm"))
            .orderBy("kpi_date"))


def qoe_errors(qoe_daily: DataFrame, as_of="2025-11-30", days: int = 7) -> DataFrame:
    """Overview card: error and buffering events over the trailing window (one row)."""
    return (qoe_daily.filter(trailing("kpi_date", as_of, days))
            .agg(F.coalesce(F.sum("error_events"), F.lit(0)).cast("bigint").alias("error_events"),
                 F.coalesce(F.sum("buffer_events"), F.lit(0)).cast("bigint")
                 .alias("buffer_events")))


def content_matrix(kpi_content: DataFrame, playback: DataFrame, dim_content: DataFrame,
                   start="2025-11-01", end="2025-11-30") -> DataFrame:
    """Per title over a date range: views, distinct viewers (counted once across
    days, from the playback fact), completion rate and summed engagement score."""
    totals = (kpi_content.filter(in_range("kpi_date", start, end))
              .groupBy("content_id")
              .agg(F.sum("views").cast("bigint").alias("views"),
                   F.sum("completion_events").cast("bigint").alias("completion_events"),
                   exact_score_sum("engagement_score").alias("engagement_score")))
    viewers = (playback.filter(in_range("event_date", start, end)
                               & (F.col("event_type") == "play"))
               .groupBy(F.col("content_id").alias("v_content_id"))
               .agg(F.count_distinct("user_id").alias("unique_viewers")))
    titles = dim_content.select(F.col("content_id").alias("t_content_id"), "title")
    return (totals
            .join(viewers, totals.content_id.eqNullSafe(viewers.v_content_id), "left")
            .join(titles, totals.content_id == titles.t_content_id, "left")
            .select("content_id", "title", "views",
                    F.coalesce(F.col("unique_viewers"), F.lit(0)).alias("unique_viewers"),
                    "completion_events",
                    ratio("completion_events", "views").alias("completion_rate"),
                    "engagement_score"))


def content_trend(content_daily: DataFrame, content_ids: Sequence[str] | None = None) -> DataFrame:
    """Daily views and completion rate for the chosen titles (all when none chosen)."""
    rows = content_daily
    if content_ids:
        rows = rows.filter(F.col("content_id").isin(*[c.strip() for c in content_ids]))
    return (rows.groupBy("kpi_date")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("completion_events").cast("bigint").alias("completion_events"))
            .select("kpi_date", "views", "completion_events",
                    ratio("completion_events", "views").alias("completion_rate"))
            .orderBy("kpi_date"))


def audience_trend(sessions_enriched: DataFrame) -> DataFrame:
    """Daily distinct users (each once, whatever the segment) and sessions."""
    return (sessions_enriched.groupBy(F.col("session_date").alias("kpi_date"))
            .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("sessions"))
            .orderBy("kpi_date"))


def session_depth(sessions_enriched: DataFrame, start="2025-11-01", end="2025-11-30") -> DataFrame:
    """Mean session watch time and mean events per session by platform and device.

    Computed from the sessions themselves; equal to the audience mart's daily
    means weighted by daily sessions.
    """
    return (sessions_enriched.filter(in_range("session_date", start, end))
            .groupBy("platform", "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("total_watch_time_sec").alias("watch"),
                 F.count("total_watch_time_sec").alias("watch_n"),
                 F.sum("total_events").alias("events"),
                 F.count("total_events").alias("events_n"))
            .select("platform", "device_type", "sessions",
                    ratio("watch", "watch_n").alias("avg_session_watch_time_sec"),
                    ratio("events", "events_n").alias("avg_events_per_session")))


def ad_performance(ad_yield: DataFrame, dim_campaign: DataFrame, start="2025-11-01",
                   end="2025-11-30") -> DataFrame:
    """Impressions, clicks, CTR, revenue and RPM by campaign, placement and format."""
    totals = (ad_yield.filter(in_range("kpi_date", start, end))
              .groupBy("campaign_id", "placement", "ad_format")
              .agg(F.sum("impressions").cast("bigint").alias("impressions"),
                   F.sum("clicks").cast("bigint").alias("clicks"),
                   F.sum("revenue_usd").alias("revenue_usd")))
    names = dim_campaign.select("campaign_id", "campaign_name")
    return (totals.join(names, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "placement", "ad_format", "impressions",
                    "clicks", ratio("clicks", "impressions").alias("ctr"), "revenue_usd",
                    rpm("revenue_usd", "impressions").alias("rpm")))


def placement_rpm_trend(ad_yield: DataFrame) -> DataFrame:
    """Daily RPM per placement."""
    return (ad_yield.groupBy("kpi_date", "placement")
            .agg(F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("impressions").cast("bigint").alias("impressions"))
            .select("kpi_date", "placement", "revenue_usd", "impressions",
                    rpm("revenue_usd", "impressions").alias("rpm")))


def _query_totals(discovery: DataFrame, start, end) -> DataFrame:
    return (discovery.filter(in_range("kpi_date", start, end))
            .groupBy("query")
            .agg(F.sum("searches").cast("bigint").alias("searches"),
                 F.sum("clickthroughs").cast("bigint").alias("clickthroughs")))


def _zero_result_rate():
    return ratio(F.col("searches") - F.col("clickthroughs"), "searches")


def top_search_queries(discovery: DataFrame, start="2025-11-01", end="2025-11-30", k: int = 20
                       ) -> DataFrame:
    """The ``k`` most-searched queries with CTR and no-click rate."""
    return (_query_totals(discovery, start, end)
            .select("query", "searches", "clickthroughs",
                    ratio("clickthroughs", "searches").alias("ctr"),
                    _zero_result_rate().alias("zero_result_rate"))
            .orderBy(F.col("searches").desc(), F.col("query").asc_nulls_first())
            .limit(k))


def search_trend(discovery: DataFrame) -> DataFrame:
    """Daily searches and clickthroughs across all queries."""
    return (discovery.groupBy("kpi_date")
            .agg(F.sum("searches").cast("bigint").alias("searches"),
                 F.sum("clickthroughs").cast("bigint").alias("clickthroughs"))
            .orderBy("kpi_date"))


def zero_result_queries(discovery: DataFrame, start="2025-11-01", end="2025-11-30", k: int = 20
                        ) -> DataFrame:
    """The ``k`` queries with the highest no-click rate over the range (ratio of sums)."""
    return (_query_totals(discovery, start, end)
            .select("query", "searches", "clickthroughs",
                    _zero_result_rate().alias("zero_result_rate"))
            .orderBy(F.col("zero_result_rate").desc_nulls_last(), F.col("searches").desc(),
                     F.col("query").asc_nulls_first())
            .limit(k))


def country_activity(sessions_enriched: DataFrame) -> DataFrame:
    """Distinct users and sessions per date and country, for a heatmap."""
    return (sessions_enriched.groupBy(F.col("session_date").alias("kpi_date"), "country")
            .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("sessions")))


def content_kpis_by_slice(kpi_content: DataFrame, dim_content: DataFrame, start="2025-11-24",
                          end="2025-11-30", genres: Sequence[str] = (),
                          content_types: Sequence[str] = (),
                          languages: Sequence[str] = ()) -> DataFrame:
    """Per-title totals over a date range, sliced by genre, content type and language.

    An empty list means no filter; a NULL attribute only passes an empty filter.
    Filter values are standardized like the dimension (trimmed, lower-cased).
    """
    rows = kpi_content.filter(in_range("kpi_date", start, end))
    if genres:
        rows = rows.filter(F.col("genre").isin(*[g.strip().lower() for g in genres]))
    if content_types:
        rows = rows.filter(F.col("content_type").isin(*[c.strip().lower() for c in content_types]))
    if languages:
        wanted = [lang.strip().lower() for lang in languages]
        langs = (dim_content.filter(F.lower(F.col("language")).isin(*wanted))
                 .select("content_id"))
        rows = rows.join(langs, "content_id", "left_semi")
    return (rows.groupBy("content_id")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("completion_events").cast("bigint").alias("completion_events"),
                 exact_score_sum("engagement_score").alias("engagement_score"))
            .select("content_id", "views", "completion_events",
                    ratio("completion_events", "views").alias("completion_rate"),
                    "engagement_score"))


def slice_kpis(df: DataFrame, date_col: str = "kpi_date", start=None, end=None,
               as_of=None, days: int | None = None, **slicers: Sequence) -> DataFrame:
    """Dashboard slicer: keep rows in a date range (or the trailing ``days`` up
    to ``as_of``) whose slicer columns take one of the chosen values.

    ``slicers`` maps a column (genre, content_type, country, platform,
    device_type, campaign_id, placement, ad_format, ...) to its chosen values;
    an empty choice means no filter.  Filters on bare columns reach the scan
    of a stored, date-partitioned mart as partition and pushed filters.
    """
    rows = df
    if as_of is not None and days is not None:
        rows = rows.filter(trailing(date_col, as_of, days))
    elif start is not None and end is not None:
        rows = rows.filter(in_range(date_col, start, end))
    for col, values in slicers.items():
        if values:
            rows = rows.filter(F.col(col).isin(*values))
    return rows


def _standard(values: Sequence[str]) -> list[str]:
    """Slicer values as the standardized columns hold them."""
    return [v.strip().lower() for v in values]


def audience_kpis_by_slice(sessions_enriched: DataFrame, start="2025-11-01", end="2025-11-30",
                           countries: Sequence[str] = (), platforms: Sequence[str] = (),
                           device_types: Sequence[str] = ()) -> DataFrame:
    """Daily active users, sessions and session depth for the chosen audience.

    Users are counted once a day, however many segments they appear in.
    """
    rows = slice_kpis(sessions_enriched, "session_date", start, end, country=_standard(countries),
                      platform=_standard(platforms), device_type=_standard(device_types))
    return rows.groupBy(F.col("session_date").alias("kpi_date")).agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("sessions"),
        F.avg("total_watch_time_sec").alias("avg_session_watch_time_sec"),
        F.avg("total_events").alias("avg_events_per_session"))


def ad_kpis_by_slice(ad_daily_yield: DataFrame, start="2025-11-01", end="2025-11-30",
                     campaign_ids: Sequence[int] = (), placements: Sequence[str] = (),
                     ad_formats: Sequence[str] = ()) -> DataFrame:
    """Daily impressions, clicks, revenue and their ratios for the chosen ads."""
    rows = slice_kpis(ad_daily_yield, start=start, end=end, campaign_id=campaign_ids,
                      placement=_standard(placements), ad_format=_standard(ad_formats))
    sums = rows.groupBy("kpi_date").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("revenue_usd").cast("decimal(38,6)").alias("revenue_usd"))
    return sums.select("kpi_date", "impressions", "clicks", ratio("clicks", "impressions").alias("ctr"),
                       "revenue_usd", F.try_divide(F.col("revenue_usd").cast("double") * 1000,
                                                   F.col("impressions").cast("double")).alias("rpm"))
