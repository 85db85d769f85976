"""KPI views over the marts and the enrichment views over the facts.

Each view is a ``DataFrame -> DataFrame`` function; ``publish_views`` also
registers them by name for SQL and dashboard clients.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import ratio
from reelhouse.operators.marts import AUDIENCE_GRAIN

# Default engagement-score weights of the content KPI view.
ENGAGEMENT_WEIGHTS = {"views": "0.30", "unique_viewers": "0.30", "likes": "0.20", "shares": "0.20"}


def engagement_score(weights: dict[str, str] | None = None):
    """Weighted score in exact decimal arithmetic; NULL likes or shares count as 0,
    NULL views or viewers make the score NULL."""
    w = {**ENGAGEMENT_WEIGHTS, **(weights or {})}
    lit = {k: F.lit(Decimal(str(v))) for k, v in w.items()}
    return (F.col("views") * lit["views"]
            + F.col("unique_viewers") * lit["unique_viewers"]
            + F.coalesce(F.col("likes"), F.lit(0)) * lit["likes"]
            + F.coalesce(F.col("shares"), F.lit(0)) * lit["shares"])


def kpi_content_daily(content_daily: DataFrame, weights: dict[str, str] | None = None) -> DataFrame:
    """The per-title mart plus ``engagement_score`` for ranking."""
    cols = [c for c in content_daily.columns if c != "ingestion_timestamp"]
    return content_daily.select(
        *cols, engagement_score(weights).cast("double").alias("engagement_score"),
        "ingestion_timestamp")


def kpi_audience_daily(audience_daily: DataFrame, sessions_enriched: DataFrame,
                       bounce_max_events: int = 1, bounce_scope: str = "segment") -> DataFrame:
    """The audience mart plus sessions per user, bounce sessions and bounce rate.

    Bounces are aggregated to the mart's grain before the join, so the join
    is between two small aggregates and never fans sessions out over segments.
    ``bounce_scope="segment"`` counts a segment's own bounces (rate <= 1);
    ``"day"`` gives every segment the whole day's bounces, as a join on the
    date alone would.
    """
    is_bounce = F.col("total_events") <= bounce_max_events
    if bounce_scope == "segment":
        keys = AUDIENCE_GRAIN
    elif bounce_scope == "day":
        keys = []
    else:
        raise ValueError(f"bounce_scope must be 'segment' or 'day', not {bounce_scope!r}")
    bounces = (sessions_enriched
               .groupBy(F.col("session_date").alias("b_date"),
                        *[F.col(k).alias(f"b_{k}") for k in keys])
               .agg(F.count_if(is_bounce).alias("b_sessions")))
    cond = F.col("kpi_date") == F.col("b_date")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"b_{k}"))
    joined = audience_daily.join(bounces, cond, "left")
    bounce_sessions = F.coalesce(F.col("b_sessions"), F.lit(0)).cast("bigint")
    return joined.select(
        "kpi_date", *AUDIENCE_GRAIN, "dau", "sessions", "avg_session_watch_time_sec",
        "avg_events_per_session",
        ratio("sessions", "dau").alias("sessions_per_user"),
        bounce_sessions.alias("bounce_sessions"),
        ratio(bounce_sessions, "sessions").alias("bounce_rate"),
        "ingestion_timestamp")


def kpi_discovery_daily(discovery: DataFrame) -> DataFrame:
    """The search mart plus the no-click ("zero-result") rate."""
    return discovery.select(
        "kpi_date", "query", "searches", "clickthroughs", "ctr",
        ratio(F.col("searches") - F.col("clickthroughs"), "searches").alias("zero_result_rate"),
        "ingestion_timestamp")


def kpi_ad_daily(ad_yield: DataFrame) -> DataFrame:
    """The ad yield mart plus revenue per click."""
    return ad_yield.select(
        "kpi_date", "campaign_id", "placement", "ad_format", "impressions", "clicks", "ctr",
        "revenue_usd", "rpm",
        ratio("revenue_usd", "clicks").alias("revenue_per_click"),
        "ingestion_timestamp")


def kpi_subscription_daily(subscription_daily: DataFrame) -> DataFrame:
    """The subscription mart plus net change and the same-day churn proxy."""
    return subscription_daily.select(
        "kpi_date", "plan_name", "active_subscriptions", "new_subscriptions", "cancellations",
        (F.col("new_subscriptions") - F.col("cancellations")).alias("net_subscriber_change"),
        ratio("cancellations", "active_subscriptions").alias("churn_rate"),
        "ingestion_timestamp")


def returning_users_daily(sessions: DataFrame, lookback: int = 7) -> DataFrame:
    """Per day: active users and how many were also active in the previous
    ``lookback`` days (same day excluded, day ``-lookback`` included).

    Instead of joining user-days to themselves over a date range, each user's
    previous active day comes from ``lag``: some earlier day lies in the range
    exactly when the nearest one does.  The per-user window holds one row per
    active day, so even the busiest account is a short partition.
    """
    days = (sessions.filter(F.col("user_id").isNotNull())
            .select(F.col("session_date").alias("kpi_date"), "user_id").distinct())
    prev = F.lag("kpi_date").over(Window.partitionBy("user_id").orderBy("kpi_date"))
    days = days.withColumn("returning",
                           F.coalesce(F.datediff("kpi_date", prev) <= lookback, F.lit(False)))
    return (days.groupBy("kpi_date")
            .agg(F.count(F.lit(1)).alias("dau"),
                 F.count_if("returning").alias("returning_users_7d"))
            .select("kpi_date", "dau", "returning_users_7d",
                    ratio("returning_users_7d", "dau").alias("returning_user_rate_7d")))


PLAYBACK_ENRICHED_EXTRA = ["title", "genre", "content_type", "language", "user_country",
                           "user_region", "user_language"]


def playback_enriched(playback: DataFrame, dim_content: DataFrame, dim_user: DataFrame
                      ) -> DataFrame:
    """Playback events with title attributes and the viewer's profile.

    Left joins keep every event.  Both dimensions are unique on their key, so
    no event is repeated.  The catalog is bounded and gets broadcast; the
    viewer dimension grows with the audience and is joined by a shuffle once
    it passes the broadcast threshold.
    """
    content = dim_content.select("content_id", "title", "genre", "content_type", "language")
    users = dim_user.select("user_id", F.col("country").alias("user_country"),
                            F.col("region").alias("user_region"),
                            F.col("language").alias("user_language"))
    cols = playback.columns
    return (playback.join(content, "content_id", "left")
            .join(users, "user_id", "left")
            .select(*cols, *PLAYBACK_ENRICHED_EXTRA))


SESSIONS_ENRICHED_COLUMNS = ["session_id", "user_id", "session_date", "start_ts", "end_ts",
                             "total_events", "total_watch_time_sec", "country", "region",
                             "device_type", "os", "app_version", "platform"]


def sessions_enriched(sessions: DataFrame, dim_geo: DataFrame, dim_device: DataFrame,
                      dim_platform: DataFrame) -> DataFrame:
    """Sessions with geography, device and platform attributes via their keys.

    The three attribute dimensions hold distinct client combinations only, so
    they are normally far below the broadcast threshold: adaptive execution
    measures them at run time and broadcasts them to the session rows, and
    keeps a sort-merge join should one ever grow past the threshold.
    """
    return (sessions
            .join(dim_geo, "geo_key", "left")
            .join(dim_device, "device_key", "left")
            .join(dim_platform, "platform_key", "left")
            .select(*SESSIONS_ENRICHED_COLUMNS))


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> list[str]:
    """Register DataFrames as temporary views by name for SQL clients."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
