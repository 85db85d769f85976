"""Gold daily marts, one aggregation per mart.

Each mart is keyed on ``kpi_date`` plus its grain; NULL grain values form
groups of their own.  Aggregations are partial (map-side) first, so hot keys
such as a breakout title or a monitoring account shrink to one row per task
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import clean_id, date_lit, ratio, ts_lit

RUN_TS_DEFAULT = dt.datetime(2025, 12, 12, tzinfo=dt.timezone.utc)

CONTENT_DAILY_KPIS_COLUMNS = [
    "kpi_date", "content_id", "genre", "content_type", "views", "unique_viewers",
    "watch_time_sec", "avg_watch_time_sec", "completion_events", "completion_rate", "likes",
    "shares", "ad_impressions", "ad_clicks", "ctr", "ad_revenue_usd", "sentiment_avg",
    "ingestion_timestamp",
]



def _zero() -> Column:
    return F.lit(0)


def _no_revenue() -> Column:
    return F.lit(None).cast("decimal(18,6)")


def _no_score() -> Column:
    return F.lit(None).cast("decimal(5,4)")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def content_measures(playback: DataFrame, ads: DataFrame, social: DataFrame) -> DataFrame:
    """Per (kpi_date, content_id) measures of the three facts in one aggregation.

    The facts are projected to one narrow shape and unioned, so a single
    shuffle on the grain replaces three aggregations and two full outer joins.
    """
    et = F.col("event_type")
    pb = playback.select(
        F.col("event_date").alias("kpi_date"), "content_id",
        _flag(et == "play").alias("views"),
        F.when(et == "play", F.col("user_id")).alias("viewer"),
        F.coalesce(F.col("watch_time_sec"), _zero()).alias("watch"),
        _flag(et == "complete").alias("completes"),
        _flag(et == "like").alias("likes"),
        _flag(et == "share").alias("shares"),
        _zero().alias("imps"), _zero().alias("clicks"),
        _no_revenue().alias("revenue"), _no_score().alias("sentiment"))
    ad = ads.select(
        F.col("event_date").alias("kpi_date"), "content_id",
        _zero().alias("views"), F.lit(None).cast("string").alias("viewer"), _zero().alias("watch"),
        _zero().alias("completes"), _zero().alias("likes"), _zero().alias("shares"),
        _flag(et == "impression").alias("imps"), _flag(et == "click").alias("clicks"),
        F.col("revenue_usd").alias("revenue"), _no_score().alias("sentiment"))
    so = social.select(
        F.col("event_date").alias("kpi_date"), "content_id",
        _zero().alias("views"), F.lit(None).cast("string").alias("viewer"), _zero().alias("watch"),
        _zero().alias("completes"), _zero().alias("likes"), _zero().alias("shares"),
        _zero().alias("imps"), _zero().alias("clicks"),
        _no_revenue().alias("revenue"), F.col("sentiment_score").alias("sentiment"))
    rows = pb.unionByName(ad).unionByName(so)
    return rows.groupBy("kpi_date", "content_id").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("viewer").alias("unique_viewers"),
        F.sum("watch").cast("bigint").alias("watch_time_sec"),
        F.sum("completes").cast("bigint").alias("completion_events"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("shares").cast("bigint").alias("shares"),
        F.sum("imps").cast("bigint").alias("ad_impressions"),
        F.sum("clicks").cast("bigint").alias("ad_clicks"),
        F.coalesce(F.sum("revenue"), F.lit(Decimal(0))).cast("decimal(28,6)")
        .alias("ad_revenue_usd"),
        F.sum("sentiment").alias("sentiment_sum"),
        F.count("sentiment").alias("sentiment_n"),
    )


def content_daily_kpis(playback: DataFrame, ads: DataFrame, social: DataFrame,
                       dim_content: DataFrame, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Daily per-title viewing, reactions, ad delivery and sentiment.

    The catalog dimension is joined after aggregation, when both sides are
    small; Spark broadcasts it while it stays under the broadcast threshold and
    falls back to a sort-merge join beyond it.
    """
    m = content_measures(playback, ads, social)
    attrs = dim_content.select("content_id", "genre", "content_type")
    return m.join(attrs, "content_id", "left").select(
        "kpi_date", "content_id", "genre", "content_type", "views", "unique_viewers",
        "watch_time_sec",
        ratio("watch_time_sec", "views").alias("avg_watch_time_sec"),
        "completion_events",
        ratio("completion_events", "views").alias("completion_rate"),
        "likes", "shares", "ad_impressions", "ad_clicks",
        ratio("ad_clicks", "ad_impressions").alias("ctr"),
        "ad_revenue_usd",
        ratio(F.col("sentiment_sum").cast("double"), "sentiment_n").alias("sentiment_avg"),
        ts_lit(run_ts).alias("ingestion_timestamp"),
    )


AUDIENCE_GRAIN = ["country", "region", "platform", "device_type"]


def audience_daily_engagement(sessions_enriched: DataFrame, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Active users, sessions and session depth per date and client segment.

    Sessions are already one row per session, so ``sessions`` is a plain count
    and only ``dau`` needs a distinct aggregation.
    """
    return (sessions_enriched
            .groupBy(F.col("session_date").alias("kpi_date"), *AUDIENCE_GRAIN)
            .agg(F.count_distinct("user_id").alias("dau"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.sum("total_watch_time_sec").alias("watch"),
                 F.count("total_watch_time_sec").alias("watch_n"),
                 F.sum("total_events").alias("events"),
                 F.count("total_events").alias("events_n"))
            .select("kpi_date", *AUDIENCE_GRAIN, "dau", "sessions",
                    ratio("watch", "watch_n").alias("avg_session_watch_time_sec"),
                    ratio("events", "events_n").alias("avg_events_per_session"),
                    ts_lit(run_ts).alias("ingestion_timestamp")))


def subscription_daily_summary(dim_subscription: DataFrame, as_of, run_ts=RUN_TS_DEFAULT
                               ) -> DataFrame:
    """Per plan on ``as_of``: active-status snapshot, new starts and cancellations."""
    d = date_lit(as_of)
    return (dim_subscription.groupBy("plan_name")
            .agg(F.count_if(F.col("status") == "active").alias("active_subscriptions"),
                 F.count_if(F.col("start_date") == d).alias("new_subscriptions"),
                 F.count_if(F.col("end_date") == d).alias("cancellations"))
            .select(d.alias("kpi_date"), "plan_name", "active_subscriptions",
                    "new_subscriptions", "cancellations",
                    ts_lit(run_ts).alias("ingestion_timestamp")))


def subscription_daily_history(dim_subscription: DataFrame, start, end) -> DataFrame:
    """Active, new and cancelled subscriptions per plan for every date in a range.

    Each subscription becomes +1 on its start date and -1 on its end date
    (when it ends after it starts); changes before ``start`` fold into the
    first day, and a running sum over a date x plan spine gives the active
    count.  The spine is generated per plan with ``sequence``, and the running
    window only spans one plan's dates.
    """
    s, e = date_lit(start), date_lit(end)
    subs = dim_subscription.filter(F.col("start_date").isNotNull())
    ends_later = F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))
    starts = subs.select("plan_name", F.col("start_date").alias("d"),
                         _flag(ends_later).alias("delta"),
                         F.lit(1).alias("new"), F.lit(0).alias("cancel"))
    stops = subs.filter(F.col("end_date").isNotNull()).select(
        "plan_name", F.col("end_date").alias("d"),
        F.when(ends_later, -1).otherwise(0).alias("delta"),
        F.lit(0).alias("new"), F.lit(1).alias("cancel"))
    in_range = F.col("d") >= s
    changes = (starts.unionByName(stops).filter(F.col("d") <= e)
               .select("plan_name", F.greatest(F.col("d"), s).alias("day"), "delta",
                       F.when(in_range, F.col("new")).alias("new"),
                       F.when(in_range, F.col("cancel")).alias("cancel"))
               .groupBy("plan_name", "day")
               .agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"),
                    F.sum("cancel").alias("cancel")))
    spine = (dim_subscription.select("plan_name").distinct()
             .select("plan_name", F.explode(F.sequence(s, e)).alias("kpi_date")))
    joined = spine.join(
        changes, spine.plan_name.eqNullSafe(changes.plan_name) & (spine.kpi_date == changes.day),
        "left").select(spine.plan_name, "kpi_date", "delta", "new", "cancel")
    running = Window.partitionBy("plan_name").orderBy("kpi_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "kpi_date", "plan_name",
        F.coalesce(F.sum("delta").over(running), _zero()).cast("bigint").alias("active_subscriptions"),
        F.coalesce(F.col("new"), _zero()).cast("bigint").alias("new_subscriptions"),
        F.coalesce(F.col("cancel"), _zero()).cast("bigint").alias("cancellations"))


AD_GRAIN = ["campaign_id", "placement", "ad_format"]


def rpm(revenue: Column | str, impressions: Column | str) -> Column:
    """Revenue per thousand impressions; NULL without impressions."""
    rev = F.col(revenue) if isinstance(revenue, str) else revenue
    return ratio(rev.cast("double") * F.lit(1000.0), impressions)


def ad_daily_yield(ad_events: DataFrame, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Impressions, clicks, CTR, revenue and RPM per date, campaign, placement, format."""
    et = F.col("event_type")
    return (ad_events.groupBy(F.col("event_date").alias("kpi_date"), *AD_GRAIN)
            .agg(F.count_if(et == "impression").alias("impressions"),
                 F.count_if(et == "click").alias("clicks"),
                 F.sum("revenue_usd").alias("revenue_usd"))
            .select("kpi_date", *AD_GRAIN, "impressions", "clicks",
                    ratio("clicks", "impressions").alias("ctr"),
                    "revenue_usd",
                    rpm("revenue_usd", "impressions").alias("rpm"),
                    ts_lit(run_ts).alias("ingestion_timestamp")))


def discovery_daily(search: DataFrame, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Searches, clickthroughs and CTR per date and exact query text."""
    return (search.groupBy(F.col("event_date").alias("kpi_date"), "query")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count("clicked_content_id").alias("clickthroughs"))
            .select("kpi_date", "query", "searches", "clickthroughs",
                    ratio("clickthroughs", "searches").alias("ctr"),
                    ts_lit(run_ts).alias("ingestion_timestamp")))


def qoe_daily_summary(qoe: DataFrame, run_ts=RUN_TS_DEFAULT) -> DataFrame:
    """Error and buffering events per date, platform and device type."""
    return (qoe.groupBy(F.col("event_date").alias("kpi_date"), "platform", "device_type")
            .agg(F.count("error_code").alias("error_events"),
                 F.count_if(F.col("event_type") == "buffer").alias("buffer_events"))
            .select("kpi_date", "platform", "device_type", "error_events", "buffer_events",
                    ts_lit(run_ts).alias("ingestion_timestamp")))


def qualified_views_daily(playback: DataFrame, min_watch_sec: int = 10) -> DataFrame:
    """Plays per title and date, and those watched at least ``min_watch_sec``."""
    return (playback.filter(F.col("event_type") == "play")
            .groupBy(F.col("event_date").alias("kpi_date"), "content_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("watch_time_sec") >= min_watch_sec).alias("qualified_views"))
            .select("kpi_date", "content_id", "plays", "qualified_views",
                    ratio("qualified_views", "plays").alias("qualified_view_rate")))


def retention_cohorts(sessions: DataFrame, origin="2025-11-01", period_days: int = 7) -> DataFrame:
    """Users grouped by the period of their first session, with the share
    active in each later period.

    Sessions shrink to distinct (user, period) pairs first; the per-user
    window that finds each user's first period then sees at most one row per
    period, however active the user is.
    """
    o = date_lit(origin)
    periods = (sessions.filter(F.col("user_id").isNotNull() & (F.col("session_date") >= o))
               .select("user_id",
                       F.floor(F.datediff("session_date", o) / F.lit(period_days))
                       .cast("int").alias("period"))
               .distinct())
    periods = periods.withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
    counts = (periods.groupBy("cohort", (F.col("period") - F.col("cohort")).alias("period_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort_users = F.max(F.when(F.col("period_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort"))
    return counts.select(
        F.date_add(o, F.col("cohort") * F.lit(period_days)).alias("cohort_start"),
        F.col("period_offset").cast("int"),
        cohort_users.alias("cohort_users"),
        "active_users",
    ).select("cohort_start", "period_offset", "cohort_users", "active_users",
             ratio("active_users", "cohort_users").alias("retention_rate"))


# --- further daily marts ------------------------------------------------------------

def payment_daily_summary(payments: DataFrame) -> DataFrame:
    """Payments and amounts per date, currency and status.

    Amounts stay in their own currency (no conversion), refunds stay negative;
    ``amount`` sums non-NULL amounts and is NULL when every amount is NULL.
    """
    return (payments.groupBy(F.col("event_date").alias("kpi_date"), "currency", "status")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("user_id").alias("paying_users"),
                 F.sum("amount_usd").alias("amount")))


def content_sentiment_daily(social: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Scored posts, mentions and mean sentiment per date and title, with the title name."""
    daily = (social.groupBy(F.col("event_date").alias("kpi_date"), "content_id")
             .agg(F.count(F.lit(1)).alias("signals"),
                  F.sum("mentions").cast("bigint").alias("mentions"),
                  F.sum("sentiment_score").alias("s_sum"),
                  F.count("sentiment_score").alias("s_n")))
    titles = dim_content.select("content_id", "title")
    return (daily.join(titles, "content_id", "left")
            .select("kpi_date", "content_id", "title", "signals", "mentions",
                    ratio(F.col("s_sum").cast("double"), "s_n").alias("sentiment_avg")))


def qoe_error_codes(qoe: DataFrame) -> DataFrame:
    """Error events per date, error code, platform and device type."""
    return (qoe.filter(F.col("error_code").isNotNull())
            .groupBy(F.col("event_date").alias("kpi_date"), "error_code", "platform", "device_type")
            .agg(F.count(F.lit(1)).alias("error_events"),
                 F.count_distinct("user_id").alias("affected_users")))


def campaign_pacing(ad_events: DataFrame, dim_campaign: DataFrame, as_of) -> DataFrame:
    """Spend to date against budget per campaign.

    ``spend_usd`` sums ad revenue of the campaign's events from its start date
    through ``as_of``; ``budget_used`` is spend over budget and
    ``flight_elapsed`` the share of the flight's days passed by ``as_of``
    (NULL when the campaign has no end date or no budget).
    """
    d = date_lit(as_of)
    spend = (ad_events.filter(F.col("campaign_id").isNotNull() & (F.col("event_date") <= d))
             .groupBy(F.col("campaign_id").alias("s_campaign_id"), F.col("event_date").alias("day"))
             .agg(F.sum("revenue_usd").alias("revenue")))
    c = dim_campaign.alias("c")
    joined = c.join(spend, (F.col("c.campaign_id") == F.col("s_campaign_id"))
                    & (F.col("day") >= F.col("c.start_date")), "left")
    totals = (joined.groupBy("c.campaign_id", "c.campaign_name", "c.status", "c.start_date",
                             "c.end_date", "c.budget_usd")
              .agg(F.coalesce(F.sum("revenue"), F.lit(Decimal(0))).cast("decimal(38,6)")
                   .alias("spend_usd")))
    flight = F.datediff("end_date", "start_date") + 1
    passed = F.least(F.greatest(F.datediff(d, "start_date") + 1, F.lit(0)), flight)
    return totals.select(
        "campaign_id", "campaign_name", "status", "start_date", "end_date", "budget_usd",
        "spend_usd", ratio("spend_usd", "budget_usd").alias("budget_used"),
        ratio(passed, flight).alias("flight_elapsed"))


def search_outcomes_daily(searches: DataFrame, playback: DataFrame, results_log: DataFrame,
                          window_minutes: int = 30) -> DataFrame:
    """What became of the searches of each date and query.

    A search is ``played`` if its user plays the clicked title within the window,
    ``clicked_only`` if there was a click and no such play; without a click the
    latest logged answer tells whether there was nothing to click (``no_results``)
    or the results were ``ignored``.  Searches without a known count are ``unknown``.

    Time is cut into slots as long as the window, so the window of a search reaches
    into one further slot.  The last play in its own slot and the first in the next
    then decide, and each viewer, title and slot is a single row of the join, however
    many plays it had.
    """
    width = window_minutes * 60 * 1_000_000
    at = F.unix_micros("event_ts")
    slot = at - F.pmod(at, F.lit(width))
    no_time = F.lit(None).cast("bigint")
    plays = (playback.filter((F.col("event_type") == "play") & F.col("content_id").isNotNull())
             .select("user_id", F.col("content_id").alias("clicked_content_id"),
                     F.inline(F.array(
                         F.struct(slot.alias("slot"), at.alias("here"), no_time.alias("next")),
                         F.struct((slot - width).alias("slot"), no_time.alias("here"), at.alias("next")))))
             .groupBy("user_id", "clicked_content_id", "slot")
             .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next")))
    answer = F.max(F.struct("served_ts", "response_id", "result_count"))
    answers = (results_log.select(clean_id("event_id").alias("event_id"), "served_ts", "response_id",
                                  "result_count")
               .filter(F.col("event_id").isNotNull())
               .groupBy("event_id").agg(answer.alias("answer"))
               .select("event_id", F.col("answer.result_count").alias("result_count")))

    clicked = F.col("clicked_content_id").isNotNull()
    in_window = F.coalesce((F.col("last_here") >= at) | (F.col("first_next") <= at + width), F.lit(False))
    outcome = (F.when(clicked & in_window, "played").when(clicked, "clicked_only")
               .when(F.col("result_count") == 0, "no_results").when(F.col("result_count") > 0, "ignored")
               .otherwise("unknown"))
    outcomes = ("played", "clicked_only", "no_results", "ignored", "unknown")
    return (searches.withColumn("slot", slot)
            .join(plays, ["user_id", "clicked_content_id", "slot"], "left")
            .join(answers, "event_id", "left")
            .select(F.col("event_date").alias("kpi_date"), "query", outcome.alias("outcome"))
            .groupBy("kpi_date", "query")
            .agg(F.count(F.lit(1)).alias("searches"),
                 *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
            .withColumn("no_result_rate", ratio("no_results", F.col("searches") - F.col("unknown"))))


def subscription_churn_cohorts(dim_subscription: DataFrame, as_of="2025-11-30") -> DataFrame:
    """Cancellations of the subscriptions started in a month, by plan and month since.

    Subscriptions shrink to counts per start month, plan and month of cancellation
    first; all later steps see a few rows per cohort.
    """
    d = date_lit(as_of)
    month = F.trunc("start_date", "month")
    months_after = lambda date: ((F.year(date) - F.year("cohort_month")) * 12
                                 + F.month(date) - F.month("cohort_month"))
    ended = F.when(F.col("end_date") <= d, F.greatest("end_date", "start_date"))
    counts = (dim_subscription.filter(F.col("start_date") <= d)
              .select(month.alias("cohort_month"), "plan_name", F.trunc(ended, "month").alias("end_month"))
              .groupBy("cohort_month", "plan_name", "end_month").agg(F.count(F.lit(1)).alias("n")))
    ends = F.map_from_entries(F.collect_list(F.when(
        F.col("end_month").isNotNull(), F.struct(months_after("end_month").alias("month_offset"), "n"))))
    cohort = Window.partitionBy("cohort_month", "plan_name").orderBy("month_offset")
    gone = F.sum("cancelled").over(cohort.rowsBetween(Window.unboundedPreceding, 0))
    return (counts.groupBy("cohort_month", "plan_name")
            .agg(F.sum("n").alias("cohort_size"), ends.alias("ends"))
            .select("*", F.explode(F.sequence(F.lit(0), months_after(d))).alias("month_offset"))
            .withColumn("cancelled", F.coalesce(F.try_element_at("ends", "month_offset"), F.lit(0).cast("bigint")))
            .withColumn("gone", gone)
            .withColumn("at_risk", F.col("cohort_size") - F.col("gone") + F.col("cancelled"))
            .select("cohort_month", "plan_name", "month_offset", "cohort_size", "at_risk", "cancelled",
                    ratio("cancelled", "at_risk").alias("churn_rate"),
                    ratio(F.col("cohort_size") - F.col("gone"), "cohort_size").alias("retained_share")))
