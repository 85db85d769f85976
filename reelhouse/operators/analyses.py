"""Analyst queries over the marts and KPI views: top-k, trends, percentile, funnel.

"Last N days" is ``as_of - N`` through ``as_of`` inclusive (N + 1 dates).
Ties in every top-k are broken on the key so results are deterministic.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import date_lit, local_date, ratio
from reelhouse.operators.marts import rpm
from reelhouse.sources.lake import stage_columns


def trailing(col: str, as_of, days: int) -> Column:
    """``col`` within the ``days`` days before ``as_of``, both ends included."""
    end = date_lit(as_of)
    return F.col(col).between(F.date_sub(end, days), end)


def exact_score_sum(col: str) -> Column:
    """Sum of a score with at most six decimals, added exactly and returned as a double."""
    return F.sum(F.col(col).cast("decimal(38,6)")).cast("double")


def top_content(kpi_content: DataFrame, as_of="2025-11-30", days: int = 7, k: int = 10
                ) -> DataFrame:
    """Top ``k`` titles by summed daily engagement score over the trailing window."""
    scored = (kpi_content.filter(trailing("kpi_date", as_of, days))
              .groupBy("content_id", "genre", "content_type")
              .agg(exact_score_sum("engagement_score").alias("score")))
    return (scored.orderBy(F.col("score").desc_nulls_last(), F.col("content_id").asc_nulls_first(),
                           F.col("genre").asc_nulls_first(), F.col("content_type").asc_nulls_first())
            .limit(k))


def dau_by_platform(audience_daily: DataFrame, as_of="2025-11-30", days: int = 30) -> DataFrame:
    """Daily users per platform, summed over the segments of the audience mart
    (a user seen in two segments of one platform counts twice)."""
    return (audience_daily.filter(trailing("kpi_date", as_of, days))
            .groupBy("kpi_date", "platform").agg(F.sum("dau").cast("bigint").alias("dau"))
            .orderBy(F.col("kpi_date"), F.col("platform").asc_nulls_first()))


def worst_zero_result_queries(kpi_discovery: DataFrame, as_of="2025-11-30",
                              min_searches: int = 100, k: int = 50) -> DataFrame:
    """Yesterday's queries with at least ``min_searches`` and the highest no-click rate."""
    yesterday = F.date_sub(date_lit(as_of), 1)
    return (kpi_discovery
            .filter((F.col("kpi_date") == yesterday) & (F.col("searches") >= min_searches))
            .select("query", "searches", "clickthroughs", "zero_result_rate")
            .orderBy(F.col("zero_result_rate").desc_nulls_last(), F.col("query").asc_nulls_first())
            .limit(k))


def placement_rpm(ad_yield: DataFrame, as_of="2025-11-30", days: int = 14) -> DataFrame:
    """Revenue, impressions and RPM (a ratio of sums) per placement and format."""
    return (ad_yield.filter(trailing("kpi_date", as_of, days))
            .groupBy("placement", "ad_format")
            .agg(F.sum("revenue_usd").alias("revenue"),
                 F.sum("impressions").cast("bigint").alias("imps"))
            .select("placement", "ad_format", "revenue", "imps", rpm("revenue", "imps").alias("rpm"))
            .orderBy(F.col("rpm").desc_nulls_last(), F.col("placement").asc_nulls_first(),
                     F.col("ad_format").asc_nulls_first()))


def genre_completion(content_daily: DataFrame, as_of="2025-11-30", days: int = 7) -> DataFrame:
    """Summed completions over summed views per genre; may exceed 1."""
    return (content_daily.filter(trailing("kpi_date", as_of, days))
            .groupBy("genre")
            .agg(ratio(F.sum("completion_events"), F.sum("views")).alias("completion_rate"))
            .orderBy(F.col("completion_rate").desc_nulls_last(), F.col("genre").asc_nulls_first()))


def returning_user_trend(returning_daily: DataFrame, as_of="2025-11-30", days: int = 30
                         ) -> DataFrame:
    """The returning-user view over the trailing window, in date order.

    The view must be computed over sessions reaching ``lookback`` days before
    the window (see ``sessions_since``) so trimming never changes a row.
    """
    return returning_daily.filter(trailing("kpi_date", as_of, days)).orderBy("kpi_date")


def sessions_since(sessions: DataFrame, as_of, days: int, lookback: int = 7) -> DataFrame:
    """Sessions a returning-user window needs: from ``as_of - days - lookback``
    to ``as_of``; the bound reaches the Parquet scan as a partition filter."""
    return sessions.filter(trailing("session_date", as_of, days + lookback))


def user_watch_time(sessions: DataFrame, as_of="2025-11-30", days: int = 30) -> DataFrame:
    """Summed session watch time per user over the trailing window."""
    return (sessions.filter(trailing("session_date", as_of, days))
            .groupBy("user_id")
            .agg(F.sum("total_watch_time_sec").cast("bigint").alias("wt")))


SLICES = 1024  # that a range of values is counted in at once


def exact_percentile(rows: DataFrame, column: str, p: float) -> int | None:
    """The smallest value of a whole-number column with at least ``p`` of all values at or below it.

    Values are counted in ``SLICES`` equal ranges, then those of the range in which the
    share is reached, until a range holds one value.  So nothing is sorted, each pass
    returns at most ``SLICES`` counts, and seven passes narrow down any 64-bit range.  NULLs are left
    out; without values the result is None.
    """
    values = stage_columns(rows.sparkSession, rows.select(F.col(column).alias("v")).dropna(), "percentile")
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    wanted = max(1, math.ceil(Decimal(str(p)) * n))
    while n and low < high:
        width = -(-(high - low + 1) // SLICES)
        number = F.expr(f"cast((cast(v as decimal(20, 0)) - {low}) div {width} as int)")
        counts = values.filter(F.col("v").between(low, high)).groupBy(number.alias("slice")).count().orderBy("slice")
        for found, count in counts.collect():
            if count >= wanted:
                low, high = low + found * width, min(high, low + (found + 1) * width - 1)
                break
            wanted -= count
    return low


def power_users(sessions: DataFrame, as_of="2025-11-30", days: int = 30, p: float = 0.99,
                accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Users whose watch time reaches the ``p`` percentile across users; ties kept.

    By default the cutoff is approximate.  It comes from a mergeable quantile sketch over
    all users (partial sketches per task, merged once) and enters the filter as a scalar
    subquery: one value, no join and nothing collected by the caller.
    ``accuracy`` bounds the rank error of the cutoff to about ``1 / accuracy``
    of the users.  ``exact`` takes the true cutoff instead, in a few passes over the sums.
    """
    watch = user_watch_time(sessions, as_of, days)
    if exact:
        watch = stage_columns(sessions.sparkSession, watch, "watch-time")
        cutoff = F.lit(exact_percentile(watch, "wt", p))
    else:
        cutoff = watch.agg(F.percentile_approx("wt", p, accuracy)).scalar()
    return (watch.filter(F.col("wt") >= cutoff)
            .orderBy(F.col("wt").desc(), F.col("user_id").asc_nulls_first()))


def search_funnel(search: DataFrame, playback: DataFrame, as_of="2025-11-30", days: int = 7
                  ) -> DataFrame:
    """Daily searches, clickthroughs and plays with search CTR and click-to-play rate.

    Plays are every play of the day, so the last rate can exceed 1; days with
    plays but no searches do not appear.
    """
    none = F.lit(None).cast("bigint")
    searches = search.select("event_date", F.lit(1).alias("search"), "clicked_content_id", none.alias("play"))
    plays = playback.filter(F.col("event_type") == "play").select(
        "event_date", none.alias("search"), F.lit(None).cast("string").alias("clicked_content_id"),
        F.lit(1).alias("play"))
    daily = (searches.unionByName(plays).filter(trailing("event_date", as_of, days))
             .groupBy(F.col("event_date").alias("d"))
             .agg(F.count("search").alias("searches"),
                  F.count("clicked_content_id").alias("clickthroughs"),
                  F.nullif(F.count("play"), F.lit(0)).alias("plays")))
    return (daily.filter("searches > 0")
            .select("d", "searches", "clickthroughs", "plays",
                    ratio("clickthroughs", "searches").alias("search_ctr"),
                    ratio("plays", "clickthroughs").alias("click_to_play_rate"))
            .orderBy("d"))


def views_by_local_date(playback: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Daily plays and distinct viewers by the calendar date in a business time zone."""
    return (playback.filter(F.col("event_type") == "play")
            .groupBy(local_date("event_ts", tz).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct("user_id").alias("unique_viewers")))
