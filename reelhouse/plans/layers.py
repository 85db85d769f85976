"""The silver and gold layers as lazily built DataFrames over a set of raw feeds.

``Layers`` wires the operators together once: each property is a DataFrame
plan built on first use and shared afterwards, so a job that reads one fact
twice gets one plan whose exchanges Spark can reuse.  Nothing is computed
until an action or a write runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import dimensions, facts, marts, views
from reelhouse.operators.quality import quarantine_records
from reelhouse.sources.feeds import FEED_SCHEMAS, read_feed

RUN_TS = marts.RUN_TS_DEFAULT
AS_OF = dt.date(2025, 11, 30)


class RawFeeds(Mapping):
    """The raw feeds under one folder, each read with its declared schema on
    first access; ``replaced`` swaps in other DataFrames for some feeds."""

    def __init__(self, spark: SparkSession, root: str,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._frames:
            if feed not in FEED_SCHEMAS:
                raise KeyError(feed)
            self._frames[feed] = read_feed(self.spark, self.root, feed)
        return self._frames[feed]

    def __iter__(self):
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)

    def replaced(self, frames: Mapping[str, DataFrame]) -> RawFeeds:
        return RawFeeds(self.spark, self.root, {**self._frames, **frames})


class Layers:
    """Dimensions, facts, marts and views derived from raw feed DataFrames."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame],
                 run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF):
        self.spark = spark
        self.raw = raw if isinstance(raw, RawFeeds) else dict(raw)
        self.run_ts = run_ts
        self.as_of = as_of

    @classmethod
    def open(cls, spark: SparkSession, root: str | Layers, **kwargs) -> Layers:
        """Layers over the raw feeds stored under ``root`` (``{root}/{feed}.parquet``).

        A feed is only opened when a layer first needs it.  Layers that are open
        already, such as those of a stored lake, are returned as they are.
        """
        if isinstance(root, Layers):
            return root
        return cls(spark, RawFeeds(spark, root), **kwargs)

    def with_raw(self, **frames: DataFrame) -> Layers:
        """The same layers over some replaced raw feeds."""
        raw = (self.raw.replaced(frames) if isinstance(self.raw, RawFeeds)
               else {**self.raw, **frames})
        return Layers(self.spark, raw, self.run_ts, self.as_of)

    def with_events(self, events: DataFrame) -> Layers:
        """The same layers with the deduplicated client events taken from ``events``
        (typically a stored copy), so every event fact reuses one deduplication."""
        out = Layers(self.spark, self.raw, self.run_ts, self.as_of)
        out.__dict__["events"] = events
        return out

    # --- quality -----------------------------------------------------------------
    @cached_property
    def _user_split(self) -> tuple[DataFrame, DataFrame]:
        return facts.split_user_events(self.raw["user_events_raw"])

    @property
    def valid_events(self) -> DataFrame:
        return self._user_split[0]

    @property
    def rejected_events(self) -> DataFrame:
        return self._user_split[1]

    @cached_property
    def quarantine_events(self) -> DataFrame:
        user = quarantine_records(self.rejected_events, "user_events_raw", "event_id")
        _, ad_rejected = facts.split_ad_events(self.raw["ad_events_raw"])
        ads = quarantine_records(ad_rejected, "ad_events_raw", "ad_event_id")
        return user.unionByName(ads)

    # --- silver --------------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return facts.dedup_events(facts.standardize_events(self.valid_events))

    @property
    def whole_events(self) -> DataFrame:
        """The same rows as ``events``, for jobs that store them with all their columns."""
        if "events" in self.__dict__:
            return self.events
        return facts.dedup_whole_events(facts.standardize_events(self.valid_events))

    @cached_property
    def fact_playback(self) -> DataFrame:
        return facts.fact_playback(self.events)

    @cached_property
    def fact_search(self) -> DataFrame:
        return facts.fact_search(self.events)

    @cached_property
    def fact_qoe(self) -> DataFrame:
        return facts.fact_qoe(self.events)

    @cached_property
    def _sessions_wide(self) -> DataFrame:
        return facts.sessions_with_attributes(self.events)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return self._sessions_wide.select(*facts.FACT_SESSIONS_COLUMNS)

    @cached_property
    def fact_ad_events(self) -> DataFrame:
        return facts.fact_ad_events(self.raw["ad_events_raw"])

    @cached_property
    def fact_payments(self) -> DataFrame:
        return facts.fact_payments(self.raw["payment_raw"])

    @cached_property
    def fact_social_signals(self) -> DataFrame:
        return facts.fact_social_signals(self.raw["social_signals_raw"])

    @cached_property
    def dim_content(self) -> DataFrame:
        return dimensions.dim_content(self.raw["content_raw"])

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.dim_user(self.raw["user_profile_raw"])

    @cached_property
    def dim_subscription(self) -> DataFrame:
        return dimensions.dim_subscription(self.raw["subscription_raw"])

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.raw["campaign_raw"])

    @cached_property
    def dim_geo(self) -> DataFrame:
        return dimensions.dim_geo(self.valid_events)

    @cached_property
    def dim_device(self) -> DataFrame:
        return dimensions.dim_device(self.valid_events)

    @cached_property
    def dim_platform(self) -> DataFrame:
        return dimensions.dim_platform(self.valid_events)

    @cached_property
    def sessions_enriched(self) -> DataFrame:
        """Sessions with their client attributes.  Built from events, the
        attributes the keys stand for are already at hand, so the dimension
        joins of the stored view (``views.sessions_enriched``) are not needed."""
        return self._sessions_wide.select(*views.SESSIONS_ENRICHED_COLUMNS)

    @cached_property
    def playback_enriched(self) -> DataFrame:
        return views.playback_enriched(self.fact_playback, self.dim_content, self.dim_user)

    # --- gold ----------------------------------------------------------------------
    @cached_property
    def content_daily_kpis(self) -> DataFrame:
        return marts.content_daily_kpis(self.fact_playback, self.fact_ad_events,
                                        self.fact_social_signals, self.dim_content, self.run_ts)

    @cached_property
    def audience_daily_engagement(self) -> DataFrame:
        return marts.audience_daily_engagement(self.sessions_enriched, self.run_ts)

    @cached_property
    def subscription_daily_summary(self) -> DataFrame:
        return marts.subscription_daily_summary(self.dim_subscription, self.as_of, self.run_ts)

    @cached_property
    def ad_daily_yield(self) -> DataFrame:
        return marts.ad_daily_yield(self.fact_ad_events, self.run_ts)

    @cached_property
    def discovery_daily(self) -> DataFrame:
        return marts.discovery_daily(self.fact_search, self.run_ts)

    @cached_property
    def qoe_daily_summary(self) -> DataFrame:
        return marts.qoe_daily_summary(self.fact_qoe, self.run_ts)

    # --- KPI views -----------------------------------------------------------------
    @cached_property
    def kpi_content_daily(self) -> DataFrame:
        return views.kpi_content_daily(self.content_daily_kpis)

    @cached_property
    def kpi_audience_daily(self) -> DataFrame:
        return views.kpi_audience_daily(self.audience_daily_engagement, self.sessions_enriched)

    @cached_property
    def kpi_discovery_daily(self) -> DataFrame:
        return views.kpi_discovery_daily(self.discovery_daily)

    @cached_property
    def kpi_ad_daily(self) -> DataFrame:
        return views.kpi_ad_daily(self.ad_daily_yield)

    @cached_property
    def kpi_subscription_daily(self) -> DataFrame:
        return views.kpi_subscription_daily(self.subscription_daily_summary)

    @cached_property
    def returning_users_daily(self) -> DataFrame:
        return views.returning_users_daily(self.fact_sessions)

    # --- table groups --------------------------------------------------------------
    def dimension_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}

    def fact_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FACTS}

    def mart_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MARTS}


DIMENSIONS = ("dim_content", "dim_user", "dim_subscription", "dim_campaign", "dim_device",
              "dim_geo", "dim_platform")

# Facts and the date column each one is partitioned by.
FACTS = {
    "fact_playback": "event_date",
    "fact_sessions": "session_date",
    "fact_search": "event_date",
    "fact_qoe": "event_date",
    "fact_ad_events": "event_date",
    "fact_payments": "event_date",
    "fact_social_signals": "event_date",
}

MARTS = ("content_daily_kpis", "audience_daily_engagement", "subscription_daily_summary",
         "ad_daily_yield", "discovery_daily", "qoe_daily_summary")
