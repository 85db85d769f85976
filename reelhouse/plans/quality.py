"""Data-quality, observability and alerting jobs over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import checks
from reelhouse.operators.quality import (
    ad_event_rules,
    reasons_breakdown,
    rule_counts,
    user_event_rules,
)
from reelhouse.plans.common import publish
from reelhouse.plans.layers import RUN_TS, Layers
from reelhouse.sources.feeds import EVENT_FEEDS, FEED_SCHEMAS, read_feed


def _feeds(spark: SparkSession, root: str, names=tuple(FEED_SCHEMAS)) -> dict[str, DataFrame]:
    return {n: read_feed(spark, root, n) for n in names}


def quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined client events per rejection reason, with their share."""
    return reasons_breakdown(Layers.open(spark, root).rejected_events)


def dq_metrics(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Checked and failed rows per table and rule for one run."""
    return (rule_counts(read_feed(spark, root, "user_events_raw"), "user_events_raw",
                        user_event_rules(), run_ts)
            .unionByName(rule_counts(read_feed(spark, root, "ad_events_raw"), "ad_events_raw",
                                     ad_event_rules(), run_ts)))


def dq_metrics_run(spark: SparkSession, root: str, run_ts=RUN_TS, lake: str | None = None
                   ) -> DataFrame:
    """Store one run's quality metrics in the ``dq_metrics`` table and return them."""
    return publish(spark, dq_metrics(spark, root, run_ts), "dq_metrics", "quality", lake=lake,
                   run_ts=run_ts)


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Missing key values in each raw feed."""
    return checks.check_not_null_keys(_feeds(spark, root))


def check_accepted_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event types outside the taxonomy in the user and ad event feeds."""
    return checks.check_accepted_event_types(read_feed(spark, root, "user_events_raw"),
                                             read_feed(spark, root, "ad_events_raw"))


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once in feeds whose ids should identify one event."""
    return checks.check_unique_ids(_feeds(spark, root, EVENT_FEEDS))


def check_freshness(spark: SparkSession, root: str, as_of="2025-11-30", max_lag_days: int = 1
                    ) -> DataFrame:
    """Whether each event feed has data up to the expected date."""
    return checks.check_freshness(_feeds(spark, root, EVENT_FEEDS), as_of, max_lag_days)


def stream_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late client events land, per arrival date."""
    return checks.stream_lag(read_feed(spark, root, "user_events_raw"))


def monthly_stream_lag(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Store each day's lag sketch and return how late client events landed per month."""
    daily = checks.daily_lag_sketches(read_feed(spark, root, "user_events_raw"))
    return checks.lag_over_periods(publish(spark, daily, "stream_lag_daily", "quality", lake=lake))


def quarantine_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows rejected per feed and arrival date."""
    return (checks.quarantine_rate("user_events_raw", read_feed(spark, root, "user_events_raw"),
                                   user_event_rules())
            .unionByName(checks.quarantine_rate("ad_events_raw",
                                                read_feed(spark, root, "ad_events_raw"),
                                                ad_event_rules())))


def alert_dq_spike(spark: SparkSession, root: str, baseline_days: int = 7, factor: float = 2.0
                   ) -> DataFrame:
    """Quality rules whose daily failures jump above their trailing mean."""
    daily = (checks.daily_rule_failures("user_events_raw",
                                        read_feed(spark, root, "user_events_raw"),
                                        user_event_rules())
             .unionByName(checks.daily_rule_failures("ad_events_raw",
                                                     read_feed(spark, root, "ad_events_raw"),
                                                     ad_event_rules())))
    return checks.alert_dq_spike(daily, baseline_days, factor)


def alert_no_data(spark: SparkSession, root: str, start="2025-11-01", end="2025-11-30"
                  ) -> DataFrame:
    """Dates in a range on which an event feed has no events."""
    return checks.alert_no_data(spark, _feeds(spark, root, EVENT_FEEDS), start, end)


def alert_dau_drop(spark: SparkSession, root: str, baseline_days: int = 7, drop: float = 0.3
                   ) -> DataFrame:
    """Days whose active users fall well below their trailing mean."""
    return checks.alert_dau_drop(Layers.open(spark, root).returning_users_daily, baseline_days,
                                 drop)
