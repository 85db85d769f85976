"""Declared schemas of the raw feeds and their readers.

Every feed is read with an explicit ``StructType``: no inference, so a file
whose columns change type fails loudly instead of silently re-typing a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, D, I, L = T.StringType(), T.TimestampType(), T.DateType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Client event stream (the largest feed).
USER_EVENTS_RAW = _schema(
    ("event_id", S), ("user_id", S), ("session_id", S), ("content_id", S), ("event_type", S),
    ("event_ts", TS), ("watch_time_sec", S), ("query", S), ("clicked_content_id", S),
    ("error_code", S), ("platform", S), ("device_type", S), ("os", S), ("app_version", S),
    ("country", S), ("region", S), ("props", S), ("ingestion_timestamp", TS), ("source_file", S),
)

# Ad server export.
AD_EVENTS_RAW = _schema(
    ("ad_event_id", S), ("event_type", S), ("event_ts", TS), ("campaign_id", L), ("placement", S),
    ("ad_format", S), ("content_id", S), ("user_id", S), ("revenue_usd", MONEY),
    ("ingestion_timestamp", TS),
)

# Catalog export: one row per version of a title.
CONTENT_RAW = _schema(
    ("content_id", S), ("title", S), ("genre", S), ("content_type", S), ("language", S),
    ("duration_sec", I), ("release_date", D), ("synopsis", S), ("updated_at", TS),
    ("ingestion_timestamp", TS),
)

# Viewer profiles: one row per profile version.
USER_PROFILE_RAW = _schema(
    ("user_id", S), ("country", S), ("region", S), ("language", S), ("birth_year", I),
    ("signup_ts", TS), ("updated_at", TS), ("ingestion_timestamp", TS),
)

# Subscription records: one row per state change.
SUBSCRIPTION_RAW = _schema(
    ("subscription_id", L), ("user_id", S), ("plan_name", S), ("status", S), ("start_date", D),
    ("end_date", D), ("price_usd", MONEY), ("updated_at", TS), ("ingestion_timestamp", TS),
)

# Billing events.
PAYMENT_RAW = _schema(
    ("payment_id", L), ("user_id", S), ("subscription_id", L), ("amount_usd", MONEY),
    ("currency", S), ("status", S), ("event_ts", TS), ("ingestion_timestamp", TS),
)

# Ad campaigns: one row per version.
CAMPAIGN_RAW = _schema(
    ("campaign_id", L), ("campaign_name", S), ("advertiser", S), ("start_date", D),
    ("end_date", D), ("budget_usd", MONEY), ("status", S), ("updated_at", TS),
    ("ingestion_timestamp", TS),
)

# Social listening: one row per scored post.
SOCIAL_SIGNALS_RAW = _schema(
    ("signal_id", L), ("content_id", S), ("source", S), ("sentiment_score", T.DecimalType(5, 4)),
    ("mentions", I), ("post_text", S), ("event_ts", TS), ("ingestion_timestamp", TS),
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "user_events_raw": USER_EVENTS_RAW,
    "ad_events_raw": AD_EVENTS_RAW,
    "content_raw": CONTENT_RAW,
    "user_profile_raw": USER_PROFILE_RAW,
    "subscription_raw": SUBSCRIPTION_RAW,
    "payment_raw": PAYMENT_RAW,
    "campaign_raw": CAMPAIGN_RAW,
    "social_signals_raw": SOCIAL_SIGNALS_RAW,
}

# The search service's log: one row per answer, joined to client searches by ``event_id``.
SEARCH_RESULTS_RAW = _schema(
    ("response_id", L), ("event_id", S), ("result_count", I), ("served_ts", TS),
    ("ingestion_timestamp", TS),
)

# Exchange rates: US dollars per unit, one row per currency and working day, some published again.
FX_RATES_RAW = _schema(
    ("currency", S), ("rate_date", D), ("usd_per_unit", T.DecimalType(18, 8)), ("ingestion_timestamp", TS),
)

# Logs and lists that single marts read; they are not part of the daily build.
LOG_SCHEMAS: dict[str, T.StructType] = {"search_results_raw": SEARCH_RESULTS_RAW, "fx_rates_raw": FX_RATES_RAW}

# The daily batch exports (everything but the event stream).
BATCH_FEEDS = (
    "content_raw", "user_profile_raw", "subscription_raw", "campaign_raw",
    "payment_raw", "social_signals_raw", "ad_events_raw",
)

# Feeds whose rows are timestamped events (they carry ``event_ts``).
EVENT_FEEDS = ("user_events_raw", "ad_events_raw", "payment_raw", "social_signals_raw")


def feed_path(root: str, feed: str) -> str:
    """Location of a raw feed under ``root``: ``{root}/{feed}.parquet``."""
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its declared schema."""
    schema = FEED_SCHEMAS[feed] if feed in FEED_SCHEMAS else LOG_SCHEMAS[feed]
    return spark.read.schema(schema).format(fmt).load(feed_path(root, feed))
