"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.feeds import FEED_SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """An instant from ISO text, read as UTC."""
    v = dt.datetime.fromisoformat(s)
    return v if v.tzinfo else v.replace(tzinfo=UTC)


def raw(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """A raw feed with its declared schema; missing columns are NULL."""
    schema = FEED_SCHEMAS[feed]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


_event_no = [0]


def event(**kw) -> dict:
    """A valid client event; keyword arguments override the defaults."""
    _event_no[0] += 1
    base = {
        "event_id": f"e{_event_no[0]}", "user_id": "u1", "session_id": "s1", "content_id": "c1",
        "event_type": "play", "event_ts": ts("2025-11-10T10:00:00"), "platform": "web",
        "device_type": "phone", "os": "ios", "app_version": "1.0", "country": "spain",
        "region": "europe", "ingestion_timestamp": ts("2025-11-10T10:00:05"),
        "source_file": "f1",
    }
    base.update(kw)
    return base
