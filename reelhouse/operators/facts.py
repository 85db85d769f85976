"""Facts: validated, standardized and deduplicated event tables.

Client events are checked once (see ``quality``), standardized, deduplicated
as a whole and only then split into the playback, search, quality and session
facts, so a re-delivered event can never be counted in two facts or twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import (
    clean_id,
    clean_lower,
    clean_upper,
    parse_whole_seconds,
    utc_date,
)
from reelhouse.operators.dedup import dedup_with_fallback, flag_keys, latest_per_key
from reelhouse.operators.dimensions import device_key, geo_key, platform_key
from reelhouse.operators.quality import (
    PLAYBACK_TYPES,
    QOE_TYPES,
    ad_event_rules,
    split_valid,
    user_event_rules,
)

# Key of an event delivered without an id: one event per distinct combination.
COMPOUND_EVENT_KEY = ("user_id", "session_id", "content_id", "event_type", "event_ts")

ATTRIBUTES = ("platform", "device_type", "os", "app_version", "country", "region")

# Copies delivered at the same time in the same file are ordered by the columns
# the event facts carry, non-NULL values first, so the surviving copy does not
# depend on task order.  The raw payload (props) is left out: only the replay
# job reads it, and other jobs should not have to.
TIE_BREAK = ("session_id", "content_id", "user_id", "event_type", "event_ts", "watch_time_sec",
             "query", "clicked_content_id", "error_code", *ATTRIBUTES)


def split_user_events(user_events_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` raw client events under the user-event rules."""
    return split_valid(user_events_raw, user_event_rules())


def standardize_events(valid_events: DataFrame) -> DataFrame:
    """Trim ids (blank as NULL), fold types and attributes, parse watch time.
    ``query`` and ``props`` are kept as sent."""
    return valid_events.select(
        clean_id("event_id").alias("event_id"),
        clean_id("user_id").alias("user_id"),
        clean_id("session_id").alias("session_id"),
        clean_id("content_id").alias("content_id"),
        F.lower(F.trim("event_type")).alias("event_type"),
        "event_ts",
        parse_whole_seconds("watch_time_sec").alias("watch_time_sec"),
        "query",
        clean_id("clicked_content_id").alias("clicked_content_id"),
        clean_upper("error_code").alias("error_code"),
        *[clean_lower(a).alias(a) for a in ATTRIBUTES],
        "props",
        "ingestion_timestamp",
        "source_file",
    )


#: Columns of deduplicated events, which the lake stores under ``silver/events``.
EVENT_COLUMNS = ["event_id", "user_id", "session_id", "content_id", "event_type", "event_ts", "watch_time_sec",
                 "query", "clicked_content_id", "error_code", *ATTRIBUTES, "props", "ingestion_timestamp",
                 "source_file", "event_date"]


def dedup_events(std_events: DataFrame) -> DataFrame:
    """One row per event: same ``event_id``, or same compound key when the id is
    missing.  The latest delivery (then the greatest source file) survives.

    The UTC ``event_date`` is derived from the surviving copy, after the shuffle,
    so facts that need the date and sessions, which don't, share one deduplication.
    """
    order = ([F.col("ingestion_timestamp").desc_nulls_last(),
              F.col("source_file").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in TIE_BREAK])
    return (dedup_with_fallback(std_events, "event_id", COMPOUND_EVENT_KEY, order)
            .withColumn("event_date", utc_date("event_ts")))


def event_key() -> Column:
    """A number for each event: of its id, or of its compound key where it has none."""
    return F.when(F.col("event_id").isNotNull(), F.xxhash64("event_id")).otherwise(
        F.xxhash64(F.lit("no id"), *COMPOUND_EVENT_KEY))


def dedup_whole_events(std_events: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_events`, for jobs that store events with all their columns.

    Few events have copies.  They are found from the events' numbers alone, and only they
    are exchanged; all others stay in the task that read them.
    """
    repeated = std_events.groupBy(event_key().alias("key")).count().filter("count > 1").select("key")
    flagged = flag_keys(std_events, event_key(), repeated, "__repeated")
    single = flagged.filter(~F.col("__repeated")).drop("__repeated").withColumn("event_date", utc_date("event_ts"))
    return dedup_events(flagged.filter("__repeated").drop("__repeated")).unionByName(single)


def silver_events(user_events_raw: DataFrame) -> DataFrame:
    """Valid, standardized, deduplicated client events of every type."""
    valid, _ = split_user_events(user_events_raw)
    return dedup_events(standardize_events(valid))


FACT_PLAYBACK_COLUMNS = ["event_id", "user_id", "session_id", "content_id", "event_type",
                         "watch_time_sec", "event_ts", "event_date"]


def fact_playback(events: DataFrame) -> DataFrame:
    """Playback events (play, pause, complete, like, share)."""
    return events.filter(F.col("event_type").isin(*PLAYBACK_TYPES)).select(*FACT_PLAYBACK_COLUMNS)


FACT_SEARCH_COLUMNS = ["event_id", "user_id", "session_id", "query", "clicked_content_id",
                       "event_ts", "event_date"]


def fact_search(events: DataFrame) -> DataFrame:
    """Search events with the query exactly as sent and any clicked title."""
    return events.filter(F.col("event_type") == "search").select(*FACT_SEARCH_COLUMNS)


FACT_QOE_COLUMNS = ["event_id", "user_id", "session_id", "content_id", "event_type",
                    "error_code", "platform", "device_type", "event_ts", "event_date"]


def fact_qoe(events: DataFrame) -> DataFrame:
    """Quality-of-experience events: buffering, errors, or any row with an error code."""
    keep = F.col("event_type").isin(*QOE_TYPES) | F.col("error_code").isNotNull()
    return events.filter(keep).select(*FACT_QOE_COLUMNS)


FACT_SESSIONS_COLUMNS = ["session_id", "user_id", "session_date", "start_ts", "end_ts",
                         "geo_key", "platform_key", "device_key", "total_events",
                         "total_watch_time_sec"]


def sessions_with_attributes(events: DataFrame) -> DataFrame:
    """One row per client session with its measures, its first event's client
    attributes and the surrogate keys of those attributes.

    The session's user and client attributes come from its earliest event
    (ties: smallest event id, NULL last).  All measures are partial-aggregated
    map-side, so a very long session costs one small row per task.
    """
    first = F.min(F.struct(
        F.col("event_ts"),
        F.col("event_id").isNull(),
        F.col("event_id"),
        F.col("user_id"),
        *[F.col(a) for a in ATTRIBUTES],
    )).alias("first")
    sessions = (events.filter(F.col("session_id").isNotNull())
                .groupBy("session_id")
                .agg(first,
                     F.min("event_ts").alias("start_ts"),
                     F.max("event_ts").alias("end_ts"),
                     F.count(F.lit(1)).alias("total_events"),
                     F.coalesce(F.sum("watch_time_sec"), F.lit(0)).cast("bigint")
                     .alias("total_watch_time_sec")))
    f = "first."
    return sessions.select(
        "session_id",
        F.col(f + "user_id").alias("user_id"),
        utc_date("start_ts").alias("session_date"),
        "start_ts",
        "end_ts",
        geo_key(f + "country", f + "region").alias("geo_key"),
        platform_key(f + "platform").alias("platform_key"),
        device_key(f + "device_type", f + "os", f + "app_version").alias("device_key"),
        "total_events",
        "total_watch_time_sec",
        *[F.col(f + a).alias(a) for a in ATTRIBUTES],
    )


def fact_sessions(events: DataFrame) -> DataFrame:
    """One row per client session, its attributes referenced by surrogate keys."""
    return sessions_with_attributes(events).select(*FACT_SESSIONS_COLUMNS)


# --- sessions from inactivity gaps ----------------------------------------------

def sessions_by_gap(events: DataFrame, gap_seconds: int = 1800,
                    chunk_seconds: int = 3600) -> DataFrame:
    """Sessions derived from each user's event times, ignoring client session ids.

    A new session starts at a user's first event and at every event more than
    ``gap_seconds`` after the previous one.

    A per-user window would put a very active account in one task, so the
    timeline is cut into ``chunk_seconds`` slices: sessions are found inside
    each (user, slice) in parallel, then stitched across slice borders using
    one summary row per (user, slice).  The stitching window only ever sees as
    many rows per user as there are slices in the data's time range.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    chunk = F.lit(chunk_seconds * 1_000_000)
    e = (events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
         .select("user_id",
                 F.unix_micros("event_ts").alias("t"),
                 F.coalesce(F.col("watch_time_sec"), F.lit(0)).alias("w")))
    e = e.withColumn("chunk", F.floor(F.col("t") / chunk))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("t")
    starts = F.coalesce(F.col("t") - F.lag("t").over(in_chunk) > gap, F.lit(True))
    e = e.withColumn("is_start", starts.cast("int"))
    e = e.withColumn("local_no", F.sum("is_start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = (e.groupBy("user_id", "chunk", "local_no")
             .agg(F.min("t").alias("start"), F.max("t").alias("end"),
                  F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")))

    per_chunk = (local.groupBy("user_id", "chunk")
                 .agg(F.min("start").alias("min_t"), F.max("end").alias("max_t"),
                      F.max("local_no").alias("n_local"),
                      F.max_by("start", "local_no").alias("last_start")))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    merges_prev = F.coalesce(F.col("min_t") - F.lag("max_t").over(by_chunk) <= gap, F.lit(False))
    per_chunk = per_chunk.withColumn("merges_prev", merges_prev)
    anchor = (F.when(F.col("n_local") > 1, F.col("last_start"))
              .when(~F.col("merges_prev"), F.col("min_t")))
    per_chunk = per_chunk.withColumn("tail_start", F.last(anchor, ignorenulls=True).over(
        by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_chunk = per_chunk.withColumn(
        "head_start",
        F.when(~F.col("merges_prev"), F.col("min_t"))
        .otherwise(F.lag("tail_start").over(by_chunk)))

    stitched = (local.join(per_chunk.select("user_id", "chunk", "head_start"),
                           ["user_id", "chunk"])
                .withColumn("session_key",
                            F.when(F.col("local_no") == 1, F.col("head_start"))
                            .otherwise(F.col("start"))))
    sessions = (stitched.groupBy("user_id", "session_key")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                     F.sum("n").alias("total_events"), F.sum("w").alias("total_watch_time_sec")))
    return sessions.select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        utc_date(F.timestamp_micros("start")).alias("session_date"),
        F.col("total_events").cast("bigint"),
        F.col("total_watch_time_sec").cast("bigint"),
    )


# --- other feeds -----------------------------------------------------------------

FACT_AD_EVENTS_COLUMNS = ["ad_event_id", "event_type", "event_ts", "event_date", "campaign_id",
                          "placement", "ad_format", "content_id", "user_id", "revenue_usd"]


def split_ad_events(ad_events_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(ad_events_raw, ad_event_rules())


def fact_ad_events(ad_events_raw: DataFrame) -> DataFrame:
    """Valid impressions and clicks, one row per ad event id; the latest delivery
    wins because a resent copy may correct the revenue."""
    valid, _ = split_ad_events(ad_events_raw)
    std = valid.select(
        F.trim("ad_event_id").alias("ad_event_id"),
        F.lower(F.trim("event_type")).alias("event_type"),
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        "campaign_id",
        clean_lower("placement").alias("placement"),
        clean_lower("ad_format").alias("ad_format"),
        clean_id("content_id").alias("content_id"),
        clean_id("user_id").alias("user_id"),
        "revenue_usd",
        "ingestion_timestamp",
    )
    order = [F.col("ingestion_timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("revenue_usd", "event_type", "event_ts")]
    return latest_per_key(std, ["ad_event_id"], order).select(*FACT_AD_EVENTS_COLUMNS)


FACT_PAYMENTS_COLUMNS = ["payment_id", "user_id", "subscription_id", "amount_usd", "currency",
                         "status", "event_ts", "event_date"]


def fact_payments(payment_raw: DataFrame) -> DataFrame:
    """One row per payment id with its latest exported status; amounts unconverted."""
    std = payment_raw.select(
        "payment_id",
        F.col("user_id"),
        "subscription_id",
        "amount_usd",
        F.upper(F.trim("currency")).alias("currency"),
        F.lower(F.trim("status")).alias("status"),
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        "ingestion_timestamp",
    )
    order = [F.col("ingestion_timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("status", "amount_usd", "event_ts")]
    return latest_per_key(std, ["payment_id"], order).select(*FACT_PAYMENTS_COLUMNS)


FACT_SOCIAL_COLUMNS = ["signal_id", "content_id", "source", "sentiment_score", "mentions",
                       "event_ts", "event_date"]


def fact_social_signals(social_signals_raw: DataFrame) -> DataFrame:
    """One row per scored post, the source of daily sentiment per title."""
    std = social_signals_raw.select(
        "signal_id",
        clean_id("content_id").alias("content_id"),
        F.lower(F.trim("source")).alias("source"),
        "sentiment_score",
        "mentions",
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        "ingestion_timestamp",
    )
    order = [F.col("ingestion_timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("sentiment_score", "mentions", "event_ts")]
    return latest_per_key(std, ["signal_id"], order).select(*FACT_SOCIAL_COLUMNS)
