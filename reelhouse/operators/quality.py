"""Required-field and type rules, quarantine routing and quality metrics.

A rule is a named boolean Column that is true when a row fails.  Valid rows
are kept with one combined test; only rejected rows get a ``reasons`` array
listing every rule they break, in rule order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import is_blank, ts_lit

# The event taxonomy: playback, search and quality types of the client events.
PLAYBACK_TYPES = ("play", "pause", "complete", "like", "share")
USER_EVENT_TYPES = ("play", "pause", "complete", "like", "share", "search", "buffer", "error")
QOE_TYPES = ("buffer", "error")
# Ad server event types.
AD_EVENT_TYPES = ("impression", "click")

REASONS = "reasons"

# JSON rendering of raw rows: timestamps keep their microseconds and offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class Rule(NamedTuple):
    """A quality rule: ``failed`` is true for rows that break it."""

    name: str
    failed: Column


def _not_in(c: Column, accepted: tuple[str, ...]) -> Column:
    """NULL, or not one of ``accepted`` after trimming and lower-casing."""
    return F.coalesce(~F.lower(F.trim(c)).isin(*accepted), F.lit(True))


def user_event_rules() -> list[Rule]:
    """Rules for raw client events, in reporting order."""
    wt = F.trim(F.col("watch_time_sec"))
    return [
        Rule("missing_event_ts", F.col("event_ts").isNull()),
        Rule("missing_user_id", is_blank("user_id")),
        Rule("bad_event_type", _not_in(F.col("event_type"), USER_EVENT_TYPES)),
        Rule("bad_watch_time",
             F.coalesce(~((wt == F.lit("")) | wt.rlike(r"\A[0-9]+\z")), F.lit(False))),
    ]


def ad_event_rules() -> list[Rule]:
    """Rules for the ad server export, in reporting order."""
    return [
        Rule("missing_ad_event_id", is_blank("ad_event_id")),
        Rule("missing_event_ts", F.col("event_ts").isNull()),
        Rule("bad_event_type", _not_in(F.col("event_type"), AD_EVENT_TYPES)),
    ]


def accept_unknown_watch_time(user_events_raw: DataFrame, unknown_values: Sequence[str] = ("n/a",)) -> DataFrame:
    """Client events with watch times that mean "unknown" as NULL, which the rules accept.

    Values are compared trimmed and without regard to case.
    """
    sent = F.col("watch_time_sec")
    unknown = F.lower(F.trim(sent)).isin([value.strip().lower() for value in unknown_values])
    return user_events_raw.withColumn("watch_time_sec", F.when(~F.coalesce(unknown, F.lit(False)), sent))


def with_reasons(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``reasons``: the names of every failed rule, in rule order."""
    return df.withColumn(
        REASONS, F.array_compact(F.array(*[F.when(r.failed, F.lit(r.name)) for r in rules])))


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejected)``; rejected rows keep their ``reasons``.

    Valid plus rejected rows always equal the input rows.
    """
    any_failed = rules[0].failed
    for r in rules[1:]:
        any_failed = any_failed | r.failed
    # Valid rows are kept with one boolean test, without building a reasons array.
    valid = df.filter(~any_failed)
    rejected = with_reasons(df.filter(any_failed), rules)
    return valid, rejected


def quarantine_records(rejected: DataFrame, source_table: str, id_col: str,
                       source_file: Column | None = None) -> DataFrame:
    """Shape rejected rows for the quarantine table.

    ``payload`` keeps the whole raw row as JSON so it can be replayed after a fix.
    """
    raw_cols = [c for c in rejected.columns if c != REASONS]
    return rejected.select(
        F.lit(source_table).alias("source_table"),
        F.col(id_col).cast("string").alias("event_id"),
        F.col(REASONS).alias("reasons"),
        F.to_json(F.struct(*raw_cols), JSON_OPTIONS).alias("payload"),
        F.col("ingestion_timestamp"),
        (source_file if source_file is not None
         else (F.col("source_file") if "source_file" in raw_cols else F.lit(None).cast("string"))
         ).alias("source_file"),
    )


def rule_counts(df: DataFrame, table_name: str, rules: list[Rule],
                run_ts: dt.datetime | str) -> DataFrame:
    """Checked and failed rows per rule for one run: one row per rule, zeros kept.

    One aggregation pass counts every rule at once; the result is unpivoted.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.count_if(r.failed).alias(r.name) for r in rules],
    )
    long = counts.unpivot("checked_rows", [r.name for r in rules], "rule", "failed_rows")
    return long.select(
        ts_lit(run_ts).alias("run_ts"),
        F.lit(table_name).alias("table_name"),
        "rule",
        F.col("checked_rows").cast("bigint"),
        F.col("failed_rows").cast("bigint"),
    )


def reasons_breakdown(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason; a row with two reasons counts under each.

    Each row also contributes one NULL marker, so the same aggregation yields
    the number of rejected rows; the share is taken over that handful of
    aggregated rows, never over the raw rows.
    """
    marker = F.array(F.lit(None).cast("string"))
    counts = (rejected.select(F.explode(F.concat(F.col(REASONS), marker)).alias("reason"))
              .groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows")))
    total = F.max(F.when(F.col("reason").isNull(), F.col("rejected_rows"))).over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .filter(F.col("reason").isNotNull())
            .select("reason", "rejected_rows",
                    F.try_divide(F.col("rejected_rows").cast("double"),
                                 F.col("total").cast("double")).alias("share_of_rejected")))


def enforce_schema(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto a declared ``StructType``.

    Each declared column is cast with ``try_cast``; a column missing from the
    input becomes NULL.  ``cast_failures`` lists the columns whose value was
    present but did not cast, so a type rule can route the row to quarantine.
    """
    present = set(df.columns)
    cols, failures = [], []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            failures.append(F.when(src.isNotNull() & cast.isNull(), F.lit(field.name)))
        else:
            cast = F.lit(None).cast(field.dataType)
        cols.append(cast.alias(field.name))
    return df.select(*cols, F.array_compact(F.array(*failures)).alias("cast_failures"))


def type_rule(name: str = "bad_type") -> Rule:
    """Fails rows that ``enforce_schema`` could not cast."""
    return Rule(name, F.size("cast_failures") > 0)
