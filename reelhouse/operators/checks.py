"""Data tests, observability metrics and alerts over the raw feeds and marts.

Every check is one aggregation pass per table; thresholds are parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import date_lit, is_blank, ratio, utc_date
from reelhouse.operators.quality import (
    AD_EVENT_TYPES,
    USER_EVENT_TYPES,
    Rule,
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Total rows and missing values (NULL, or blank text) per checked column."""
    def missing(c: str):
        dtype = df.schema[c].dataType
        return is_blank(c) if isinstance(dtype, T.StringType) else F.col(c).isNull()

    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(missing(c)).alias(c) for c in columns])
    return (counts.unpivot("total_rows", list(columns), "column_name", "null_rows")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("total_rows").cast("bigint"), F.col("null_rows").cast("bigint"),
                    (F.col("null_rows") == 0).alias("passed")))


# Key columns that must be present in each raw feed.
NOT_NULL_KEYS = {
    "user_events_raw": ("event_id", "user_id", "session_id", "event_ts"),
    "ad_events_raw": ("ad_event_id", "event_ts"),
    "content_raw": ("content_id",),
    "user_profile_raw": ("user_id",),
    "subscription_raw": ("subscription_id",),
    "payment_raw": ("payment_id",),
    "campaign_raw": ("campaign_id",),
    "social_signals_raw": ("signal_id",),
}


def check_not_null_keys(tables: Mapping[str, DataFrame],
                        keys: Mapping[str, Sequence[str]] = NOT_NULL_KEYS) -> DataFrame:
    return union_all([not_null_counts(t, tables[t], cols) for t, cols in keys.items()])


def unaccepted_values(table_name: str, df: DataFrame, col: str, accepted: Sequence[str]
                      ) -> DataFrame:
    """Raw values (exactly as given) that are NULL or outside ``accepted`` after
    trimming and lower-casing, with their row counts."""
    bad = F.coalesce(~F.lower(F.trim(F.col(col))).isin(*accepted), F.lit(True))
    return (df.filter(bad).groupBy(F.col(col).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "event_type", "row_count"))


def check_accepted_event_types(user_events_raw: DataFrame, ad_events_raw: DataFrame) -> DataFrame:
    return union_all([
        unaccepted_values("user_events_raw", user_events_raw, "event_type", USER_EVENT_TYPES),
        unaccepted_values("ad_events_raw", ad_events_raw, "event_type", AD_EVENT_TYPES),
    ])


def repeated_ids(table_name: str, df: DataFrame, id_expr, ignore: Sequence[str]) -> DataFrame:
    """Ids carried by two or more rows, with the number of distinct row versions.

    A version is a whole raw row minus the arrival columns, reduced to a 64-bit
    hash so the shuffle carries one number instead of the row.  Whether a column
    is NULL is hashed too, as NULLs alone leave the hash unchanged.
    """
    version = F.xxhash64(*[c for name in df.columns if name not in ignore
                           for c in (F.col(name).isNull(), F.col(name))])
    return (df.select(id_expr.alias("id_value"), version.alias("version"))
            .filter(F.col("id_value").isNotNull())
            .groupBy("id_value")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("version").alias("distinct_versions"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), "id_value", "occurrences",
                    "distinct_versions"))


def check_unique_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    arrival = ("ingestion_timestamp", "source_file")

    def trimmed(c: str):
        return F.nullif(F.trim(F.col(c)), F.lit(""))

    return union_all([
        repeated_ids("user_events_raw", tables["user_events_raw"], trimmed("event_id"), arrival),
        repeated_ids("ad_events_raw", tables["ad_events_raw"], trimmed("ad_event_id"), arrival),
        repeated_ids("payment_raw", tables["payment_raw"],
                     F.col("payment_id").cast("string"), arrival),
        repeated_ids("social_signals_raw", tables["social_signals_raw"],
                     F.col("signal_id").cast("string"), arrival),
    ])


def check_freshness(tables: Mapping[str, DataFrame], as_of="2025-11-30", max_lag_days: int = 1
                    ) -> DataFrame:
    """Latest event date and arrival per event feed, and whether it is recent enough."""
    def one(name: str, df: DataFrame) -> DataFrame:
        latest = df.agg(F.max("event_ts").alias("max_ts"),
                        F.max("ingestion_timestamp").alias("latest_ingestion_ts"))
        days_behind = F.datediff(date_lit(as_of), F.col("latest_event_date")).cast("int")
        return (latest.select(F.lit(name).alias("table_name"),
                              utc_date("max_ts").alias("latest_event_date"),
                              "latest_ingestion_ts")
                .withColumn("days_behind", days_behind)
                .withColumn("is_fresh", F.col("days_behind") <= max_lag_days))
    return union_all([one(n, df) for n, df in tables.items()])


def lag_seconds() -> Column:
    """Whole seconds between an event and its arrival."""
    return F.floor((F.unix_micros("ingestion_timestamp") - F.unix_micros("event_ts"))
                   / F.lit(1_000_000)).cast("bigint")


def stream_lag(user_events_raw: DataFrame, late_after_sec: int = 3 * 86400,
               accuracy: int = 10000) -> DataFrame:
    """How late client events land, per UTC arrival date.

    Maximum and late counts are exact; the median and 95th percentile come
    from a mergeable quantile sketch with rank error about ``1 / accuracy``.
    """
    rows = user_events_raw.select(utc_date("ingestion_timestamp").alias("ingest_date"),
                                  lag_seconds().alias("lag_sec"))
    return (rows.groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max("lag_sec").alias("max_lag_sec"),
                 F.count_if(F.col("lag_sec") > late_after_sec).alias("late_rows"),
                 F.percentile_approx("lag_sec", 0.5, accuracy).alias("p50_lag_sec"),
                 F.percentile_approx("lag_sec", 0.95, accuracy).alias("p95_lag_sec")))


def daily_lag_sketches(user_events_raw: DataFrame, late_after_sec: int = 3 * 86400, k: int = 2000) -> DataFrame:
    """Per UTC arrival date what :func:`lag_over_periods` needs, a few kilobytes a day.

    ``k`` sets the size of the quantile sketch; its rank error is about ``2 / k``.
    """
    return (user_events_raw.select(utc_date("ingestion_timestamp").alias("ingest_date"), lag_seconds().alias("lag_sec"))
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("lag_sec").alias("max_lag_sec"),
                 F.count_if(F.col("lag_sec") > late_after_sec).alias("late_rows"),
                 F.kll_sketch_agg_bigint("lag_sec", k).alias("lag_sketch")))


def lag_over_periods(daily: DataFrame, period: str = "month") -> DataFrame:
    """How late events landed in each week, month, quarter or year, from stored daily sketches.

    The sketches of a period are merged, so no event is read again.  Percentiles are NULL
    where no event has a time.
    """
    merged = (daily.groupBy(F.date_trunc(period, "ingest_date").cast("date").alias("period_start"))
              .agg(F.sum("row_count").alias("row_count"), F.max("max_lag_sec").alias("max_lag_sec"),
                   F.sum("late_rows").alias("late_rows"), F.kll_merge_agg_bigint("lag_sketch").alias("sketch")))
    quantile = lambda p: F.when(F.col("max_lag_sec").isNotNull(), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)))
    return merged.select("period_start", "row_count", "max_lag_sec", "late_rows",
                         quantile(0.5).alias("p50_lag_sec"), quantile(0.95).alias("p95_lag_sec"))


def quarantine_rate(table_name: str, raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule per UTC arrival date."""
    any_failed = reduce(lambda a, b: a | b, [r.failed for r in rules])
    return (raw.groupBy(utc_date("ingestion_timestamp").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("checked_rows"),
                 F.count_if(any_failed).alias("rejected_rows"))
            .select(F.lit(table_name).alias("table_name"), "ingest_date", "checked_rows",
                    "rejected_rows", ratio("rejected_rows", "checked_rows").alias("quarantine_rate")))


def daily_rule_failures(table_name: str, raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failures per rule and UTC arrival date, zero-filled for every arrival date."""
    counts = raw.groupBy(utc_date("ingestion_timestamp").alias("ingest_date")).agg(
        *[F.count_if(r.failed).alias(r.name) for r in rules])
    return (counts.unpivot("ingest_date", [r.name for r in rules], "rule", "failed_rows")
            .select(F.lit(table_name).alias("table_name"), "rule", "ingest_date",
                    F.col("failed_rows").cast("bigint")))


def alert_dq_spike(daily_failures: DataFrame, baseline_days: int = 7, factor: float = 2.0
                   ) -> DataFrame:
    """Rule failures above ``factor`` times their trailing mean.

    The baseline averages the rule's failures over the arrival dates in the
    ``baseline_days`` before each date that have rows.  The window is one rule
    of one table, i.e. one row per arrival date.
    """
    w = (Window.partitionBy("table_name", "rule").orderBy(F.unix_date("ingest_date"))
         .rangeBetween(-baseline_days, -1))
    with_base = (daily_failures
                 .withColumn("baseline", F.avg(F.col("failed_rows").cast("double")).over(w)))
    return (with_base.filter(F.col("baseline").isNotNull()
                             & (F.col("failed_rows") > F.lit(factor) * F.col("baseline")))
            .select("table_name", "rule", "ingest_date", "failed_rows", "baseline"))


def alert_no_data(spark: SparkSession, tables: Mapping[str, DataFrame], start="2025-11-01",
                  end="2025-11-30") -> DataFrame:
    """Dates in ``[start, end]`` on which an event feed has no events."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("missing_date"))

    def one(name: str, df: DataFrame) -> DataFrame:
        present = (df.filter(F.col("event_ts").isNotNull())
                   .select(utc_date("event_ts").alias("missing_date")).distinct())
        return (calendar.join(present, "missing_date", "left_anti")
                .select(F.lit(name).alias("table_name"), "missing_date"))
    return union_all([one(n, df) for n, df in tables.items()])


def alert_dau_drop(returning_daily: DataFrame, baseline_days: int = 7, drop: float = 0.3
                   ) -> DataFrame:
    """Days whose active users fall below ``1 - drop`` of the trailing mean.

    Days without sessions between the first and last active day count as 0.
    The data is one row per calendar day, so the date-ordered window is tiny.
    """
    bounds = returning_daily.agg(F.min("kpi_date").alias("first"), F.max("kpi_date").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("kpi_date"))
    daily = (calendar.join(returning_daily.select("kpi_date", "dau"), "kpi_date", "left")
             .select("kpi_date", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau")))
    w = Window.orderBy("kpi_date").rowsBetween(-baseline_days, -1)
    with_base = daily.withColumn("baseline", F.avg(F.col("dau").cast("double")).over(w))
    return (with_base.filter(F.col("baseline").isNotNull()
                             & (F.col("dau") < F.lit(1 - drop) * F.col("baseline")))
            .select("kpi_date", "dau", "baseline",
                    (F.lit(1.0) - F.col("dau") / F.col("baseline")).alias("drop_ratio")))
