"""Dimensions: current-state tables (no history) and derived attribute keys.

Versioned exports are reduced to the latest row per key.  The device, geo and
platform dimensions are the distinct standardized attribute combinations seen
in valid events, each with a stable surrogate key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import clean_lower, clean_text, surrogate_key
from reelhouse.operators.dedup import latest_per_key

_SRC = "__merge_src"


def _newest_first(*extra: str) -> list[Column]:
    """Latest ``updated_at`` wins, then the latest ingestion; remaining columns
    only make the choice deterministic between equally new rows."""
    return ([F.col("updated_at").desc_nulls_last(), F.col("ingestion_timestamp").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in extra])


def standardize_content(content_raw: DataFrame) -> DataFrame:
    return content_raw.select(
        F.trim("content_id").alias("content_id"),
        clean_text("title").alias("title"),
        clean_lower("genre").alias("genre"),
        clean_lower("content_type").alias("content_type"),
        clean_text("language").alias("language"),
        "duration_sec", "release_date", "updated_at", "ingestion_timestamp",
    )


DIM_CONTENT_COLUMNS = ["content_id", "title", "genre", "content_type", "language",
                       "duration_sec", "release_date", "updated_at"]


def dim_content(content_raw: DataFrame) -> DataFrame:
    """One standardized row per title, taken whole from its latest version."""
    std = standardize_content(content_raw)
    return latest_per_key(std, ["content_id"], _newest_first(*DIM_CONTENT_COLUMNS[1:])
                          ).select(*DIM_CONTENT_COLUMNS)


DIM_USER_COLUMNS = ["user_id", "country", "region", "language", "birth_year", "signup_ts",
                    "updated_at"]


def standardize_profiles(user_profile_raw: DataFrame) -> DataFrame:
    return user_profile_raw.select(
        F.trim("user_id").alias("user_id"),
        clean_lower("country").alias("country"),
        clean_lower("region").alias("region"),
        clean_text("language").alias("language"),
        "birth_year", "signup_ts", "updated_at", "ingestion_timestamp",
    )


def dim_user(user_profile_raw: DataFrame) -> DataFrame:
    """One standardized row per viewer from the latest profile version."""
    std = standardize_profiles(user_profile_raw)
    return latest_per_key(std, ["user_id"], _newest_first(*DIM_USER_COLUMNS[1:])
                          ).select(*DIM_USER_COLUMNS)


DIM_SUBSCRIPTION_COLUMNS = ["subscription_id", "user_id", "plan_name", "status", "start_date",
                            "end_date", "price_usd", "updated_at"]


def dim_subscription(subscription_raw: DataFrame) -> DataFrame:
    """Latest plan, status and dates per subscription."""
    std = subscription_raw.select(
        "subscription_id",
        F.trim("user_id").alias("user_id"),
        clean_lower("plan_name").alias("plan_name"),
        clean_lower("status").alias("status"),
        "start_date", "end_date", "price_usd", "updated_at", "ingestion_timestamp",
    )
    return latest_per_key(std, ["subscription_id"], _newest_first(*DIM_SUBSCRIPTION_COLUMNS[1:])
                          ).select(*DIM_SUBSCRIPTION_COLUMNS)


DIM_CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "advertiser", "status", "start_date",
                        "end_date", "budget_usd", "updated_at"]


def dim_campaign(campaign_raw: DataFrame) -> DataFrame:
    """One row per campaign with its latest attributes; names keep their case."""
    std = campaign_raw.select(
        "campaign_id",
        clean_text("campaign_name").alias("campaign_name"),
        clean_text("advertiser").alias("advertiser"),
        F.lower(F.trim("status")).alias("status"),
        "start_date", "end_date", "budget_usd", "updated_at", "ingestion_timestamp",
    )
    return latest_per_key(std, ["campaign_id"], _newest_first(*DIM_CAMPAIGN_COLUMNS[1:])
                          ).select(*DIM_CAMPAIGN_COLUMNS)


# --- attribute dimensions derived from events -------------------------------------

GEO_ATTRS = ("country", "region")
DEVICE_ATTRS = ("device_type", "os", "app_version")
PLATFORM_ATTRS = ("platform",)


def geo_key(country: Column | str = "country", region: Column | str = "region") -> Column:
    return surrogate_key(country, region)


def device_key(device_type: Column | str = "device_type", os: Column | str = "os",
               app_version: Column | str = "app_version") -> Column:
    return surrogate_key(device_type, os, app_version)


def platform_key(platform: Column | str = "platform") -> Column:
    return surrogate_key(platform)


def _attribute_dim(events: DataFrame, attrs: Sequence[str], key_name: str) -> DataFrame:
    """Distinct standardized combinations of ``attrs`` with their surrogate key.

    The distinct is a partial + final hash aggregate, so each task ships only
    the few combinations it saw.
    """
    std = events.select(*[clean_lower(a).alias(a) for a in attrs]).distinct()
    return std.select(surrogate_key(*attrs).alias(key_name), *attrs)


def dim_geo(valid_events: DataFrame) -> DataFrame:
    return _attribute_dim(valid_events, GEO_ATTRS, "geo_key")


def dim_device(valid_events: DataFrame) -> DataFrame:
    return _attribute_dim(valid_events, DEVICE_ATTRS, "device_key")


def dim_platform(valid_events: DataFrame) -> DataFrame:
    return _attribute_dim(valid_events, PLATFORM_ATTRS, "platform_key")


# --- type-1 merge ------------------------------------------------------------------

def scd1_merge(current: DataFrame, changes: DataFrame, key: str,
               order: Sequence[Column]) -> DataFrame:
    """Upsert ``changes`` into ``current`` keeping no history.

    Both inputs carry the dimension's columns.  For each key the newest row by
    ``order`` wins; on a full tie the change wins, since it was landed later.
    An older change therefore never replaces a newer stored row, and merging
    the same changes twice changes nothing.
    """
    cols = current.columns
    both = (current.select(*cols, F.lit(0).alias(_SRC))
            .unionByName(changes.select(*cols, F.lit(1).alias(_SRC))))
    return latest_per_key(both, [key], [*order, F.col(_SRC).desc()]).select(*cols)


def merge_dim_user(current: DataFrame, profile_changes_raw: DataFrame) -> DataFrame:
    """Merge newly landed raw profile rows into a stored viewer dimension."""
    changes = dim_user(profile_changes_raw)
    order = [F.col("updated_at").desc_nulls_last()]
    return scd1_merge(current.select(*DIM_USER_COLUMNS), changes, "user_id", order)


# --- calendar ----------------------------------------------------------------------

def dim_date(dates_source: DataFrame, date_col: str, fiscal_start_month: int = 1,
             holidays: Sequence[str] = ()) -> DataFrame:
    """Calendar from the first to the last date of ``dates_source[date_col]``.

    One row per date with calendar and fiscal attributes; the fiscal year is
    named after the calendar year in which it ends.  ``holidays`` are ISO
    dates supplied by the caller.  Only the two bounds pass through a global
    aggregation; the dates themselves are generated with ``sequence``.
    """
    bounds = dates_source.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("kpi_date"))
    lead = 13 - fiscal_start_month if fiscal_start_month > 1 else 0
    shifted = F.add_months(F.col("kpi_date"), lead)
    fiscal_year_start = F.add_months(F.trunc(shifted, "year"), -lead)
    holiday_dates = [F.lit(h).cast("date") for h in holidays]
    is_holiday = F.col("kpi_date").isin(*holiday_dates) if holiday_dates else F.lit(False)
    return days.select(
        "kpi_date",
        F.year("kpi_date").alias("year"),
        F.quarter("kpi_date").alias("quarter"),
        F.month("kpi_date").alias("month"),
        F.dayofmonth("kpi_date").alias("day_of_month"),
        F.date_format("kpi_date", "EEEE").alias("day_name"),
        ((F.dayofweek("kpi_date") + 5) % 7 + 1).alias("iso_day_of_week"),
        F.weekofyear("kpi_date").alias("iso_week"),
        F.dayofweek("kpi_date").isin(1, 7).alias("is_weekend"),
        F.year(shifted).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"),
        F.month(shifted).alias("fiscal_month"),
        (F.floor(F.datediff("kpi_date", fiscal_year_start) / 7) + 1).cast("int").alias("fiscal_week"),
        is_holiday.alias("is_holiday"),
    )
