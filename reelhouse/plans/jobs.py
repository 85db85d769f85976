"""Entry jobs: the daily build, the hourly refresh, landing, publishing and replay.

The daily job rebuilds everything from raw; the hourly job lands new event
files and refreshes only the trailing window.  Both write to a lake folder
(``lake``), which defaults to a fresh folder under the shared workspace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import as_date, date_lit
from reelhouse.operators import views
from reelhouse.operators.facts import EVENT_COLUMNS
from reelhouse.plans import arrivals, refresh
from reelhouse.plans.layers import RUN_TS, Layers
from reelhouse.sources.ingest import land_batch_feeds as land_exports
from reelhouse.sources.lake import new_lake, read_table, table_path
from reelhouse.streaming.events import land_available_events


def build_gold_marts(spark: SparkSession, root: str, lake: str | None = None, run_ts=RUN_TS,
                     as_of="2025-11-30") -> DataFrame:
    """Daily job: rebuild dimensions and facts from the raw feeds under ``root``,
    then all six marts, replacing each table whole.  Returns the run's row counts
    of the gold tables."""
    lake = lake or new_lake(spark, "daily")
    counts = refresh.build_lake(spark, Layers.open(spark, root, run_ts=run_ts,
                                                   as_of=as_date(as_of)), lake, run_ts)
    return counts.filter(F.col("layer") == "gold")


def run_row_counts(spark: SparkSession, root: str, lake: str | None = None, run_ts=RUN_TS
                   ) -> DataFrame:
    """Row counts of every table read and written by one daily run."""
    lake = lake or new_lake(spark, "daily")
    return refresh.build_lake(spark, Layers.open(spark, root, run_ts=run_ts), lake, run_ts)


def publish_kpi_views(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build the lake, then register the eight KPI and enrichment views over the
    stored marts and facts.  Returns the published view names."""
    lake = lake or new_lake(spark, "views")
    refresh.build_lake(spark, Layers.open(spark, root), lake)
    stored = refresh.StoredLayers(spark, lake)
    published = {
        "kpi_audience_daily": views.kpi_audience_daily(stored.mart("audience_daily_engagement"),
                                                       stored.sessions_enriched),
        "kpi_content_daily": views.kpi_content_daily(stored.mart("content_daily_kpis")),
        "kpi_discovery_daily": views.kpi_discovery_daily(stored.mart("discovery_daily")),
        "kpi_ad_daily": views.kpi_ad_daily(stored.mart("ad_daily_yield")),
        "kpi_subscription_daily": views.kpi_subscription_daily(
            stored.mart("subscription_daily_summary")),
        "returning_users_daily": views.returning_users_daily(stored.fact_sessions),
        "playback_enriched": stored.playback_enriched,
        "sessions_enriched": stored.sessions_enriched,
    }
    names = views.publish_views(spark, published)
    return spark.createDataFrame([(n,) for n in names], "view_name string")


def reconcile_backfill(spark: SparkSession, root: str, start="2025-11-01", end="2025-11-30"
                       ) -> DataFrame:
    """Plays, ad revenue and segment DAU per date: silver facts against gold marts."""
    return refresh.reconcile(Layers.open(spark, root), start, end)


def replay_schema_drift(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """After the player adds a payload field: rebuild silver and gold for the
    affected dates of a lake from the raw payloads, and return the playback
    facts of those dates re-parsed with the new payload schema.

    Without ``lake``, a fresh lake is built from the raw feeds first.
    """
    layers = Layers.open(spark, root)
    if lake is None:
        lake = new_lake(spark, "replay")
        refresh.build_lake(spark, layers, lake)
    refresh.replay_drift(spark, layers, lake)
    # The affected dates have just been stored anew, payloads included.
    events = read_table(spark, table_path(lake, "silver", "events"), EVENT_COLUMNS)
    return refresh.replay_props(layers.with_events(events))


def land_batch_feeds(spark: SparkSession, root: str, bronze: str | None = None,
                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Land the seven daily exports under ``root`` in the raw layer for one run."""
    bronze = bronze or table_path(new_lake(spark, "bronze"), "bronze", "")
    return land_exports(spark, root, bronze, run_ts)


def hourly_job(spark: SparkSession, landing_dir: str, exports_root: str, lake: str,
               as_of="2025-11-30", days: int = 3, max_files_per_trigger: int = 100,
               run_ts=RUN_TS) -> DataFrame:
    """Hourly job: land new event files, merge their events into the facts and refresh the marts.

    Of the client events only newly landed files are read.  The facts from daily exports
    are rebuilt for the last ``days`` days.  Marts are recomputed for these days and for
    all others whose facts changed.  Returns the last days of the content mart.
    """
    raw_dir = table_path(lake, "bronze", "user_events_raw")
    checkpoint = table_path(lake, "_checkpoints", "user_events_raw")
    land_available_events(spark, landing_dir, raw_dir, checkpoint, max_files_per_trigger)
    exports = Layers.open(spark, exports_root, run_ts=run_ts)
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    changed = arrivals.merge_landed(spark, raw_dir, lake, run_ts)
    refresh.refresh_dimensions(spark, exports, lake)
    refresh.refresh_batch_facts(spark, exports, lake, start, end)
    refresh.refresh_marts(spark, lake, start, end, end, run_ts)
    arrivals.refresh_marts_of(spark, lake, [d for d in changed if not start <= d <= end], end, run_ts)
    return refresh.StoredLayers(spark, lake).mart("content_daily_kpis").filter(
        F.col("kpi_date").between(date_lit(start), date_lit(end)))
