"""Batch builds, rolling refreshes, backfills, merges and reconciliation on a lake.

A lake folder holds ``silver/<table>`` and ``gold/<table>`` as Parquet,
facts and marts partitioned by their date.  The jobs here only ever replace
the date partitions they recompute (``replace_partitions``), so late events
are picked up without rebuilding history:

* ``build_lake``        daily: every dimension, fact and mart, replaced whole
* ``refresh_facts``     hourly: the facts' trailing window of event dates
* ``refresh_marts``     hourly: the marts' trailing window of ``kpi_date``
* ``backfill``          an explicit date range, facts then marts
* ``merge_mart``        upsert recomputed mart rows on ``kpi_date`` + grain
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import as_date, clean_id, date_lit, ts_lit, utc_date
from reelhouse.operators import dimensions, marts, views
from reelhouse.operators.facts import (
    ATTRIBUTES,
    EVENT_COLUMNS,
    FACT_AD_EVENTS_COLUMNS,
    FACT_PAYMENTS_COLUMNS,
    FACT_PLAYBACK_COLUMNS,
    FACT_QOE_COLUMNS,
    FACT_SEARCH_COLUMNS,
    FACT_SESSIONS_COLUMNS,
    FACT_SOCIAL_COLUMNS,
    event_key,
)
from reelhouse.operators.quality import PLAYBACK_TYPES
from reelhouse.operators.checks import union_all
from reelhouse.plans.common import EVENT_FEEDS, store_quarantine
from reelhouse.plans.layers import DIMENSIONS, FACTS, MARTS, RUN_TS, Layers
from reelhouse.sources.lake import (
    overwrite_table,
    path_exists,
    read_table,
    replace_partitions,
    replace_run,
    stage,
    stage_columns,
    table_path,
)

MART_DATE = "kpi_date"

# Grain of each mart besides ``kpi_date``.
MART_GRAIN = {
    "content_daily_kpis": ["content_id"],
    "audience_daily_engagement": list(marts.AUDIENCE_GRAIN),
    "subscription_daily_summary": ["plan_name"],
    "ad_daily_yield": list(marts.AD_GRAIN),
    "discovery_daily": ["query"],
    "qoe_daily_summary": ["platform", "device_type"],
}

# Facts derived from the client event stream (the others come from batch exports).
EVENT_FACTS = ("fact_playback", "fact_sessions", "fact_search", "fact_qoe")


#: Dimensions of the combinations of client attributes seen in valid events.
ATTRIBUTE_DIMENSIONS = {"dim_geo": dimensions.dim_geo, "dim_device": dimensions.dim_device,
                        "dim_platform": dimensions.dim_platform}


class StoredLayers(Layers):
    """Layers whose dimensions and facts are read from a lake instead of raw feeds."""

    def __init__(self, spark: SparkSession, lake: str, run_ts=RUN_TS, as_of=None):
        super().__init__(spark, {}, run_ts, as_of or dt.date(2025, 11, 30))
        self.lake = lake

    def _read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.lake, layer, name))

    def _fact(self, name: str, columns: list[str]) -> DataFrame:
        return self._read("silver", name).select(*columns)

    @cached_property
    def fact_playback(self):
        return self._fact("fact_playback", FACT_PLAYBACK_COLUMNS)

    @cached_property
    def fact_search(self):
        return self._fact("fact_search", FACT_SEARCH_COLUMNS)

    @cached_property
    def fact_qoe(self):
        return self._fact("fact_qoe", FACT_QOE_COLUMNS)

    @cached_property
    def fact_sessions(self):
        return self._fact("fact_sessions", FACT_SESSIONS_COLUMNS)

    @cached_property
    def fact_ad_events(self):
        return self._fact("fact_ad_events", FACT_AD_EVENTS_COLUMNS)

    @cached_property
    def fact_payments(self):
        return self._fact("fact_payments", FACT_PAYMENTS_COLUMNS)

    @cached_property
    def fact_social_signals(self):
        return self._fact("fact_social_signals", FACT_SOCIAL_COLUMNS)

    @cached_property
    def dim_content(self):
        return self._read("silver", "dim_content")

    @cached_property
    def dim_user(self):
        return self._read("silver", "dim_user")

    @cached_property
    def dim_subscription(self):
        return self._read("silver", "dim_subscription")

    @cached_property
    def dim_campaign(self):
        return self._read("silver", "dim_campaign")

    @cached_property
    def dim_geo(self):
        return self._read("silver", "dim_geo")

    @cached_property
    def dim_device(self):
        return self._read("silver", "dim_device")

    @cached_property
    def dim_platform(self):
        return self._read("silver", "dim_platform")

    @cached_property
    def sessions_enriched(self):
        return views.sessions_enriched(self.fact_sessions, self.dim_geo, self.dim_device,
                                       self.dim_platform)

    def mart(self, name: str) -> DataFrame:
        return self._read("gold", name)


class StoredMarts(StoredLayers):
    """A lake as reports read it: the marts too are those last stored, so a report's
    date filter prunes their partitions."""

    content_daily_kpis = property(lambda self: self.mart("content_daily_kpis"))
    audience_daily_engagement = property(lambda self: self.mart("audience_daily_engagement"))
    subscription_daily_summary = property(lambda self: self.mart("subscription_daily_summary"))
    ad_daily_yield = property(lambda self: self.mart("ad_daily_yield"))
    discovery_daily = property(lambda self: self.mart("discovery_daily"))
    qoe_daily_summary = property(lambda self: self.mart("qoe_daily_summary"))


# --- where stored events lie ---------------------------------------------------------------

def session_key() -> Column:
    return F.when(F.col("session_id").isNotNull(), F.xxhash64("session_id"))


def event_index(events: DataFrame) -> DataFrame:
    """The date of every stored event and of the events of every session, in 16 bytes an event.

    Jobs that add events look up here which dates they touch.
    """
    return events.select(event_key().alias("event"), session_key().alias("session"), "event_date")


# --- full build ------------------------------------------------------------------------

def run_concurrently(writes: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent table writes as concurrent Spark jobs; return their results.

    Writes of one layer do not depend on each other; submitting them together
    lets small tables share the cluster instead of queueing one after another.
    The first failure is raised once every write has finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(w) for w in writes]
    return [f.result() for f in futures]


def build_lake(spark: SparkSession, layers: Layers, lake: str, run_ts=RUN_TS) -> DataFrame:
    """Daily job: rebuild every dimension, fact and mart, replacing each whole.

    The client events are deduplicated once and stored; the event facts are
    written from that copy and the marts from the stored facts, so each layer
    starts from stored data.  Tables of one layer are written concurrently.
    Rejected rows are stored by arrival date.  Row counts of every table read and
    written are stored in ``ops/run_row_counts`` and returned; a repeated run
    replaces its own.  Written tables are counted during the write.
    """
    counts: list[tuple[str, str, int]] = []

    def build(writes: dict[tuple[str, str], Callable[[], int]]) -> None:
        """Write independent tables together; those without a layer aren't reported."""
        rows = run_concurrently(list(writes.values()), workers=6)
        counts.extend((layer, name, n) for (layer, name), n in zip(writes, rows) if layer)

    silver, gold = partial(table_path, lake, "silver"), partial(table_path, lake, "gold")
    shared: list[DataFrame] = []  # the attributes of all events, for three dimensions
    build({("", "events"): partial(overwrite_table, layers.whole_events, silver("events"), ["event_date"]),
           ("", "attributes"): lambda: shared.append(stage_columns(
               spark, layers.valid_events.select(*ATTRIBUTES).distinct(), "attributes")),
           ("quarantine", "quarantine_events"): lambda: store_quarantine(layers.quarantine_events, lake).count()}
          | {("silver", name): partial(overwrite_table, getattr(layers, name), silver(name))
             for name in DIMENSIONS if name not in ATTRIBUTE_DIMENSIONS}
          | {("raw", name): df.count for name, df in layers.raw.items()})

    layers = layers.with_events(read_table(spark, silver("events"), EVENT_COLUMNS))
    build({("silver", name): partial(overwrite_table, getattr(layers, name), silver(name), [date_col])
           for name, date_col in FACTS.items()}
          | {("silver", name): partial(overwrite_table, derive(shared[0]), silver(name))
             for name, derive in ATTRIBUTE_DIMENSIONS.items()}
          | {("", "event_index"): partial(overwrite_table, event_index(layers.events), silver("event_index"), ["event_date"])})
    stored = StoredLayers(spark, lake, run_ts, layers.as_of)
    build({("gold", name): partial(overwrite_table, getattr(stored, name), gold(name), [MART_DATE]) for name in MARTS})

    run = spark.createDataFrame(counts, "layer string, table_name string, row_count bigint").select(
        ts_lit(run_ts).alias("run_ts"), "*")
    return replace_run(spark, run, table_path(lake, "ops", "run_row_counts"), run_ts)


# --- rolling refresh and backfill ------------------------------------------------------------

def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


#: Identifier of one event in each feed, whose copies may lie on different dates.
EVENT_IDS = {"ad_events_raw": "ad_event_id", "social_signals_raw": "signal_id",
             "payment_raw": "payment_id"}


def _number(key: Column) -> Column:
    return F.when(key.isNotNull(), F.xxhash64(key))


def _divided_ids(taken: DataFrame, others: DataFrame, key: Column, name: str) -> DataFrame:
    """Numbers, in column ``name``, of the ids that have rows among both ``taken`` and ``others``."""
    numbers = lambda rows: rows.select(_number(key).alias(name)).dropna().distinct()
    return numbers(others).join(numbers(taken), name, "left_semi")


def events_for_dates(layers: Layers, start, end, feeds=("user_events_raw", *EVENT_IDS)) -> Layers:
    """Layers whose raw event ``feeds`` hold every row that the facts of ``[start, end]`` need.

    The latest copy of an event decides its date, and copies may lie on any dates.
    So an event is taken with all its copies as soon as one of them lies in the
    window.  A session is rebuilt whole, however long it lasts: if one of its events
    lies in the window, all its events are taken, again with all their copies.

    Rows in the window are taken as they are.  Only events and sessions that also have
    rows elsewhere are looked up; they are few, and found from their numbers alone, so
    whole raw rows aren't exchanged.
    """
    spark = layers.spark
    lo = ts_lit(_midnight(as_date(start)))
    hi = ts_lit(_midnight(as_date(end) + dt.timedelta(days=1)))
    bounds = (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)
    inside = F.coalesce(bounds, F.lit(False))

    def marked(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
        """``rows`` with a column of ``ids`` that is NULL where their ``key`` isn't among them."""
        name = ids.columns[0]
        return rows.withColumn("__key", _number(key)).join(ids, F.col("__key") == F.col(name), "left").drop("__key")

    def cut(feed: str) -> DataFrame:
        rows = layers.raw[feed]
        if feed in EVENT_IDS:
            key = F.trim(F.col(EVENT_IDS[feed]).cast("string"))
            ids = stage_columns(spark, _divided_ids(rows.filter(bounds), rows.filter(~inside), key, "__event"), "divided-ids")
            return marked(rows, key, ids).filter(inside | F.col("__event").isNotNull() | key.isNull()).select(*rows.columns)
        event, session = clean_id("event_id"), clean_id("session_id")
        # Only sessions that cross the window's first or last midnight: few enough to broadcast.
        sessions = _divided_ids(rows.filter(bounds), rows.filter(~inside), session, "__session")
        in_sessions = marked(rows, session, F.broadcast(sessions))
        # Copies of an event without an id agree in session and time, so all are taken already.
        taken = inside | F.col("__session").isNotNull()
        ids = stage_columns(spark, _divided_ids(in_sessions.filter(taken), in_sessions.filter(~taken), event, "__event"),
                            "divided-ids")
        return marked(in_sessions, event, ids).filter(taken | F.col("__event").isNotNull()).select(*rows.columns)

    return layers.with_raw(**dict(zip(feeds, run_concurrently([partial(cut, feed) for feed in feeds]))))


def refresh_facts(spark: SparkSession, layers: Layers, lake: str, start, end,
                  names=tuple(FACTS)) -> dict[str, list[dt.date]]:
    """Rebuild the ``[start, end]`` date partitions of the facts from raw data.

    Dates outside the range are untouched; dates that rebuild empty are
    cleared.  The attribute dimensions take in combinations first seen in
    the window.  Returns the emptied dates per fact.
    """
    window = events_for_dates(layers, start, end)
    window = window.with_events(stage_columns(spark, window.events, "window-events"))
    refresh_dimensions(spark, layers, lake)
    refresh_quarantine(spark, layers, lake, start)
    merge_attribute_dims(spark, window, lake)
    frames = {name: getattr(window, name) for name in names}
    writes = [partial(replace_partitions, spark, df, table_path(lake, "silver", name),
                      FACTS[name], start, end) for name, df in frames.items()]
    # The stored deduplicated events follow the same window.
    writes.append(partial(replace_partitions, spark, window.events,
                          table_path(lake, "silver", "events"), "event_date", start, end))
    writes.append(partial(replace_partitions, spark, event_index(window.events),
                          table_path(lake, "silver", "event_index"), "event_date", start, end))
    results = run_concurrently(writes)
    return dict(zip(frames, results))


def refresh_batch_facts(spark: SparkSession, layers: Layers, lake: str, start, end) -> None:
    """Rebuild the ``[start, end]`` partitions of the facts that come from daily exports."""
    window = events_for_dates(layers, start, end, tuple(EVENT_IDS))
    run_concurrently([partial(replace_partitions, spark, getattr(window, name), table_path(lake, "silver", name),
                              date_col, start, end)
                      for name, date_col in FACTS.items() if name not in EVENT_FACTS])


def refresh_quarantine(spark: SparkSession, layers: Layers, lake: str, since) -> None:
    """Store the rejected rows that arrived from ``since`` on, replacing those stored before."""
    recent = layers.with_raw(**{feed: layers.raw[feed].filter(
        F.col("ingestion_timestamp") >= ts_lit(_midnight(as_date(since))))
        for feed in EVENT_FEEDS})
    store_quarantine(recent.quarantine_events, lake, as_date(since))


def refresh_dimensions(spark: SparkSession, layers: Layers, lake: str) -> None:
    """Replace the export-based dimensions (catalog, viewers, subscriptions,
    campaigns) with their current state; each is a small snapshot table."""
    names = ("dim_content", "dim_user", "dim_subscription", "dim_campaign")
    frames = {name: getattr(layers, name) for name in names}
    run_concurrently([partial(overwrite_table, df, table_path(lake, "silver", name))
                      for name, df in frames.items()])


def merge_attribute_dims(spark: SparkSession, window: Layers, lake: str) -> None:
    seen = stage_columns(spark, window.valid_events.select(*ATTRIBUTES).distinct(), "attributes")
    for name, key in (("dim_geo", "geo_key"), ("dim_device", "device_key"),
                      ("dim_platform", "platform_key")):
        path = table_path(lake, "silver", name)
        merged = ATTRIBUTE_DIMENSIONS[name](seen)
        if path_exists(spark, path):
            current = read_table(spark, path, merged.columns)
            merged = current.unionByName(merged).dropDuplicates([key])
        overwrite_table(stage(spark, merged), path)


def refresh_marts(spark: SparkSession, lake: str, start, end, as_of=None, run_ts=RUN_TS,
                  names=tuple(MARTS)) -> dict[str, list[dt.date]]:
    """Recompute the ``[start, end]`` kpi_date partitions of the marts from stored facts.

    The subscription snapshot only exists for ``as_of`` and replaces that one
    partition.  Returns the emptied dates per mart.
    """
    as_of = as_date(as_of or end)
    stored = StoredLayers(spark, lake, run_ts, as_of)
    window = _window_facts(stored, start, end)
    writes = []
    for name in names:
        path = table_path(lake, "gold", name)
        if name == "subscription_daily_summary":
            writes.append(partial(replace_partitions, spark, stored.subscription_daily_summary,
                                  path, MART_DATE, as_of, as_of))
        else:
            writes.append(partial(replace_partitions, spark, getattr(window, name), path,
                                  MART_DATE, start, end))
    return dict(zip(names, run_concurrently(writes)))


def _window_facts(stored: StoredLayers, start, end) -> StoredLayers:
    """Stored layers with every fact pruned to the window's dates (partition pruning)."""
    s, e = date_lit(start), date_lit(end)
    pruned = StoredLayers(stored.spark, stored.lake, stored.run_ts, stored.as_of)
    for name, date_col in FACTS.items():
        pruned.__dict__[name] = getattr(stored, name).filter(F.col(date_col).between(s, e))
    return pruned


def hourly_refresh(spark: SparkSession, layers: Layers, lake: str, as_of="2025-11-30",
                   days: int = 3, run_ts=RUN_TS) -> DataFrame:
    """Hourly job: rebuild the facts' trailing window, then the marts' last days.

    Returns the refreshed part of ``content_daily_kpis``.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    refresh_facts(spark, layers, lake, start, end)
    refresh_marts(spark, lake, start, end, end, run_ts)
    return StoredLayers(spark, lake).mart("content_daily_kpis").filter(
        F.col(MART_DATE).between(date_lit(start), date_lit(end)))


def backfill(spark: SparkSession, layers: Layers, lake: str, start, end, as_of=None,
             run_ts=RUN_TS) -> DataFrame:
    """Rebuild facts, then marts, for an explicit date range from all raw rows.

    Every arrival date is scanned, so events too late for the rolling window
    are included.  Afterwards plays, ad revenue and DAU of the range are
    reconciled between the stored facts and marts; the result is stored in
    ``ops/reconciliation`` as the rows of this run and returned.
    """
    refresh_facts(spark, layers, lake, start, end)
    refresh_marts(spark, lake, start, end, as_of or end, run_ts,
                  names=[m for m in MARTS if m != "subscription_daily_summary"])
    stored = StoredLayers(spark, lake, run_ts)
    checked = reconcile(stored, start, end, marts_from=stored).select(
        ts_lit(run_ts).alias("run_ts"), "*")
    return replace_run(spark, checked, table_path(lake, "ops", "reconciliation"), run_ts)


# --- merge -------------------------------------------------------------------------

def merge_rows(stored: DataFrame, recomputed: DataFrame, grain: list[str]) -> DataFrame:
    """Upsert: every recomputed row plus the stored rows whose key (NULLs matching
    NULLs) has no recomputed row.  Nothing is deleted; merging twice is a no-op."""
    keys = [MART_DATE, *grain]
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(recomputed[k])
        cond = c if cond is None else cond & c
    kept = stored.join(recomputed.select(*keys), cond, "left_anti")
    return recomputed.unionByName(kept.select(*recomputed.columns))


def merge_mart(spark: SparkSession, lake: str, name: str, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed rows into stored mart ``name``, touching only affected dates.

    Only the stored partitions of dates that have recomputed rows are read;
    the merged rows are staged before they replace those partitions.
    """
    path = table_path(lake, "gold", name)
    stored = read_table(spark, path, recomputed.columns)
    recomputed = stage(spark, recomputed)
    dates = sorted(r[0] for r in recomputed.select(MART_DATE).distinct().collect())
    if not dates:
        return read_table(spark, path, recomputed.columns)
    affected = stored.filter(F.col(MART_DATE).isin(*dates))
    merged = stage(spark, merge_rows(affected, recomputed, MART_GRAIN[name]))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(MART_DATE).parquet(path)
    return read_table(spark, path, recomputed.columns)


# --- reconciliation -----------------------------------------------------------------

def reconcile(layers: Layers, start, end, marts_from: Layers | None = None) -> DataFrame:
    """Plays, ad revenue and segment DAU per date: silver facts against gold marts.

    ``difference`` is gold minus silver; a missing side is NULL.
    """
    g = marts_from or layers
    s, e = date_lit(start), date_lit(end)
    dec = "decimal(38,6)"

    def side(df: DataFrame, date_col: str, metric: str, value) -> DataFrame:
        return (df.filter(F.col(date_col).between(s, e))
                .groupBy(F.col(date_col).alias("kpi_date"))
                .agg(value.cast(dec).alias("value"))
                .select("kpi_date", F.lit(metric).alias("metric"), "value"))

    pb = layers.fact_playback.filter(F.col("event_type") == "play")
    segments = ["user_id", "country", "region", "platform", "device_type"]
    silver = union_all([
        side(pb, "event_date", "plays", F.count(F.lit(1))),
        side(layers.fact_ad_events.filter(F.col("revenue_usd").isNotNull()), "event_date",
             "ad_revenue_usd", F.sum("revenue_usd")),
        side(layers.sessions_enriched.filter(F.col("user_id").isNotNull())
             .select("session_date", *segments).distinct(), "session_date", "segment_dau",
             F.count(F.lit(1))),
    ])
    content = g.mart("content_daily_kpis") if isinstance(g, StoredLayers) else g.content_daily_kpis
    ads = g.mart("ad_daily_yield") if isinstance(g, StoredLayers) else g.ad_daily_yield
    audience = (g.mart("audience_daily_engagement") if isinstance(g, StoredLayers)
                else g.audience_daily_engagement)
    gold = union_all([
        side(content, "kpi_date", "plays", F.sum("views")),
        side(ads.filter(F.col("revenue_usd").isNotNull()), "kpi_date", "ad_revenue_usd",
             F.sum("revenue_usd")),
        side(audience, "kpi_date", "segment_dau", F.sum("dau")),
    ])
    joined = silver.alias("s").join(gold.alias("g"), ["kpi_date", "metric"], "full")
    return joined.select(
        "kpi_date", "metric",
        F.col("s.value").alias("silver_value"),
        F.col("g.value").alias("gold_value"),
        (F.col("g.value") - F.col("s.value")).cast(dec).alias("difference"),
        F.coalesce(F.col("g.value") == F.col("s.value"), F.lit(False)).alias("matches"))


# --- schema drift replay ---------------------------------------------------------------

OLD_PROPS_KEYS = ("bitrate_kbps",)


def drifted_dates(valid_events: DataFrame, known_keys=OLD_PROPS_KEYS) -> DataFrame:
    """UTC event dates of valid rows whose ``props`` object has a key outside ``known_keys``."""
    keys = F.json_object_keys(F.col("props"))
    extra = F.array_except(keys, F.array(*[F.lit(k) for k in known_keys]))
    return (valid_events.filter(F.coalesce(F.size(extra) > 0, F.lit(False)))
            .select(utc_date("event_ts").alias("event_date")).distinct())


def replay_props(layers: Layers) -> DataFrame:
    """Playback facts of the drifted dates re-parsed with the new ``props`` schema."""
    dates = drifted_dates(layers.valid_events)
    props_schema = "bitrate_kbps INT, cdn_node STRING"
    events = layers.events.join(dates, "event_date", "left_semi")
    is_object = F.coalesce(F.trim(F.col("props")).startswith("{"), F.lit(False))
    parsed = F.when(is_object, F.from_json(F.col("props"), props_schema))
    return (events.filter(F.col("event_type").isin(*PLAYBACK_TYPES))
            .withColumn("p", parsed)
            .select(*FACT_PLAYBACK_COLUMNS, F.col("p.bitrate_kbps").alias("bitrate_kbps"),
                    F.col("p.cdn_node").alias("cdn_node")))


def date_runs(dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of sorted dates as (first, last) pairs."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in dates:
        if runs and d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def replay_drift(spark: SparkSession, layers: Layers, lake: str, run_ts=RUN_TS,
                 known_keys=OLD_PROPS_KEYS) -> list[dt.date]:
    """After the player adds a payload field, rebuild silver and gold for the
    affected dates from the stored raw payloads.  Returns the affected dates
    (at most one per calendar day, so they are gathered on the driver)."""
    dates = sorted(r[0] for r in drifted_dates(layers.valid_events, known_keys).collect())
    for start, end in date_runs(dates):
        backfill(spark, layers, lake, start, end, run_ts=run_ts)
    return dates


def merge_dimension_user(spark: SparkSession, lake: str, profile_changes_raw: DataFrame
                         ) -> DataFrame:
    """Merge newly landed profile rows into the stored viewer dimension in place.

    The merged result is staged in the checkpoint folder before it replaces
    the table it was read from.
    """
    path = table_path(lake, "silver", "dim_user")
    current = read_table(spark, path, dimensions.DIM_USER_COLUMNS)
    merged = stage(spark, dimensions.merge_dim_user(current, profile_changes_raw))
    overwrite_table(merged, path)
    return read_table(spark, path, dimensions.DIM_USER_COLUMNS)
