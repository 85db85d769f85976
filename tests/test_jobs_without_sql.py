"""Jobs without reference SQL, checked by round trips and brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.operators import checks
from reelhouse.operators.dimensions import dim_date
from reelhouse.operators.quality import JSON_OPTIONS
from reelhouse.plans import jobs, quality, tables
from reelhouse.plans.layers import Layers
from reelhouse.sources.feeds import USER_EVENTS_RAW, read_feed


def test_quarantine_payload_round_trips_to_the_raw_row(spark, odd):
    q = tables.quarantine_user_events(spark, odd)
    parsed = q.select(F.from_json("payload", USER_EVENTS_RAW, JSON_OPTIONS).alias("r")).select("r.*")
    raw = read_feed(spark, odd, "user_events_raw")
    rejected = Layers.open(spark, odd).rejected_events
    assert q.count() == rejected.count()
    want = Counter(tuple(r) for r in rejected.select(*raw.columns).collect())
    assert Counter(tuple(r) for r in parsed.collect()) == want


def test_stream_lag_against_brute_force(spark, smallest):
    got = {r.ingest_date: r for r in quality.stream_lag(spark, smallest).collect()}
    rows = read_feed(spark, smallest, "user_events_raw").select("event_ts", "ingestion_timestamp").collect()
    by_day: dict[dt.date, list] = {}
    counts: Counter = Counter()
    for r in rows:
        day = r.ingestion_timestamp.date()
        counts[day] += 1
        if r.event_ts is not None:
            lag = math.floor((r.ingestion_timestamp - r.event_ts).total_seconds())
            by_day.setdefault(day, []).append(lag)
    assert set(got) == set(counts)
    for day, lags in by_day.items():
        lags.sort()
        g = got[day]
        assert g.row_count == counts[day]
        assert g.max_lag_sec == lags[-1]
        assert g.late_rows == sum(1 for x in lags if x > 3 * 86400)
        for p, value in ((0.5, g.p50_lag_sec), (0.95, g.p95_lag_sec)):
            exact_rank = max(1, math.ceil(p * len(lags)))
            ranks = [i + 1 for i, x in enumerate(lags) if x == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(lags))


def test_run_row_counts_match_the_tables(spark, smallest):
    counts = {r.table_name: r.row_count for r in jobs.run_row_counts(spark, smallest).collect()}
    layers = Layers.open(spark, smallest)
    assert len(counts) == 29
    for name in ("user_events_raw", "fact_playback", "fact_sessions", "dim_geo",
                 "content_daily_kpis", "subscription_daily_summary"):
        table = layers.raw[name] if name in layers.raw else getattr(layers, name)
        assert counts[name] == table.count(), name


def test_published_views_answer_sql(spark, smallest):
    names = [r.view_name for r in jobs.publish_kpi_views(spark, smallest).collect()]
    assert len(names) == 8
    layers = Layers.open(spark, smallest)
    assert spark.sql("SELECT COUNT(*) FROM kpi_content_daily").first()[0] == \
        layers.kpi_content_daily.count()
    assert spark.sql("SELECT COUNT(*) FROM sessions_enriched").first()[0] == \
        layers.sessions_enriched.count()


def test_calendar_against_python(spark):
    src = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),)], "d date")
    got = {r.kpi_date: r for r in dim_date(src, "d").collect()}
    day = dt.date(2024, 2, 27)
    while day <= dt.date(2024, 3, 2):
        r = got.pop(day)
        iso = day.isocalendar()
        assert (r.year, r.month, r.iso_week, r.iso_day_of_week) == (day.year, day.month, iso[1], iso[2])
        assert r.is_weekend == (iso[2] >= 6)
        day += dt.timedelta(days=1)
    assert not got


def test_monthly_lag_from_daily_sketches(spark):
    start = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)
    lags = [(n * n) % 5003 for n in range(3000)]
    rows = [(start + dt.timedelta(minutes=10 * n), start + dt.timedelta(minutes=10 * n, seconds=-lag))
            for n, lag in enumerate(lags)]
    rows += [(dt.datetime(2025, 12, 3, tzinfo=dt.timezone.utc), None)]  # an event without a time
    events = spark.createDataFrame(rows, "ingestion_timestamp timestamp, event_ts timestamp")
    found = checks.lag_over_periods(checks.daily_lag_sketches(events, late_after_sec=4000)).collect()
    got = {r.period_start.month: r for r in found}
    assert tuple(got[12])[1:] == (1, None, 0, None, None)
    for month in (10, 11):
        own = sorted(lag for (arrived, _), lag in zip(rows, lags) if arrived.month == month)
        row = got[month]
        assert (row.row_count, row.max_lag_sec, row.late_rows) == (len(own), own[-1], sum(x > 4000 for x in own))
        for p, value in ((0.5, row.p50_lag_sec), (0.95, row.p95_lag_sec)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 0.005 * len(own) <= p * len(own) <= upto + 0.005 * len(own)
