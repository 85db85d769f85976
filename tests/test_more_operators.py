"""Schema enforcement, standardization, slicing, the calendar and drift detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from reelhouse.functions import standardize
from reelhouse.operators import dashboards, dimensions, quality
from reelhouse.plans import refresh
from tests.helpers import event, raw

D = dt.date


def test_enforce_schema_flags_failed_casts(spark):
    df = spark.createDataFrame([("1", "2025-11-01", "x"), ("oops", None, "y")],
                               "id string, day string, extra string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType()),
                           T.StructField("missing", T.StringType())])
    out = quality.enforce_schema(df, schema).orderBy("day").collect()
    assert [(r.id, r.day, r.missing, list(r.cast_failures)) for r in out] == [
        (None, None, None, ["id"]), (1, D(2025, 11, 1), None, [])]
    valid, rejected = quality.split_valid(quality.enforce_schema(df, schema), [quality.type_rule()])
    assert (valid.count(), rejected.count()) == (1, 1)


def test_standardize_rules(spark):
    df = spark.createDataFrame([(" A ", " B ", "  ", "x")], "a string, b string, c string, d string")
    r = standardize(df, {"a": "lower", "b": "upper", "c": "text"}).first()
    assert (r.a, r.b, r.c, r.d) == ("a", "B", None, "x")


def test_slice_kpis(spark):
    rows = [(D(2025, 11, d), g, p) for d, g, p in
            [(1, "drama", "web"), (2, "drama", "ios"), (3, "comedy", "web"), (9, "drama", "web")]]
    df = spark.createDataFrame(rows, "kpi_date date, genre string, platform string")
    got = dashboards.slice_kpis(df, start=D(2025, 11, 1), end=D(2025, 11, 3), genre=["drama"],
                                platform=[])
    assert got.count() == 2
    assert dashboards.slice_kpis(df, as_of=D(2025, 11, 9), days=6).count() == 2


def test_dim_date_fiscal_periods(spark):
    src = spark.createDataFrame([(D(2025, 6, 30),), (D(2025, 7, 2),)], "d date")
    cal = {r.kpi_date: r for r in dimensions.dim_date(src, "d", fiscal_start_month=7,
                                                      holidays=["2025-07-01"]).collect()}
    assert len(cal) == 3
    assert (cal[D(2025, 6, 30)].fiscal_year, cal[D(2025, 6, 30)].fiscal_month) == (2025, 12)
    assert (cal[D(2025, 7, 1)].fiscal_year, cal[D(2025, 7, 1)].fiscal_quarter) == (2026, 1)
    assert cal[D(2025, 7, 1)].is_holiday and not cal[D(2025, 7, 2)].is_holiday
    assert cal[D(2025, 6, 30)].iso_day_of_week == 1
    assert (cal[D(2025, 7, 1)].fiscal_week, cal[D(2025, 6, 30)].fiscal_week) == (1, 53)


def test_drifted_dates(spark):
    rows = [event(props='{"bitrate_kbps":800}'),
            event(props='{"bitrate_kbps":800,"cdn_node":"edge-1"}',
                  event_ts=dt.datetime(2025, 11, 21, 5, tzinfo=dt.timezone.utc)),
            event(props="not json"), event(props=None)]
    dates = refresh.drifted_dates(raw(spark, "user_events_raw", rows)).collect()
    assert [r.event_date for r in dates] == [D(2025, 11, 21)]
