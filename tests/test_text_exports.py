"""Exports that arrive as text: exact values, types and quarantine."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from reelhouse.sources.feeds import CONTENT_RAW
from reelhouse.sources.lake import new_lake
from reelhouse.sources.text_exports import CSV_FORMAT, land_text_export

RUN_TS = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
# Made-up titles that are hard to carry in a text file.
TITLES = ["plain", "", None, " outer spaces ", 'a "quoted", title', '"', '""', "back\\slash\\", '\\"', "a\nb", "a\r\nb",
          "\r", "\n", ",", "n/a", "null", "\\N", "#hash", "日本語 é 😀", "\ttab\t", " ", "'", "x" * 50_000]


def catalog(spark, rows):
    """Catalog records as text from (title, duration, release date)."""
    schema = ", ".join(f"{name} string" for name in CONTENT_RAW.names)
    return spark.createDataFrame(
        [(f"c{n}", title, None, "movie", "", duration, released, title, "2025-11-01T10:00:00.123456Z", None)
         for n, (title, duration, released) in enumerate(rows)], schema)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_comes_back_exactly(spark, fmt):
    lake = new_lake(spark, "test-export")
    sent = catalog(spark, [(title, "60", "2025-01-31") for title in TITLES * 2])
    sent.repartition(2).write.format(fmt).options(**CSV_FORMAT if fmt == "csv" else {}).save(f"{lake}/export")
    landed = land_text_export(spark, f"{lake}/export", f"{lake}/bronze", "content_raw", RUN_TS, fmt)
    texts = ["content_id", "title", "genre", "content_type", "language", "synopsis"]
    assert Counter(map(tuple, landed.select(texts).collect())) == Counter(map(tuple, sent.select(texts).collect()))
    assert landed.schema.names == [*CONTENT_RAW.names, "rejected_columns"]
    typed = landed.selectExpr("duration_sec", "release_date", "date_format(updated_at, 'HH:mm:ss.SSSSSS')",
                              "ingestion_timestamp", "rejected_columns").distinct().collect()
    assert [tuple(r) for r in typed] == [(60, dt.date(2025, 1, 31), "10:00:00.123456", None, [])]


def test_values_that_do_not_fit_go_to_quarantine(spark):
    lake = new_lake(spark, "test-export")
    sent = catalog(spark, [("good", "60", None), ("n/a", "n/a", "unknown"), ("late", "5", "2025-02-30"),
                           ("big", "99999999999", "2025-02-01")])
    sent.write.options(**CSV_FORMAT).csv(f"{lake}/export")
    for _ in range(2):  # a repeated run replaces what it landed
        landed = land_text_export(spark, f"{lake}/export", f"{lake}/bronze", "content_raw", RUN_TS)
        assert {r.title: r.rejected_columns for r in landed.collect()} == {
            "good": [], "n/a": ["duration_sec", "release_date"], "late": ["release_date"], "big": ["duration_sec"]}
        assert [r.title for r in spark.read.parquet(f"{lake}/bronze/content_raw").collect()] == ["good"]
        rejected = spark.read.parquet(f"{lake}/bronze/quarantine_content_raw").collect()
        assert {json.loads(r.payload)["duration_sec"] for r in rejected} == {"n/a", "5", "99999999999"}


def test_an_export_without_records(spark):
    lake = new_lake(spark, "test-export")
    catalog(spark, [("gone", "1", None)]).filter("false").write.options(**CSV_FORMAT).csv(f"{lake}/export")
    assert land_text_export(spark, f"{lake}/export", f"{lake}/bronze", "content_raw", RUN_TS).isEmpty()
