"""Stored dashboard datasets against the same reports over raw feeds."""

from __future__ import annotations

from reelhouse.plans import extracts
from reelhouse.sources.lake import new_lake
from tests.sql_compare import spark_rows


def test_extracts_hold_the_reports_and_are_replaced(spark, smallest):
    lake = new_lake(spark, "test-extracts")
    first = extracts.publish_dashboard_extracts(spark, smallest, lake).collect()
    assert len({r.dataset for r in first}) == len(first) == 15
    for report in (r for made in extracts.PAGES.values() for r in made):
        stored = spark.read.parquet(f"{lake}/extracts/{report.__name__}")
        assert spark_rows(stored) == spark_rows(report(spark, smallest)), report.__name__
    assert sorted(extracts.store_extracts(spark, lake).collect()) == sorted(first)
