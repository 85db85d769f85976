"""Reports over a stored lake, and events landed without arrival data."""

from __future__ import annotations

import pytest

from reelhouse.plans import refresh, reports
from reelhouse.plans.layers import Layers
from reelhouse.sources.lake import new_lake
from tests.sql_compare import spark_rows


@pytest.fixture(scope="module")
def stored(spark, smallest):
    lake = new_lake(spark, "test-reports")
    refresh.build_lake(spark, Layers.open(spark, smallest), lake)
    return refresh.StoredMarts(spark, lake)


@pytest.mark.parametrize("name", ["top_content_by_engagement", "dau_by_platform", "placement_rpm",
                                  "executive_cards", "content_matrix", "search_funnel", "session_depth",
                                  "returning_user_trend", "qoe_errors_7d", "ad_kpis_by_slice"])
def test_lake_and_raw_feeds_give_the_same_report(spark, smallest, stored, name):
    report = getattr(reports, name)
    assert spark_rows(report(spark, stored)) == spark_rows(report(spark, smallest))


def test_report_reads_only_its_dates(spark, stored):
    plan = reports.placement_rpm(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kpi_date" in plan
