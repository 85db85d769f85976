"""The datasets behind the dashboard's visuals, stored for import."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import refresh, reports
from reelhouse.plans.layers import RUN_TS, Layers
from reelhouse.sources.lake import new_lake, overwrite_table, table_path

#: The dashboard's pages and the reports that their visuals show.
PAGES = {
    1: (reports.executive_cards, reports.dau_by_platform, reports.top_content_by_engagement,
        reports.ad_revenue_trend, reports.worst_zero_result_queries, reports.qoe_errors_7d),
    2: (reports.content_matrix, reports.content_trend),
    3: (reports.audience_trend, reports.session_depth),
    4: (reports.ad_performance_by_campaign, reports.placement_rpm_trend),
    5: (reports.top_search_queries, reports.search_trend, reports.zero_result_queries),
}


def store_extracts(spark: SparkSession, lake: str) -> DataFrame:
    """Write every dataset from the stored marts and facts of ``lake``, replacing the last
    run's; returns ``page``, ``dataset`` and ``row_count`` of each, empty ones too."""
    stored = refresh.StoredMarts(spark, lake)
    found = [(page, report.__name__, report(spark, stored)) for page, made in PAGES.items() for report in made]
    refresh.run_concurrently([partial(overwrite_table, df, table_path(lake, "extracts", name))
                              for _, name, df in found])
    counts = [spark.read.schema(df.schema).parquet(table_path(lake, "extracts", name))
              .agg(F.count("*").alias("row_count"))
              .select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), "row_count")
              for page, name, df in found]
    return reduce(DataFrame.unionByName, counts)


def publish_dashboard_extracts(spark: SparkSession, root: str, lake: str | None = None, run_ts=RUN_TS) -> DataFrame:
    """Build the lake from the raw feeds under ``root``, then store the dashboard's datasets."""
    lake = lake or new_lake(spark, "dashboard")
    refresh.build_lake(spark, Layers.open(spark, root, run_ts=run_ts), lake, run_ts)
    return store_extracts(spark, lake)
