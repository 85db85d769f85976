"""Publish the daily marts only after they have passed their data tests.

Every build has a folder of its own, ``builds/<name>``, so a build that fails or stops
halfway is never seen.  Its marts are tested there as stored.  Publishing a mart is one
row in ``ops/published_marts`` that names the build to read it from; no data is copied,
and readers change from one whole version to the next.  A mart that fails a test keeps
its earlier version, whatever happens to the others.

Tests, in the order in which they are reported:

* ``missing_key``    rows without a date
* ``duplicate_key``  rows beyond the first for a date and grain, NULLs being equal
* ``stale``          the date of the build has no row (counted as one failure)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import date_lit, ts_lit
from reelhouse.operators.checks import union_all
from reelhouse.plans.layers import MARTS, RUN_TS, Layers
from reelhouse.plans.refresh import MART_DATE, MART_GRAIN, StoredLayers, build_lake
from reelhouse.sources.lake import replace_run, stage, table_path

TESTS = ("missing_key", "duplicate_key", "stale")


def mart_failures(mart: DataFrame, grain: list[str], as_of) -> DataFrame:
    """One row: the ``checked_rows`` of a mart and the failures of each of ``TESTS``."""
    keys = mart.groupBy(MART_DATE, *grain).agg(F.count(F.lit(1)).alias("n"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return keys.agg(total("n").alias("checked_rows"),
                    total(F.when(F.col(MART_DATE).isNull(), F.col("n"))).alias("missing_key"),
                    total(F.col("n") - 1).alias("duplicate_key"),
                    (F.count_if(F.col(MART_DATE) == date_lit(as_of)) == 0).cast("bigint").alias("stale"))


def publish_if_sound(spark: SparkSession, marts: dict[str, DataFrame], build: str, lake: str, as_of,
                     run_ts=RUN_TS) -> DataFrame:
    """Test the stored ``marts`` of ``build`` and publish those that pass.

    Failures are stored in the quality metrics.  Returns for each mart its ``failed_tests``,
    whether it was ``published``, and the ``live_rows`` of the version readers now see.
    Repeating a run replaces what it stored.
    """
    tested = stage(spark, union_all([mart_failures(df, MART_GRAIN[name], as_of).select(F.lit(name).alias("mart"), "*")
                                     for name, df in marts.items()]))
    metrics = tested.unpivot(["mart", "checked_rows"], list(TESTS), "rule", "failed_rows").select(
        ts_lit(run_ts).alias("run_ts"), F.col("mart").alias("table_name"), "rule", "checked_rows", "failed_rows")
    replace_run(spark, metrics, table_path(lake, "quality", "dq_metrics"), run_ts, "-marts")
    failed = F.array_compact(F.array(*[F.when(F.col(t) > 0, F.lit(t)) for t in TESTS]))
    outcome = tested.select(ts_lit(run_ts).alias("run_ts"), "mart", failed.alias("failed_tests"),
                            (F.size(failed) == 0).alias("published"), F.lit(build).alias("build"),
                            F.col("checked_rows").alias("build_rows"))
    run = replace_run(spark, outcome, table_path(lake, "ops", "published_marts"), run_ts)
    return run.join(live_versions(spark, lake, run_ts), "mart", "left").select(
        "mart", "failed_tests", "published", F.coalesce("live_rows", F.lit(0)).alias("live_rows"))


def live_versions(spark: SparkSession, lake: str, at=None) -> DataFrame:
    """``mart``, ``live_build`` and ``live_rows`` of the versions published last, or last until ``at``."""
    log = spark.read.parquet(table_path(lake, "ops", "published_marts")).filter("published")
    log = log if at is None else log.filter(F.col("run_ts") <= ts_lit(at))
    return log.groupBy("mart").agg(F.max_by("build", "run_ts").alias("live_build"),
                                   F.max_by("build_rows", "run_ts").alias("live_rows"))


def published_mart(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The version of a mart that was published last."""
    live = live_versions(spark, lake).filter(F.col("mart") == name).first()
    if live is None:
        raise LookupError(f"{name} has not been published in {lake}")
    return StoredLayers(spark, live.live_build).mart(name)


def build_and_publish(spark: SparkSession, layers: Layers, lake: str, run_ts=RUN_TS) -> DataFrame:
    """Daily job with a gate: build every table apart, then publish the marts that pass their tests."""
    build = table_path(lake, "builds", uuid.uuid4().hex[:12])
    build_lake(spark, layers, build, run_ts)
    stored = StoredLayers(spark, build, run_ts, layers.as_of)
    return publish_if_sound(spark, {name: stored.mart(name) for name in MARTS}, build, lake, layers.as_of, run_ts)
