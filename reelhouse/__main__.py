"""Command-line entry for spark-submit or ``python -m reelhouse``.

    python -m reelhouse daily   --raw /data/raw --lake /lake [--as-of 2025-11-30]
    python -m reelhouse hourly  --landing /landing/events --raw /data/raw --lake /lake
    python -m reelhouse backfill --raw /data/raw --lake /lake --start 2025-11-20 --end 2025-11-25
    python -m reelhouse land    --raw /exports --bronze /lake/bronze
    python -m reelhouse stream  --landing /landing/events --lake /lake [--trigger "1 minute"]
    python -m reelhouse report  top_content_by_engagement --lake /lake --out /reports/top
"""

from __future__ import annotations

import argparse
import datetime as dt

from reelhouse.functions import as_date
from reelhouse.plans import jobs, quality, refresh, reports
from reelhouse.plans.layers import Layers
from reelhouse.session import build_session
from reelhouse.sources.lake import table_path
from reelhouse.streaming.events import start_event_landing


def _run_ts(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="rebuild dimensions, facts and marts")
    daily.add_argument("--raw", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--as-of")
    daily.add_argument("--run-ts")

    hourly = sub.add_parser("hourly", help="land new event files and refresh the last days")
    hourly.add_argument("--landing", required=True)
    hourly.add_argument("--raw", required=True)
    hourly.add_argument("--lake", required=True)
    hourly.add_argument("--as-of", required=True)
    hourly.add_argument("--days", type=int, default=3)
    hourly.add_argument("--max-files-per-trigger", type=int, default=100)
    hourly.add_argument("--run-ts")

    backfill = sub.add_parser("backfill", help="rebuild facts and marts for a date range")
    backfill.add_argument("--raw", required=True)
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--start", required=True)
    backfill.add_argument("--end", required=True)

    land = sub.add_parser("land", help="land the daily batch exports")
    land.add_argument("--raw", required=True)
    land.add_argument("--bronze", required=True)
    land.add_argument("--run-ts")

    stream = sub.add_parser("stream", help="land event files continuously until stopped")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--lake", required=True)
    stream.add_argument("--trigger", default="1 minute")
    stream.add_argument("--max-files-per-trigger", type=int, default=100)

    report = sub.add_parser("report", help="write one report or check as Parquet")
    report.add_argument("name")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--lake", help="read the stored marts (reports only)")
    source.add_argument("--raw", help="build what is needed from the raw feeds")
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "daily":
        as_of = as_date(args.as_of) if args.as_of else dt.date.today()
        jobs.build_gold_marts(spark, args.raw, args.lake, _run_ts(args.run_ts), as_of).show()
    elif args.command == "hourly":
        jobs.hourly_job(spark, args.landing, args.raw, args.lake, args.as_of, args.days,
                        args.max_files_per_trigger, _run_ts(args.run_ts)).count()
    elif args.command == "backfill":
        refresh.backfill(spark, Layers.open(spark, args.raw), args.lake, args.start,
                         args.end).show(100, truncate=False)
    elif args.command == "land":
        jobs.land_batch_feeds(spark, args.raw, args.bronze, _run_ts(args.run_ts)) \
            .groupBy("feed").count().show()
    elif args.command == "stream":
        query = start_event_landing(
            spark, args.landing, table_path(args.lake, "bronze", "user_events_raw"),
            table_path(args.lake, "_checkpoints", "user_events_raw"),
            args.max_files_per_trigger, processing_time=args.trigger)
        query.awaitTermination()
    elif args.command == "report":
        job = getattr(reports, args.name, None)
        if args.lake and job is None:
            parser.error(f"{args.name} checks raw feeds; give --raw")
        job = job or getattr(quality, args.name)
        job(spark, refresh.StoredMarts(spark, args.lake) if args.lake else args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
