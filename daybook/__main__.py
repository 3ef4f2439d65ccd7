"""Command line: ``python -m daybook <command> ...`` (run it through ``spark-submit`` on a cluster).

Commands:

- ``run-daily --root R --store S --run-id N``: one scheduled run end to end
- ``fetch --store S --url U --workspace W --start D --end D``: fetch days from the feed service and load them
- ``backfill --root R --store S --start D --end D``: load a day range, rebuild the sequence
- ``resume --root R --store S --start D --end D``: finish a stopped backfill
- ``replay --root R --store S``: run every logged run in start order
- ``catch-up --store S``: load every landed day not yet loaded (a restartable stream)
- ``seed --root R --store S``: create the event table from ``event_history``
- ``job NAME --root R --out PATH``: run a report job and write its rows as Parquet
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="daybook", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("run-daily", "backfill", "resume", "replay", "seed"):
        c = sub.add_parser(name)
        c.add_argument("--root", required=True, help="folder with the feed and history tables")
        c.add_argument("--store", required=True, help="folder of the zones and tables")
        if name == "run-daily":
            c.add_argument("--run-id", type=int, required=True)
            c.add_argument("--strict", action="store_true", help="stop on NULL ids and over-long strings")
        if name in ("backfill", "resume"):
            c.add_argument("--start", required=True)
            c.add_argument("--end", required=True)
    c = sub.add_parser("fetch")
    c.add_argument("--store", required=True)
    c.add_argument("--url", required=True, help="address of the feed service")
    c.add_argument("--workspace", action="append", required=True, help="may be given several times")
    c.add_argument("--token-env", default="FEED_TOKEN", help="environment variable that holds the access token")
    c.add_argument("--start", required=True)
    c.add_argument("--end", required=True)
    c.add_argument("--run-id", type=int, default=None)
    c = sub.add_parser("catch-up")
    c.add_argument("--store", required=True)
    c.add_argument("--days-at-once", type=int, default=None)
    c = sub.add_parser("job")
    c.add_argument("name")
    c.add_argument("--root", required=True)
    c.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"daybook {args.command}").getOrCreate()
    from daybook.plans import jobs, pipeline
    from daybook.plans.store import EventStore, seed_event_table
    from daybook.session import ensure_utc
    ensure_utc(spark)
    if args.command == "job":
        fn = getattr(jobs, args.name.replace("-", "_"), None)
        if fn is None:
            raise SystemExit(f"unknown job {args.name}")
        fn(spark, args.root).write.mode("overwrite").parquet(args.out)
        return 0
    store = EventStore(args.store)
    if args.command == "seed":
        seed_event_table(store, jobs.event_history(spark, args.root))
    elif args.command == "run-daily":
        print(pipeline.run_daily(spark, args.root, store, args.run_id, strict=args.strict))
    elif args.command == "fetch":
        from daybook.plans.store import days_between
        from daybook.sources.feed_api import fetch_pages
        run = {} if args.run_id is None else {"run_id": str(args.run_id)}
        pages = fetch_pages(spark, args.start, args.end, args.workspace, url=args.url, token_env=args.token_env, **run)
        pipeline.load_from_source(spark, store, pages, days_between(args.start, args.end))
    elif args.command == "backfill":
        pipeline.backfill(spark, args.root, store, args.start, args.end)
    elif args.command == "resume":
        print(pipeline.resume_backfill(spark, args.root, store, args.start, args.end))
    elif args.command == "replay":
        from daybook.plans.replay import replay_runs
        for run_id, outcome in replay_runs(spark, args.root, store):
            print(run_id, outcome)
    elif args.command == "catch-up":
        from daybook.streaming.catch_up import catch_up_stream
        catch_up_stream(spark, store, store.path("_catch_up_checkpoint"), args.days_at_once)
    return 0


if __name__ == "__main__":
    sys.exit(main())
