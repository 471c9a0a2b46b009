"""Command-line runner.

``python -m geopulse run JOB TABLES_DIR OUT`` runs one job against a folder
of source tables and writes its result as Parquet (``overwrite``);
``python -m geopulse list`` prints the jobs.

``python -m geopulse live JOB OUT (--servers S --topic T | --records PATH)``
runs a live-topic job continuously, one micro-batch per ``--interval``
(default 5 seconds), with its checkpoint under OUT so a restart resumes where
it stopped; ``--once`` drains what is there and stops.

``python -m geopulse rebuild ROOT STORE`` counts all history files under ROOT into
the daily and monthly views of STORE; ``refresh ROOT STORE`` adds the pending
files that the store has not seen. Both can be run again at any time.

``series``, ``recent`` and ``map`` answer from what those jobs have stored, as JSON
lines: one county's daily or monthly counts from a view store, its latest messages
from a ``latest_messages`` job, and every county's current count from a ``live_view`` job.

Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from geopulse.plans import analytics, corrections, counties, history, live, models, pages, people, pipeline, reports, synthetic, trends

_MODULES = (history, analytics, corrections, counties, people, live, synthetic, models, pages, pipeline, reports, trends)


def jobs() -> dict[str, Callable]:
    """Every plan function that takes (spark, tables_dir, ...)."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def live_jobs(sql: str | None = None) -> dict[str, Callable]:
    """Live-topic jobs: name -> function(records stream, out, trigger) -> query.

    ``sql`` is what ``sql_per_batch`` runs over each batch's messages.
    """
    from geopulse.streaming import live, sinks
    from geopulse.streaming.runner import start_batches

    def batches(factory):
        return lambda records, out, trigger: start_batches(records, factory(f"{out}/data"), f"{out}/checkpoint", trigger)

    return {
        "live_view": batches(live.live_view_handler),
        "counts_arrival": batches(live.counts_handler),
        "counts_event": batches(lambda path: live.counts_handler(path, partials=live.event_partials)),
        "latest_messages": batches(live.latest_handler),
        "late_report": batches(live.late_handler),
        "sliding_minute_counts": batches(live.sliding_handler),
        "dedup": batches(live.seen_handler),
        "heavy_hitters": batches(live.hitters_handler),
        "archive": batches(lambda path: sinks.archive_handler(f"{path}/history", f"{path}/cached")),
        "sql_per_batch": batches(lambda path: sinks.sql_handler(sql or sinks.COUNTY_COUNTS_SQL, path)),
        "counts_watermark": lambda records, out, trigger: sinks.start_watermarked_counts(
            records, f"{out}/data", f"{out}/checkpoint", trigger
        ),
        "message_log": lambda records, out, trigger: sinks.start_message_log(
            records, f"{out}/data", f"{out}/checkpoint", trigger
        ),
        "typed_ingest": lambda records, out, trigger: sinks.start_typed_ingest(
            records, f"{out}/data", f"{out}/checkpoint", trigger
        ),
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geopulse", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out")
    stream = sub.add_parser("live", help="run a live-topic job")
    stream.add_argument("job", choices=sorted(live_jobs()))
    stream.add_argument("out")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help="folder or file of Parquet topic records")
    source.add_argument("--servers", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="messages")
    stream.add_argument("--interval", default="5 seconds")
    stream.add_argument("--once", action="store_true", help="drain what is there and stop")
    stream.add_argument("--sql", help="query of sql_per_batch; {msgs} stands for the batch's messages")
    for name, text in (("series", "one county's counts from a view store"), ("recent", "one county's latest messages"), ("map", "every county's current count")):
        ask = sub.add_parser(name, help=text)
        ask.add_argument("stored", help="folder of the view store or of the live job")
        ask.add_argument("tables_dir", help="folder that holds the county codes")
        if name != "map":
            ask.add_argument("code", help="county code, such as us-ca-001")
        if name == "series":
            ask.add_argument("--grain", choices=("day", "month"), default="day")
    for name, text in (("rebuild", "recount all history files into a view store"), ("refresh", "add new pending files to a view store")):
        views = sub.add_parser(name, help=text)
        views.add_argument("root", help="folder that holds the history and pending folders of text files")
        views.add_argument("store", help="lasting folder of the views")
    args = parser.parse_args(argv)
    if args.command in ("rebuild", "refresh"):
        return _run_views(args)
    if args.command in ("series", "recent", "map"):
        return _answer(args)
    if args.command == "live":
        return _run_live(args)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"geopulse-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out)
    return 0


def _run_views(args) -> int:
    from pyspark.sql import SparkSession

    from geopulse.operators.views import new_pending_lines, rebuild_store, refresh_store
    from geopulse.sources.lines import HISTORY, PENDING, read_line_files

    spark = SparkSession.builder.appName(f"geopulse-{args.command}").getOrCreate()
    if args.command == "rebuild":
        version = rebuild_store(read_line_files(spark, args.root, (HISTORY, PENDING)), args.store)
    else:
        version = refresh_store(new_pending_lines(spark, args.root, args.store), args.store)
    print(f"{args.store}: version {version}")
    return 0


def _answer(args) -> int:
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F

    from geopulse.operators.views import read_store
    from geopulse.session import table_path
    from geopulse.streaming.live import activity_map, read_latest_messages, read_live_view

    spark = SparkSession.builder.appName(f"geopulse-{args.command}").getOrCreate()
    codes = spark.read.parquet(table_path(args.tables_dir, "county_codes"))
    if args.command == "series":
        view = read_store(spark, args.stored).filter(F.col("grain") == args.grain)
        found = counties.county_series(view, codes, args.code).orderBy("position")
    elif args.command == "recent":
        found = live.recent_for(read_latest_messages(spark, f"{args.stored}/data"), codes, args.code).orderBy("rank")
    else:
        found = activity_map(read_live_view(spark, f"{args.stored}/data"), codes)
    for row in found.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(row[0])
    return 0


def _run_live(args) -> int:
    from pyspark.sql import SparkSession

    from geopulse.sources.topic import read_kafka_stream, read_record_stream
    from geopulse.streaming.runner import drain

    spark = SparkSession.builder.appName(f"geopulse-live-{args.job}").getOrCreate()
    if args.records:
        records = read_record_stream(spark, args.records)
    else:
        records = read_kafka_stream(spark, args.servers, args.topic)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    query = live_jobs(args.sql)[args.job](records, args.out, trigger)
    drain(query)
    return 0
