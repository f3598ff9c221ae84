"""The command line: each layer on its own, all of them as a service, and any query by name."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lensmill.catalog import QUERIES, requires_output_dir
from lensmill.functions.times import NS_PER_SECOND, STREAM_INTERVAL
from lensmill.plans.batch_layer import BatchLayer
from lensmill.plans.cleanup import Cleanup
from lensmill.plans.dashboard import (
    DASHBOARD_RANGE,
    GRAPH_BUCKET,
    lab_shares,
    production_graph,
)
from lensmill.plans.master_upkeep import summarise_days
from lensmill.plans.serving import IndexServing, ServingLayer, total_table
from lensmill.plans.views import top_keys_by_count, power_view_table
from lensmill.schemas import TABLE_SCHEMAS
from lensmill.session import build_session
from lensmill.sinks.realtime import Coverage, RealTimeView
from lensmill.sources.landing import LandingZone
from lensmill.sources.master import MasterData
from lensmill.sources.tables import stream_parquet
from lensmill.sources.topics import open_topic
from lensmill.streaming.alternating import AlternatingViews
from lensmill.streaming.enrichment import Enrichment
from lensmill.streaming.inspection import ConsoleTail, RecordDump, StreamPreview
from lensmill.streaming.intervals import (
    IndexChangeLog,
    IntervalPowerCounts,
    LiveLeaderboards,
)
from lensmill.streaming.jobs import StreamJob
from lensmill.streaming.layers import Layers
from lensmill.streaming.live_dashboard import LiveDashboard
from lensmill.streaming.monitoring import (
    ClosingBuckets,
    ProductionTotals,
    RawMonitoring,
)
from lensmill.streaming.posts import PointSeries, PostedPoints, SeriesTotals
from lensmill.streaming.products import ProductCounts
from lensmill.streaming.progress import ProgressLog
from lensmill.streaming.resends import ResendFilter
from lensmill.streaming.service import Cadence, ProductionService
from lensmill.streaming.sessions import LabSessions
from lensmill.streaming.speed import SpeedLayer

# The streaming jobs that need nothing but a topic and a folder.
TOPIC_JOBS = {
    "alternating-views": AlternatingViews,
    "change-log": IndexChangeLog,
    "console": ConsoleTail,
    "dump": RecordDump,
    "interval-counts": IntervalPowerCounts,
    "leaderboards": LiveLeaderboards,
    "live-dashboard": LiveDashboard,
    "preview": StreamPreview,
    "raw-monitoring": RawMonitoring,
    "resend-filter": ResendFilter,
}

# The streaming jobs that follow a growing Parquet table, with the table whose schema it must have.
TABLE_JOBS = {
    "closing-buckets": (ClosingBuckets, "production_points"),
    "lab-sessions": (LabSessions, "production_points"),
    "posted-points": (PostedPoints, "point_posts"),
    "product-counts": (ProductCounts, "design_jobs"),
    "production-totals": (ProductionTotals, "production_points"),
}

LOCATIONS = {
    "source": "what to read: a folder of Parquet files, or kafka://SERVERS/TOPIC",
    "jobs": "the topic to which enriched jobs are published",
    "output": "the folder for the job's outputs and its checkpoint",
    "landing": "the landing zone",
    "master": "the folder of the master data",
    "view": "the folder of the batch view",
    "realtime": "the speed layer's output folder",
    "total": "the folder of the served total",
    "series": "the folder of the stored time series",
    "totals": "the folder of the series' ten-minute totals",
    "monitoring": "the folder of the production totals",
    "root": "the folder of the whole installation",
    "tables": "the folder of recorded NAME.parquet tables",
}


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Turn raw messages into enriched jobs and point lines."""
    _run_stream(
        Enrichment(spark, args.output, open_topic(spark, args.jobs)),
        _read_source_stream(spark, args),
        args,
    )


def speed(spark: SparkSession, args: Namespace) -> None:
    """Keep the real-time views and land the jobs."""
    layer = SpeedLayer(spark, args.output, LandingZone(spark, args.landing))
    _run_stream(layer, _read_source_stream(spark, args, is_relayed=True), args)


def batch(spark: SparkSession, args: Namespace) -> None:
    """Take landed jobs into the master data and publish a new batch view."""
    master = MasterData(spark, args.master, args.history)
    BatchLayer(spark, LandingZone(spark, args.landing), master, args.view).run()


def serve(spark: SparkSession, args: Namespace) -> None:
    """Refresh the total of the batch view and the real-time view, and record what was handed over."""
    batch_view = power_view_table(spark, args.view)
    coverage = Coverage.of(batch_view.current())
    by_power = RealTimeView.by_power(spark, args.realtime)
    by_index = RealTimeView.by_index(spark, args.realtime)
    ServingLayer(
        spark, batch_view, by_power, args.total, known_keys_only=args.known_keys_only
    ).refresh()
    if args.by_index:
        IndexServing(spark, batch_view, by_index, args.by_index).refresh()
    for view in (by_power, by_index):
        view.cover(coverage)


def cleanup(spark: SparkSession, args: Namespace) -> None:
    """Print the landed files, real-time counts and batch views that may be removed. It removes nothing."""
    landing = LandingZone(spark, args.landing)
    batch_layer = BatchLayer(spark, landing, MasterData(spark, args.master), args.view)
    job = Cleanup(
        spark,
        SpeedLayer(spark, args.realtime, landing),
        batch_layer,
        f"{args.master}/cleanup",
    )
    job.run()
    for kind, path in job.removable().toLocalIterator():
        print(f"{kind}\t{path}")


def posts(spark: SparkSession, args: Namespace) -> None:
    """Merge posted point lines into the stored series, and keep its ten-minute totals corrected."""
    job = PostedPoints(
        spark,
        args.output,
        PointSeries(spark, args.series),
        SeriesTotals(spark, args.totals),
    )
    _run_stream(
        job, stream_parquet(spark, args.source, TABLE_SCHEMAS["point_posts"]), args
    )


def top(spark: SparkSession, args: Namespace) -> None:
    """Show the highest counts of the served total."""
    top_keys_by_count(total_table(spark, args.total).read(), args.rows).show(
        args.rows, truncate=False
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the pie and the graph for the running ten minutes and the two hours before them."""
    last_s = (
        int((args.now or datetime.now()).timestamp()) // GRAPH_BUCKET * GRAPH_BUCKET
    )
    points = ProductionTotals(spark, args.monitoring).points_between(
        last_s - DASHBOARD_RANGE, last_s
    )
    lab_shares(points, last_s * NS_PER_SECOND).orderBy("place").show(
        args.rows, truncate=False
    )
    graph = production_graph(points, last_s * NS_PER_SECOND)
    graph.orderBy("bucket_start", "lab", ascending=[False, True]).show(
        args.rows, truncate=False
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the changed days of the master data into one folder each, which later batch runs read instead."""
    days = summarise_days(MasterData(spark, args.master, args.history).compact())
    days.orderBy("run_day", ascending=False).show(truncate=False)


def layers(spark: SparkSession, args: Namespace) -> None:
    """Let the speed, batch and serving layers catch up with the enriched jobs, in turn."""
    installation = Layers(spark, args.root, args.history)
    jobs = _read_source_stream(spark, args, is_relayed=True)
    installation.run_once(
        jobs, speed=args.speed, batch=args.batch, serving=args.serving
    )


def service(spark: SparkSession, args: Namespace) -> None:
    """Run enrichment, all layers and monitoring on the raw messages, without end."""
    jobs_topic = open_topic(spark, args.jobs) if args.jobs else None
    running = ProductionService(
        spark, _read_source_stream(spark, args), args.root, args.history, jobs_topic
    )
    seconds = {
        part: None if part in args.without else getattr(args, part)
        for part in asdict(Cadence())
    }
    running.run_forever(Cadence(**seconds))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs on a topic or on a growing table."""
    if args.job in TOPIC_JOBS:
        job_class = TOPIC_JOBS[args.job]
        source = _read_source_stream(spark, args)
    else:
        job_class, table = TABLE_JOBS[args.job]
        source = stream_parquet(spark, args.source, TABLE_SCHEMAS[table])
    _run_stream(job_class(spark, args.output), source, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over recorded tables, and show its first rows or save all of them."""
    outputs = {"output_dir": args.output} if args.output else {}
    result = QUERIES[args.name](spark, args.tables, **outputs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """One command for each function above, which also gives it its name and its help."""
    parser = ArgumentParser(
        prog="lensmill", description="Production analytics for spectacle-lens labs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in locations:
            command.add_argument(f"--{name}", required=True, help=LOCATIONS[name])
        return command

    _add_trigger_args(add(enrich, "source", "jobs", "output"))
    _add_trigger_args(add(speed, "source", "landing", "output"))
    _add_history_arg(add(batch, "landing", "master", "view"))
    _add_history_arg(add(compact, "master"))
    _add_rows_arg(add(top, "total"))
    _add_trigger_args(add(posts, "source", "series", "totals", "output"))
    add(cleanup, "landing", "master", "view", "realtime")

    command = _add_rows_arg(add(dashboard, "monitoring"))
    command.add_argument(
        "--now", type=datetime.fromisoformat, help="an ISO-8601 time to look back from"
    )

    command = add(serve, "view", "realtime", "total")
    command.add_argument(
        "--known-keys-only",
        action="store_true",
        help="serve the batch view's keys only",
    )
    command.add_argument(
        "--by-index",
        metavar="PATH",
        help="also serve the total by index and lab in this folder",
    )

    command = _add_history_arg(add(layers, "source", "root"))
    for layer in ("speed", "batch", "serving"):
        command.add_argument(
            f"--{layer}",
            action=BooleanOptionalAction,
            default=True,
            help="on by default",
        )

    command = _add_history_arg(add(service, "source", "root"))
    command.add_argument(
        "--jobs", help=f"{LOCATIONS['jobs']} for other consumers, if any"
    )
    parts = asdict(Cadence())
    for part, seconds in parts.items():
        about = f"seconds from one {part} step to the next (default {seconds})"
        command.add_argument(
            f"--{part}-seconds", dest=part, type=float, default=seconds, help=about
        )
    command.add_argument(
        "--without", nargs="+", choices=parts, default=[], help="parts to switch off"
    )

    _add_trigger_args(add(stream, "source", "output")).add_argument(
        "job", choices=[*TOPIC_JOBS, *TABLE_JOBS]
    )

    command = _add_rows_arg(_add_query_name_arg(add(query, "tables")))
    command.add_argument(
        "--output", help=f"{LOCATIONS['output']}; name it again to resume or refresh"
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )

    commands.add_parser("list", help="Print the queries and what each is for.")
    _add_query_name_arg(
        commands.add_parser("describe", help="Print what a query reads and returns.")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(QUERIES[args.name]).replace("``", ""))
    elif args.command == "query" and args.output and not requires_output_dir(args.name):
        parser.error(
            f"{args.name} stores nothing, so it takes no --output; use --save to keep its result"
        )
    elif spark := SparkSession.getActiveSession():
        args.run(spark, args)
    else:
        with _create_session_with_logging(
            whole_history=args.run in (compact, query)
        ) as spark:
            args.run(spark, args)


def _create_session_with_logging(whole_history: bool) -> SparkSession:
    """A new session whose commits and micro-batches are logged."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lensmill").setLevel(logging.INFO)
    spark = build_session(whole_history=whole_history)
    spark.streams.addListener(ProgressLog())
    return spark


def _add_trigger_args(command: ArgumentParser) -> ArgumentParser:
    trigger = command.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval",
        type=float,
        default=STREAM_INTERVAL,
        help="seconds per micro-batch",
    )
    trigger.add_argument(
        "--drain", action="store_true", help="process what is there now, then stop"
    )
    return command


def _add_history_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--history", help="a Parquet table of earlier master data, read where it lies"
    )
    return command


def _add_rows_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return command


def _add_query_name_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those that 'list' prints"
    )
    return command


def _read_source_stream(
    spark: SparkSession, args: Namespace, *, is_relayed: bool = False
) -> DataFrame:
    return open_topic(spark, args.source, is_relayed=is_relayed).stream()


def _run_stream(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    if args.drain:
        job.drain(source)
    else:
        job.start(source, args.interval).awaitTermination()
