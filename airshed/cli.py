"""Command-line interface. Paths can be local or any URI supported by the cluster's Hadoop configuration."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.catalog import ANALYSES
from airshed.errors import AirshedError, InvalidRequestError
from airshed.jobs.backfill import backfill_table
from airshed.jobs.build import build_from_csv, build_from_readings, summarize_table
from airshed.jobs.compaction import compact_feed, summarize_store
from airshed.jobs.merge import merge_readings
from airshed.jobs.publish import DEFAULT_PREFIX, build_and_publish, publish_table
from airshed.jobs.quarantine import quarantine_lines
from airshed.jobs.refresh import refresh_table
from airshed.jobs.repair import repair_table
from airshed.jobs.replica import summarize_replica, sync_replica
from airshed.jobs.report import write_report
from airshed.jobs.screening import build_screened
from airshed.plans.dashboard.filters import Selection
from airshed.plans.quality.headers import check_headers
from airshed.schemas import FEEDS, POLLUTION
from airshed.session import session_builder
from airshed.sources import storage
from airshed.sources.partitioned import daily_table
from airshed.sources.raw_folder import count_source_files, read_headers, read_data_lines
from airshed.sources.tables import (
    read_feeds_with_arrival_date,
    read_feeds,
    read_pollution,
    read_weather,
    write_table,
)
from airshed.streaming import (
    alerts,
    csv_ingest,
    daily,
    distinct,
    latest_map,
    pairs,
    sessions,
)
from airshed.streaming.feeds import read_feed_stream
from airshed.streaming.runtime import Deployment

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_STREAMS = {
    "pairs": (pairs, FEEDS),
    "daily": (daily, FEEDS),
    "distinct": (distinct, [POLLUTION]),
    "map": (latest_map, [POLLUTION]),
    "alerts": (alerts, [POLLUTION]),
    "sessions": (sessions, [POLLUTION]),
}
_PATH_ARG_HELP = {
    "input": "folder of raw CSV files",
    "data": "folder of input tables",
    "table": "daily table",
    "output": "where to write the result",
    "source": "daily table to publish",
    "target": "bucket or folder to publish to",
    "remote": "published daily table",
    "replica": "copy to keep in step",
    "landing": "folder with one arrival_date= folder of readings per day",
    "store": "readings by month",
    "checkpoint": "where the job keeps its progress",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    spark = session_builder(f"airshed {options.name}").getOrCreate()
    try:
        _require_output_outside_inputs(spark, vars(options))
        result_df = options.run(spark, options)
    except AirshedError as error:
        cause = f"\n{error.__cause__}" if error.__cause__ else ""
        print(f"airshed {options.name}: {error}{cause}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airshed", description="Spark jobs for air-quality sensor networks."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_args: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    add_command("files", _files, "input")
    add_command("headers", _headers, "input", "output")
    add_command("quarantine", _quarantine, "input", "output")
    build = add_command("build", _build, "input", "output")
    build.add_argument(
        "--target", help="also publish the table to this bucket or folder"
    )
    for subparser in (build, add_command("publish", _publish, "source", "target")):
        subparser.add_argument(
            "--prefix",
            default=DEFAULT_PREFIX,
            help="folder within the target (%(default)s)",
        )
    add_command("sync", _sync, "remote", "replica")

    add_command("rebuild", _rebuild, "data", "output")
    add_command("screen", _screen, "data", "output")
    add_command("merge", _merge, "data", "table")
    refresh = add_command("refresh", _refresh, "data", "table")
    refresh.add_argument(
        "--arrived-before",
        type=datetime.fromisoformat,
        help="leave later arrivals for next time",
    )
    add_command("backfill", _backfill, "data", "table")
    add_command("repair", _repair, "table", "output")
    add_command("compact", _compact, "landing", "store").add_argument(
        "feed", choices=[feed.name for feed in FEEDS]
    )

    report = add_command("report", _report, "table", "output")
    report.add_argument("--year", type=int, help="default: the first")
    report.add_argument("--month", type=int, help="default: the year's first")
    report.add_argument(
        "--locations", type=int, nargs="*", help="default: the month's smallest"
    )
    report.add_argument(
        "--metric", default=Selection.metric, help="metric of the trend (%(default)s)"
    )
    report.add_argument(
        "--days",
        type=int,
        default=Selection.days,
        help="trend window, 0 for none (%(default)s)",
    )

    epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(analysis)}"
        for name, analysis in sorted(ANALYSES.items())
    )
    analyse = add_command(
        "analyse",
        _analyse,
        "data",
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    analyse.add_argument(
        "analysis",
        choices=ANALYSES,
        metavar="ANALYSIS",
        help="one of those listed below",
    )
    analyse.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )

    stream = add_command("stream", _stream, "output", "checkpoint")
    stream.add_argument("job", choices=_STREAMS)
    for feed in FEEDS:
        stream.add_argument(
            f"--{feed.name}",
            help=f"folder in which Parquet files of {feed.name} readings land",
        )
    for subparser in (
        stream,
        add_command("ingest", _ingest, "input", "output", "checkpoint"),
    ):
        subparser.add_argument(
            "--interval",
            help='such as "10 minutes"; default: process what is there and end',
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=Deployment.n_buckets,
            help="of history (%(default)s)",
        )
    return parser


def _require_output_outside_inputs(spark: SparkSession, options: dict) -> None:
    for name in ("input", "data", "table"):
        if options.get(name) and options.get("output"):
            storage.require_source_outside_target(
                spark, options[name], options["output"]
            )


def _require_path_absent(spark: SparkSession, path: str | None) -> None:
    if path and storage.exists(spark, path):
        raise InvalidRequestError(
            f"{path} exists already; name a new folder for the result"
        )


def _read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    storage.require_folder(spark, path, "daily table")
    return daily_table(spark, path).read()


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the raw files per sensor family."""
    return count_source_files(spark, options.input)


def _headers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate raw CSV headers and show the files with missing columns."""
    _require_path_absent(spark, options.output)
    header_checks_df = write_table(
        check_headers(read_headers(spark, options.input)), options.output
    )
    return header_checks_df.filter("missing_columns != ''")


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Parse raw lines into typed readings and quarantine invalid lines."""
    rejected_df = quarantine_lines(
        read_data_lines(spark, options.input, numbered=True), options.output
    )
    return rejected_df.groupBy("family", "bad_column").count()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the daily table from raw CSV files, overwriting the output."""
    if options.target:
        return build_and_publish(
            spark, options.input, options.output, options.target, options.prefix
        )
    return summarize_table(build_from_csv(spark, options.input, options.output))


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a daily table, overwriting the previously published version."""
    return summarize_table(
        publish_table(spark, options.source, options.target, options.prefix)
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sync a replica with the published table."""
    return summarize_replica(sync_replica(spark, options.remote, options.replica))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the daily table from ingested readings, overwriting the output."""
    pollution_df = read_pollution(spark, options.data)
    weather_df = read_weather(spark, options.data)
    return summarize_table(
        build_from_readings(pollution_df, weather_df, options.output)
    )


def _screen(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build daily means, excluding duplicate and out-of-range readings."""
    return summarize_table(
        build_screened(read_feeds(spark, options.data), options.output)
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert the daily means of new readings into a daily table."""
    return (
        merge_readings(read_feeds(spark, options.data), options.table)
        .groupBy("origin")
        .count()
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a daily table with the readings that arrived since its last refresh."""
    refresh_table(
        read_feeds_with_arrival_date(spark, options.data),
        options.table,
        options.arrived_before,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume a month-by-month backfill of a daily table."""
    return summarize_table(
        backfill_table(read_feeds(spark, options.data), options.table)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deduplicate a daily table and report the days with conflicting versions."""
    return (
        repair_table(_read_daily_table(spark, options.table), options.output)
        .groupBy("has_conflict")
        .count()
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a feed's new landing files into its month-partitioned store."""
    (feed,) = (feed for feed in FEEDS if feed.name == options.feed)
    compact_feed(spark, options.landing, options.store, feed)
    return summarize_store(spark, options.store, feed)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write all dashboard tables for the selected filters."""
    locations = None if options.locations is None else tuple(options.locations)
    selection = Selection(
        options.year, options.month, locations, options.metric, options.days
    )
    return write_report(
        _read_daily_table(spark, options.table), options.output, selection
    )["findings"]


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one analysis on a directory of input tables."""
    _require_path_absent(spark, options.output)
    result_df = ANALYSES[options.analysis](spark, options.data)
    return write_table(result_df, options.output) if options.output else result_df


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the live feeds."""
    job, feeds = _STREAMS[options.job]
    for feed in feeds:
        if not getattr(options, feed.name):
            raise InvalidRequestError(f"{options.job} needs --{feed.name}")
    streams = (
        read_feed_stream(spark, getattr(options, feed.name), feed) for feed in feeds
    )
    job.start(*streams, _build_deployment(options)).awaitTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw CSV files into typed tables as they arrive."""
    csv_ingest.start(
        spark, options.input, _build_deployment(options)
    ).awaitTermination()


def _build_deployment(options: argparse.Namespace) -> Deployment:
    return Deployment(
        options.output, options.checkpoint, options.interval, options.buckets
    )
