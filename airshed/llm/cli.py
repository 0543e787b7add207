"""Command-line interface for the corpus jobs. Paths may be local or any URI accessible from the cluster."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.errors import AirshedError, InvalidRequestError
from airshed.llm import queries
from airshed.session import session_builder
from airshed.sources import storage

Job = Callable[[SparkSession, str], DataFrame]

REPORTS = (
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.license_mentions,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.shard_manifest,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = REPORTS) -> int:
    """Run one of ``jobs`` on a corpus directory, write its result as Parquet, and return the exit code."""
    args = _build_parser(jobs).parse_args(argv)
    spark = session_builder(f"airshed {args.name}").getOrCreate()
    try:
        if storage.exists(spark, args.output):
            raise InvalidRequestError(
                f"{args.output} exists already; name a new folder for the result"
            )
        args.job(spark, args.data).write.parquet(args.output)
    except AirshedError as error:
        print(f"{args.name}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        description="Spark jobs that prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="corpus folder")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
    return parser
