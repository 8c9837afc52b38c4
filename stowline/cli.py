"""Command-line interface: ``stowline list``, ``stowline run NAME ...``, ``stowline import ...``."""

import argparse
import inspect
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stowline.catalog import QUERIES, TOPICS
from stowline.config import Edition, Rules
from stowline.jobs.database_import import import_database
from stowline.session import build_session
from stowline.sources.normalized import RELATIONS, Database
from stowline.sources.schemas import SchemaError
from stowline.sources.scratch import scratch_scope
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Snapshot

# Job-specific options, named after the corresponding job parameters.
JOB_OPTIONS = ("edition", "landing", "first_day", "last_day", "only_missing", "cutoff")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print("\n".join(_format_catalog_lines()))
        return

    try:
        if options.command == "import":
            _run_import(build_session(), options)
        else:
            extras = _validate_job_options(parser, options)
            _run_query(build_session(), options, extras)
    except (SchemaError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _validate_job_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> dict[str, object]:
    extras = {name: value for name in JOB_OPTIONS if (value := getattr(options, name))}
    for name in (
        extras.keys() - inspect.signature(QUERIES[options.name]).parameters.keys()
    ):
        parser.error(f"{options.name} takes no --{name.replace('_', '-')}")
    return extras


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    database = Database.from_folder(spark, options.input, dict(options.names))
    import_database(spark, database, options.output, options.as_of).show(truncate=False)


def _run_query(
    spark: SparkSession, options: argparse.Namespace, extras: dict[str, object]
) -> None:
    query = QUERIES[options.name]
    snapshot = Snapshot.from_folder(spark, options.input, Rules(as_of=options.as_of))
    with scratch_scope(spark):
        if "output" in inspect.signature(query).parameters:
            result_df = query(spark, snapshot, options.output, **extras)
        else:
            result_df = write_table(
                query(spark, snapshot, **extras), options.output, options.name
            )
        print(
            f"{options.name}: {result_df.count()} rows, stored below {options.output}"
        )
        if options.show:
            result_df.show(options.show, truncate=40)


def _format_catalog_lines() -> Iterator[str]:
    for topic, queries in TOPICS.items():
        yield topic
        for query in queries:
            yield f"  {query.__name__:36}{inspect.getdoc(query).splitlines()[0]}"


def _local_time(text: str) -> datetime:
    timestamp = datetime.now() if text == "now" else datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError(
            "give the warehouse's local time, without a zone"
        )
    return timestamp


def _renaming(text: str) -> tuple[str, str]:
    relation, _, name = text.partition("=")
    if relation not in RELATIONS or not name:
        raise argparse.ArgumentTypeError(
            f"give RELATION=NAME with one of: {', '.join(RELATIONS)}"
        )
    return relation, name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stowline", description="Fulfilment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all queries and jobs")

    import_parser = subparsers.add_parser(
        "import", help="fold the database's relations into a snapshot"
    )
    import_parser.add_argument(
        "names", nargs="*", type=_renaming, metavar="RELATION=NAME"
    )
    import_parser.add_argument(
        "--input", required=True, help="folder of <relation>.parquet"
    )
    import_parser.add_argument(
        "--output", required=True, help="folder below which the snapshot is stored"
    )
    import_parser.add_argument(
        "--as-of", type=_local_time, help="time of the export; by default now"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query or job and store its result"
    )
    run_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="as shown by 'list'"
    )
    run_parser.add_argument("--input", required=True, help="folder of <table>.parquet")
    run_parser.add_argument(
        "--output", required=True, help="folder below which results are stored"
    )
    run_parser.add_argument(
        "--as-of", required=True, type=_local_time, help="snapshot time, or 'now'"
    )
    run_parser.add_argument(
        "--show", type=int, metavar="N", help="print the first N rows"
    )
    run_parser.add_argument(
        "--edition", type=Edition, choices=list(Edition), help="edition of the report"
    )
    run_parser.add_argument(
        "--landing", help="streams: folder in which new files arrive"
    )
    run_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="backfill and forecast"
    )
    run_parser.add_argument("--last-day", type=date.fromisoformat, help="backfill")
    run_parser.add_argument(
        "--only-missing", action="store_true", help="backfill: skip finished days"
    )
    run_parser.add_argument(
        "--cutoff", type=_local_time, help="models: end of the training period"
    )
    return parser
