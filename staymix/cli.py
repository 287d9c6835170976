"""Hotel-stay analytics on Spark: run the reporting jobs on your own data, or any query on a directory of tables."""

import inspect
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.catalog import QUERIES, QUERIES_BY_CATEGORY
from staymix.functions.stay_classes import MOST_POPULAR
from staymix.plans.history.reports import backfill_year, write_baseline
from staymix.plans.intake.compaction import DEFAULT_FILE_BYTES, compact
from staymix.plans.intake.ingest import ACCEPTED, ingest
from staymix.session import create_local_session, configure_session
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.avro import read_avro, stream_avro
from staymix.sources.filesystem import FileSystem
from staymix.sources.schemas import BOOKING_SCHEMA
from staymix.sources.tables import read_table, replace_table
from staymix.streaming.closed_windows import TotalsFeed
from staymix.streaming.feeds import DEFAULT_INDEX
from staymix.streaming.full_run import Locations, run_all
from staymix.streaming.hotel_totals import RunningTotals
from staymix.streaming.live_counts import Leaderboard, WindowCounts

Command = Callable[[SparkSession, Namespace], DataFrame]

_PATH_ARG_HELP = {
    "tables": "folder that holds each input table as <name>.parquet",
    "bookings": "folder in which Avro booking files land",
    "weather": "Parquet table of temperatures per hotel and day",
    "hotels": "Parquet table of hotel listings",
    "output": "folder that receives the result",
    "quarantine": "folder that receives the invalid records",
    "checkpoints": "folder for the streams' progress; pass it again, with the same output, to resume",
}

# Streaming jobs available to `follow`: those that add to a stored baseline, and those that aggregate by day.
_BASELINE_JOBS = {"running-totals": RunningTotals, "totals-feed": TotalsFeed}
_DAILY_JOBS = {"window-counts": WindowCounts, "leaderboard": Leaderboard}


def _settings(args: Namespace) -> Settings:
    return Settings(
        history_year=args.history_year,
        families_only=not args.all_parties,
        floor_c=args.floor_c,
        window=timedelta(seconds=args.window_seconds),
        lateness=timedelta(seconds=args.lateness_seconds),
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the history report, then update the snapshot, console feed and search feed."""
    locations = Locations(
        args.bookings,
        args.weather,
        args.output,
        args.checkpoints,
        args.index,
        args.search_nodes,
    )
    return run_all(spark, locations, _settings(args))


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one year of the keyed history report, leaving other years unchanged."""
    bookings = read_avro(spark, args.bookings, BOOKING_SCHEMA)
    weather = read_table(spark, args.weather)
    return (
        backfill_year(bookings, weather, args.output, _settings(args))
        .groupBy(MOST_POPULAR)
        .count()
    )


def _baseline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the baseline table of historical counts per hotel that streaming jobs start from."""
    bookings = read_avro(spark, args.bookings, BOOKING_SCHEMA)
    weather = read_table(spark, args.weather)
    return write_baseline(bookings, weather, args.output, _settings(args))


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one streaming job on the files that have arrived since its last run with the same output path."""
    weather = read_table(spark, args.weather)
    settings = _settings(args)
    if args.job in _DAILY_JOBS:
        job = _DAILY_JOBS[args.job](
            weather, args.output, partition_by="day", settings=settings
        )
    elif args.baseline:
        job = _BASELINE_JOBS[args.job](
            read_table(spark, args.baseline), weather, args.output, settings=settings
        )
    else:
        raise SystemExit(f"{args.job} needs --baseline")
    job.run(stream_avro(spark, args.bookings, BOOKING_SCHEMA, args.max_batch_bytes))
    return job.read()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load Avro bookings into a typed table and quarantine invalid records."""
    raw_bookings = read_avro(spark, args.bookings)
    hotels = read_table(spark, args.hotels)
    accepted, rejected = ingest(raw_bookings, hotels, args.output, args.quarantine)
    return (
        rejected.select("status")
        .union(accepted.select(F.lit(ACCEPTED)))
        .groupBy("status")
        .count()
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a landing directory of small Avro files into a compacted monthly Parquet archive."""
    return compact(spark, args.bookings, args.output, args.file_bytes)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one query on a directory of tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    return replace_table(result_df, args.output) if args.output else result_df


def _add_settings_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("business rules").add_argument
    add(
        "--history-year",
        default=DEFAULT_SETTINGS.history_year,
        help="check-ins of this year are history",
    )
    add(
        "--floor-c",
        type=float,
        default=DEFAULT_SETTINGS.floor_c,
        help="days above this temperature are warm",
    )
    add(
        "--window-seconds",
        type=float,
        default=DEFAULT_SETTINGS.window.total_seconds(),
        help="width of a window",
    )
    add(
        "--lateness-seconds",
        type=float,
        default=DEFAULT_SETTINGS.lateness.total_seconds(),
        help="wait for late bookings",
    )
    add(
        "--all-parties",
        action="store_true",
        help="let live jobs count bookings without children too",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="staymix", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe every query.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.formatter_class = ArgumentDefaultsHelpFormatter
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this machine; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--memory", default="4g", help="heap size when running with --cores"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        return subparser

    run_parser = add_command(
        "run", _run, "bookings", "weather", "output", "checkpoints"
    )
    run_parser.add_argument(
        "--index", default=DEFAULT_INDEX, help="name of the search index"
    )
    run_parser.add_argument(
        "--search-nodes",
        help="Elasticsearch host:port; without it, bulk request files are written",
    )
    _add_settings_arguments(run_parser)
    _add_settings_arguments(
        add_command("backfill", _backfill, "bookings", "weather", "output")
    )
    _add_settings_arguments(
        add_command("baseline", _baseline, "bookings", "weather", "output")
    )
    follow_parser = add_command("follow", _follow, "bookings", "weather", "output")
    follow_parser.add_argument("job", choices=[*_BASELINE_JOBS, *_DAILY_JOBS])
    follow_parser.add_argument(
        "--baseline",
        help="output of the baseline command, for the jobs that add history",
    )
    follow_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="work off a backlog in micro-batches of this size",
    )
    _add_settings_arguments(follow_parser)
    add_command("ingest", _ingest, "bookings", "hotels", "output", "quarantine")
    compact_parser = add_command("compact", _compact, "bookings", "output")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="size to aim for per file",
    )
    query_parser = add_command("query", _query, "tables")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name from the list command"
    )
    query_parser.add_argument(
        "--output", help="Parquet folder to replace with the whole result"
    )
    return parser


def _validate_output_paths(spark: SparkSession, args: Namespace) -> None:
    """Reject an output path that equals or contains another data path, since outputs are overwritten."""
    names = [name for name in (*_PATH_ARG_HELP, "baseline") if name != "checkpoints"]
    paths = {name: path for name in names if (path := getattr(args, name, None))}
    abs_paths = {
        name: FileSystem(spark, path).absolute(path).rstrip("/") + "/"
        for name, path in paths.items()
    }
    for parent, child in permutations(abs_paths, 2):
        if parent in ("output", "quarantine") and abs_paths[child].startswith(
            abs_paths[parent]
        ):
            raise SystemExit(f"--{parent} must not hold --{child}")


def _print_queries() -> None:
    for category, queries in QUERIES_BY_CATEGORY.items():
        print(category)
        for query in queries:
            print(f"  {query.__name__:30} {inspect.getdoc(query)}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _print_queries()
        return
    if args.cores:
        spark = create_local_session(args.cores, {"spark.driver.memory": args.memory})
    else:
        spark = SparkSession.builder.getOrCreate()
    configure_session(spark)
    _validate_output_paths(spark, args)
    args.command(spark, args).show(args.show, truncate=False)
