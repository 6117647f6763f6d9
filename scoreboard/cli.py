"""Command-line interface with one subcommand per job. Each job prints its metrics as JSON."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreboard.catalog import get_all_queries
from scoreboard.errors import InvalidArgument, ScoreboardError
from scoreboard.functions.dates import require_zone
from scoreboard.functions.text import as_id
from scoreboard.jobs import (
    change_feed,
    compaction,
    exports,
    imports,
    ingest,
    layers,
    refresh,
    replay,
    reports,
    updates,
)
from scoreboard.plans.history import Dimensions, History
from scoreboard.plans.leaderboards import DEFAULT_TOP_K
from scoreboard.quality import records
from scoreboard.quality.profiles import Report
from scoreboard.session import build_session
from scoreboard.sources import files
from scoreboard.sources.csv import HEADER_MAPPINGS, Delivery
from scoreboard.sources.inputs import (
    Inputs,
    InputTables,
    late_results,
    parse_archive,
    parse_messages,
)
from scoreboard.sources.keyed_log import BUCKETS
from scoreboard.sources.table import PERIODS
from scoreboard.sources.warehouse import Warehouse
from scoreboard.streaming import arrivals, monitors
from scoreboard.streaming import layers as live
from scoreboard.streaming.runner import read_feed

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], Report]

_commands: list[tuple[Command, Sequence[Option]]] = []

_LAYER_STREAMS = {
    "bronze": live.start_bronze,
    "silver": live.start_silver,
    "gold": live.start_gold,
    "leaderboards": live.start_leaderboards,
}
_MONITORS = {
    "quality-windows": monitors.start_quality_windows,
    "race-sessions": monitors.start_race_sessions,
    "stale-messages": monitors.start_stale_alerts,
    "withdrawn-scores": monitors.start_withdrawn_scores,
}


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with its docstring as help text."""

    def register(handler: Command) -> Command:
        _commands.append((handler, options))
        return handler

    return register


def option(name: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def input_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder of Parquet inputs, each as <dataset>.parquet"
    )
    source_group.add_argument(
        "--csv", help="folder of CSV inputs, each as <dataset>/ or <dataset>.csv"
    )
    parser.add_argument(
        "--date-format", help="how non-ISO dates are written, such as DD/MM/YYYY"
    )
    ZONE_OPTION(parser)


def warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder that holds the stored tables"
    )
    parser.add_argument(
        "--split-by", choices=PERIODS, help="folders for the updatable tables"
    )
    parser.add_argument(
        "--log-buckets", type=int, default=BUCKETS, help="folders for a new log"
    )


def stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="take a backlog in batches this large"
    )


STRICT_OPTION = option(
    "--strict", action="store_true", help="fail on bad rows instead of quarantining"
)
STRICT_FILES_OPTION = option(
    "--strict-files", action="store_true", help="fail if a file lacks columns"
)
ZONE_OPTION = option(
    "--zone", type=require_zone, help="whose clocks zoned timestamps are read on"
)
TOP_OPTION = option(
    "--top", type=int, default=DEFAULT_TOP_K, help="places on a leaderboard"
)
CSV_OPTION = option(
    "--csv", required=True, help="folder with a sub-folder of CSV files per dataset"
)
ARCHIVE_OPTION = option(
    "--archive", required=True, help="Parquet file or folder of joined results"
)
FEED_OPTION = option(
    "--feed", required=True, help="Parquet file or folder of result messages"
)
LOG_OPTION = option("--log", required=True, help="folder of the feed's log")
DELIVERY_OPTION = option(
    "--delivery", required=True, help="a name for this set of messages"
)


@command(CSV_OPTION, warehouse_options)
def intake(spark: SparkSession, args: Namespace) -> Report:
    """Validate the headers of input CSV files and record the files that would be rejected."""
    delivery = Delivery.from_paths(spark, _resolve_csv_paths(spark, args))
    return ingest.run_ingest_checks(delivery, _open_warehouse(spark, args))


@command(CSV_OPTION, warehouse_options)
def audit_records(spark: SparkSession, args: Namespace) -> Report:
    """Quarantine every invalid line of the input CSV files, with its position and reason."""
    lines = records.read_numbered_lines(spark, _resolve_csv_paths(spark, args))
    return records.run_record_audit(lines, _open_warehouse(spark, args))


@command(input_options, warehouse_options, STRICT_OPTION)
def bronze(spark: SparkSession, args: Namespace) -> Report:
    """Join results, calendar and constructors into bronze."""
    inputs = _load_inputs(spark, args)
    warehouse = _open_warehouse(spark, args)
    ingest_metrics = refresh.validate_input_files(inputs, warehouse, args.strict)
    return ingest_metrics | layers.run_bronze(inputs, warehouse, strict=args.strict)


@command(warehouse_options, STRICT_OPTION, ZONE_OPTION)
def month_layer(spark: SparkSession, args: Namespace) -> Report:
    """Build the month layer by adding the race month to each bronze row."""
    return layers.run_month_layer(
        _open_warehouse(spark, args), strict=args.strict, zone=args.zone
    )


@command(warehouse_options, STRICT_OPTION, ZONE_OPTION)
def silver(spark: SparkSession, args: Namespace) -> Report:
    """Clean the month layer, or bronze, and deduplicate by race and constructor."""
    return layers.run_silver(
        _open_warehouse(spark, args), strict=args.strict, zone=args.zone
    )


@command(warehouse_options)
def gold(spark: SparkSession, args: Namespace) -> Report:
    """Aggregate the silver table into monthly totals with growth."""
    return layers.run_gold(_open_warehouse(spark, args))


@command(
    warehouse_options, option("--month", required=True, help="YYYY-MM"), TOP_OPTION
)
def month_report(spark: SparkSession, args: Namespace) -> Report:
    """Publish one month's leaderboard from the gold table."""
    return reports.run_month_report(_open_warehouse(spark, args), args.month, args.top)


@command(warehouse_options, TOP_OPTION)
def all_reports(spark: SparkSession, args: Namespace) -> Report:
    """Publish every month's leaderboard and the month index from the gold table."""
    return reports.run_all_reports(_open_warehouse(spark, args), args.top)


@command(input_options, warehouse_options, STRICT_OPTION, STRICT_FILES_OPTION)
def full_refresh(spark: SparkSession, args: Namespace) -> Report:
    """Rebuild every layer and report from the inputs, and publish all of them or none."""
    inputs = _load_inputs(spark, args)
    warehouse = _open_warehouse(spark, args)
    return refresh.run_refresh(
        inputs, warehouse, strict=args.strict, strict_files=args.strict_files
    )


@command(input_options, warehouse_options, STRICT_OPTION)
def resume_refresh(spark: SparkSession, args: Namespace) -> Report:
    """Build only the layers that are incomplete or whose input has changed."""
    inputs = _load_inputs(spark, args)
    paths = list(_resolve_csv_paths(spark, args).values()) if args.csv else inputs.paths
    return refresh.run_resumable_refresh(
        inputs, paths, _open_warehouse(spark, args), strict=args.strict
    )


@command(ARCHIVE_OPTION, warehouse_options, STRICT_OPTION)
def archive_silver(spark: SparkSession, args: Namespace) -> Report:
    """Clean pre-joined results from an external archive."""
    archive = parse_archive(files.read_parquet(spark, args.archive))
    return layers.run_archive_silver(
        archive, _open_warehouse(spark, args), strict=args.strict
    )


@command(warehouse_options)
def archive_gold(spark: SparkSession, args: Namespace) -> Report:
    """Aggregate the archive silver table into monthly totals with growth."""
    return layers.run_archive_gold(_open_warehouse(spark, args))


@command(
    option("--bronze", required=True, help="Parquet file or folder of joined results"),
    option("--zone", required=True, help="whose clocks its timestamps are read on"),
    warehouse_options,
)
def import_bronze(spark: SparkSession, args: Namespace) -> Report:
    """Process an external bronze table through to gold, preserving string IDs."""
    return imports.run_import(args.bronze, args.zone, _open_warehouse(spark, args))


@command(ARCHIVE_OPTION, input_options, warehouse_options)
def consolidate(spark: SparkSession, args: Namespace) -> Report:
    """Merge the silver table with an external archive into one monthly history."""
    archive = files.read_parquet(spark, args.archive)
    warehouse = _open_warehouse(spark, args)
    silver_df = warehouse.silver.read()
    constructors = _load_inputs(spark, args).constructors
    return imports.run_consolidation(
        silver_df, parse_archive(archive), constructors, warehouse
    )


@command(input_options, warehouse_options)
def replay_quarantine(spark: SparkSession, args: Namespace) -> Report:
    """Release the quarantined results of races whose date is written in --date-format."""
    if not args.date_format:
        raise InvalidArgument("say with --date-format how the unread dates are written")
    inputs = _load_inputs(spark, args)
    races = (
        inputs.fields("races")
        if args.csv
        else inputs.raw("races", "race_id", "race_date")
    )
    races = races.withColumn("race_id", as_id(races, "race_id"))
    return replay.run_replay(races, _open_warehouse(spark, args), args.date_format)


@command(warehouse_options)
def month_store(spark: SparkSession, args: Namespace) -> Report:
    """Export the month layer partitioned by month, with a manifest."""
    warehouse = _open_warehouse(spark, args)
    return {
        "n_months": exports.write_month_store(
            warehouse.month_layer.read(), warehouse
        ).count()
    }


@command(warehouse_options)
def export_history(spark: SparkSession, args: Namespace) -> Report:
    """Export the full gold table, sorted by constructor and month."""
    warehouse = _open_warehouse(spark, args)
    return {
        "n_rows": exports.export_history(
            reports.read_gold(warehouse), warehouse
        ).count()
    }


@command(FEED_OPTION, DELIVERY_OPTION, input_options, warehouse_options)
def merge_late(spark: SparkSession, args: Namespace) -> Report:
    """Upsert late-arriving results into the silver table, keeping the highest score."""
    late_df = late_results(_read_messages(spark, args))
    warehouse = _open_warehouse(spark, args)
    return updates.run_merge(
        late_df, _load_dimensions(spark, args), warehouse, args.delivery
    )


@command(FEED_OPTION, DELIVERY_OPTION, input_options, warehouse_options)
def apply_delivery(spark: SparkSession, args: Namespace) -> Report:
    """Upsert late-arriving results into the silver table and recompute affected gold rows."""
    late_df = late_results(_read_messages(spark, args))
    warehouse = _open_warehouse(spark, args)
    return updates.run_delivery(
        late_df, _load_dimensions(spark, args), warehouse, args.delivery
    )


@command(FEED_OPTION, input_options, warehouse_options)
def apply_corrections(spark: SparkSession, args: Namespace) -> Report:
    """Apply official corrections and withdrawals to silver, using the latest message per key."""
    messages = _read_messages(spark, args)
    warehouse = _open_warehouse(spark, args)
    return updates.run_corrections(messages, _load_dimensions(spark, args), warehouse)


@command(
    option("--first", required=True, help="first month to rebuild, YYYY-MM"),
    option("--last", required=True, help="last month to rebuild, YYYY-MM"),
    option("--feed", help="result messages whose late results count as well"),
    input_options,
    warehouse_options,
)
def backfill(spark: SparkSession, args: Namespace) -> Report:
    """Rebuild a range of months in the gold table."""
    inputs = _load_inputs(spark, args)
    warehouse = _open_warehouse(spark, args)
    results = inputs.results
    if args.feed:
        results = results.unionByName(late_results(_read_messages(spark, args)))
    dimensions = History(inputs).dimensions
    return updates.run_backfill(results, dimensions, warehouse, args.first, args.last)


@command(FEED_OPTION, warehouse_options)
def score_history(spark: SparkSession, args: Namespace) -> Report:
    """Write the version history of each reported result."""
    history = updates.write_score_history(
        _read_messages(spark, args), _open_warehouse(spark, args)
    )
    return {"n_versions": history.count()}


@command(FEED_OPTION, input_options, warehouse_options)
def gold_changes(spark: SparkSession, args: Namespace) -> Report:
    """Write a daily change feed of the totals and growth values changed by corrections."""
    history = History(_load_inputs(spark, args))
    changes = change_feed.gold_changes(
        history.scores, _read_messages(spark, args), history.dates
    )
    return {
        "n_rows": change_feed.get_change_table(_open_warehouse(spark, args))
        .replace(changes)
        .count()
    }


@command(FEED_OPTION, LOG_OPTION)
def log_feed(spark: SparkSession, args: Namespace) -> Report:
    """Append result messages to a log partitioned by month, with one file per day."""
    compaction.append_daily_files(files.read_parquet(spark, args.feed), args.log)
    return {"path": args.log}


@command(
    LOG_OPTION,
    option(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="per file",
    ),
)
def compact_log(spark: SparkSession, args: Namespace) -> Report:
    """Compact the small files of a feed log and deduplicate redelivered messages."""
    return compaction.run_compaction(spark, args.log, args.target_bytes)


@command(
    option("layer", choices=_LAYER_STREAMS),
    FEED_OPTION,
    input_options,
    warehouse_options,
    stream_options,
)
def stream(spark: SparkSession, args: Namespace) -> Report:
    """Run a streaming query that updates a layer from the result feed."""
    start_query = _LAYER_STREAMS[args.layer]
    feed = read_feed(spark, args.feed, args.files_per_batch)
    dimensions = _load_dimensions(spark, args).materialized()
    start_query(
        feed, dimensions, _open_warehouse(spark, args), args.every
    ).awaitTermination()
    return {"caught_up": args.layer}


@command(
    option("monitor", choices=_MONITORS), FEED_OPTION, warehouse_options, stream_options
)
def monitor(spark: SparkSession, args: Namespace) -> Report:
    """Run a streaming monitor on the result feed."""
    start_query = _MONITORS[args.monitor]
    feed = read_feed(spark, args.feed, args.files_per_batch)
    start_query(feed, _open_warehouse(spark, args), args.every).awaitTermination()
    return {"caught_up": args.monitor}


@command(CSV_OPTION, warehouse_options, stream_options)
def watch_csv(spark: SparkSession, args: Namespace) -> Report:
    """Update the gold table as CSV files arrive, in any order."""
    dataset_dirs = {dataset: f"{args.csv}/{dataset}" for dataset in HEADER_MAPPINGS}
    lines = arrivals.watch_folders(spark, dataset_dirs, args.files_per_batch)
    arrivals.start_arrivals(
        lines, _open_warehouse(spark, args), args.every
    ).awaitTermination()
    return {"caught_up": "arrivals"}


@command(
    option("name", help="one of the names that the command 'queries' prints"),
    option(
        "--tables",
        required=True,
        help="folder of Parquet inputs, each as <table>.parquet",
    ),
    option("--out", required=True, help="a new folder for the result"),
)
def query(spark: SparkSession, args: Namespace) -> Report:
    """Run a named query and write its result as Parquet."""
    query_fn = get_all_queries().get(args.name)
    if query_fn is None:
        raise InvalidArgument(f"there is no query named {args.name}")
    query_fn(spark, args.tables).write.parquet(args.out)
    return {"n_rows": files.read_parquet(spark, args.out).count(), "path": args.out}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scoreboard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, options in _commands:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 for invalid data or requests."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in get_all_queries().items():
            print(f"{name:26}{query_fn.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        metrics = args.run(
            spark or SparkSession.getActiveSession() or build_session(), args
        )
    except ScoreboardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(json.dumps(metrics, indent=2, default=str))
    return 0


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.split_by, log_buckets=args.log_buckets)


def _resolve_csv_paths(spark: SparkSession, args: Namespace) -> dict[str, str]:
    dataset_dirs = {dataset: f"{args.csv}/{dataset}" for dataset in HEADER_MAPPINGS}
    return {
        dataset: path if files.exists(spark, path) else f"{path}.csv"
        for dataset, path in dataset_dirs.items()
    }


def _load_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    if args.csv:
        delivery = Delivery.from_paths(spark, _resolve_csv_paths(spark, args))
        return replace(delivery, date_format=args.date_format)
    return InputTables(spark, args.tables, args.zone, args.date_format)


def _load_dimensions(spark: SparkSession, args: Namespace) -> Dimensions:
    return History(_load_inputs(spark, args)).dimensions


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_messages(files.read_parquet(spark, args.feed))
