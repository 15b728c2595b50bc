"""Command-line interface: ``python -m martforge <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martforge.analytics import queries as analytics_queries
from martforge.models import queries as model_queries
from martforge.operators.dates import distinct_dates
from martforge.operators.mart import HEAVY_THRESHOLD, TOP_RANKS
from martforge.plans import experiments, incremental, ingest, mart
from martforge.plans import queries as mart_queries
from martforge.session import build_session
from martforge.sources import history
from martforge.sources.csv_exports import archive_exports, read_csv
from martforge.sources.findings import findings_beside
from martforge.sources.monitor import read_dumps
from martforge.sources.scratch import scratch_scope
from martforge.sources.tables import table_path
from martforge.streaming import carts, distinct, totals, visits, windows
from martforge.streaming import queries as streaming_queries
from martforge.streaming.jobs import read_inbox
from martforge.telemetry import log_records
from martforge.telemetry import queries as telemetry_queries
from martforge.telemetry.applications import summarize_dumps
from martforge.telemetry.recorder import RunSetting
from martforge.telemetry.timings import build_heatmap_cells, build_timing_matrix

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

PREVIEW_ROWS = 40

EVENT_READERS = {
    "exports": mart.load_exports,
    "by-header": ingest.read_by_header,
    "csv": read_csv,
    "landed": ingest.read_landed,
    "parquet": lambda spark, path: spark.read.parquet(path),
}
INCREMENTAL_TABLES = {
    "mart": incremental.merge_into_mart,
    "daily-categories": incremental.merge_into_daily_categories,
    "catalog": incremental.merge_into_catalog,
}
STREAMING_JOBS = {
    "mart": totals.live_mart,
    "user-profiles": totals.live_user_profiles,
    "heavy-user-alerts": totals.heavy_user_alerts,
    "hourly-categories": windows.hourly_category_stats,
    "trending-products": windows.trending_products,
    "distinct-events": distinct.distinct_events,
    "visits": visits.visits,
    "cart-conversions": carts.cart_conversions,
    "app-totals": totals.live_app_totals,
}


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    modules = (
        mart_queries,
        telemetry_queries,
        analytics_queries,
        streaming_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "mart"
        and not args.history
        and (args.nodes is not None or args.telemetry)
    ):
        parser.error("--nodes and --telemetry describe a timed run, and need --history")
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("martforge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"martforge-{args.command}"
    )
    with scratch_scope(spark), findings_beside(getattr(args, "output", None)):
        args.run(spark, args)


def _mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish the mart, and print its first rows. A timed run also logs its stages and jobs."""
    limits = {"threshold": args.threshold, "top": args.top}
    load_events = partial(EVENT_READERS[args.format], spark, args.input)
    if args.history:
        run_config = RunSetting(args.nodes or 1, args.optimized, args.multiply)
        run = experiments.run_measured(
            spark,
            load_events,
            run_config,
            args.output,
            args.history,
            telemetry=args.telemetry,
            **limits,
        )
        for record in run.recorder.overview().toLocalIterator():
            log.info(
                ", ".join(
                    f"{name}={value}"
                    for name, value in record.asDict().items()
                    if value is not None
                )
            )
        mart_df = run.mart
    else:
        mart_df = mart.publish_mart(
            load_events(),
            args.output,
            optimized=args.optimized,
            multiply=args.multiply,
            **limits,
        )
    mart.print_preview(mart_df)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new CSV exports as typed Parquet files."""
    ingest.land_exports(spark, args.input, args.output, args.file_bytes)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the export lines that the mart would drop, and count them by file and reason."""
    ingest.quarantine(archive_exports(spark, args.input), args.output)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every line of the CSV exports to the event_csv_lines table."""
    archive_exports(spark, args.input).write.parquet(
        table_path(args.output, "event_csv_lines")
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge unprocessed deliveries into a stored table."""
    events = spark.read.parquet(args.input)
    load_dates = args.load_dates or distinct_dates(events, "load_date")
    applied_dates = incremental.apply_deliveries(
        events, load_dates, args.output, INCREMENTAL_TABLES[args.table]
    )
    print(f"applied {len(applied_dates)} of {len(load_dates)} deliveries")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the deliveries in an inbox directory."""
    if args.job == "app-totals":
        streams = [
            read_inbox(spark, f"{args.input}/{table}", table)
            for table in ("stage_records", "job_records")
        ]
    else:
        streams = [read_inbox(spark, args.input)]
    job = STREAMING_JOBS[args.job](*streams, args.output)
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain()


def _timings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print step durations from a shared run history, one row per run."""
    _write_or_show(
        build_timing_matrix(history.read_history(spark, args.input)).orderBy(
            "experiment", "run_id"
        )
    )


def _heatmap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build heatmap cells from a shared run history or standalone history files, flagging slow steps."""
    if history.is_shared_history(spark, args.input):
        cells = build_heatmap_cells(history.read_history(spark, args.input))
    else:
        cells = build_heatmap_cells(
            history.read_reports(spark, args.input), history.FILE_RUN_KEY
        )
    _write_or_show(cells, args.output)


def _app_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate stage and job metrics per application from a directory of monitoring API dumps."""
    _write_or_show(summarize_dumps(read_dumps(spark, args.input)), args.output)


def _import_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append reports from standalone JSON history files to a shared run history."""
    history.append_reports(
        history.read_reports(spark, args.input, args.strict), args.output
    )


def _import_event_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append stage and job records from Spark event logs to the telemetry tables."""
    events = log_records.read_events(spark, args.input)
    for name, extract_records in (
        ("stage_records", log_records.stage_records),
        ("job_records", log_records.job_records),
    ):
        extract_records(events).write.mode("append").parquet(
            table_path(args.output, name)
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(get_named_queries()[args.name](spark, args.input), args.output)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martforge", description="Marketing marts and run telemetry on Spark."
    )
    parser.add_argument("--log-file", help="also append the log to this local file")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("mart", _mart)
    add_argument("input", help="the events")
    add_argument("output", help="the folder of the mart")
    add_argument(
        "--format",
        choices=EVENT_READERS,
        default="exports",
        help="the shop's CSV exports (default), exports with their columns in any order, any headered CSV with"
        " inferred types, the output of land, or Parquet",
    )
    add_argument(
        "--multiply", type=int, default=1, help="copies of the clean events to work on"
    )
    add_argument(
        "--optimized",
        action="store_true",
        help="read the events once into a cache arranged by user",
    )
    add_argument(
        "--threshold",
        type=int,
        default=HEAVY_THRESHOLD,
        help="a heavy user has more events than this",
    )
    add_argument(
        "--top",
        type=int,
        default=TOP_RANKS,
        help="the last rank to keep in each category",
    )
    add_argument(
        "--history",
        help="time every step and append the run's report to this shared history",
    )
    add_argument(
        "--nodes",
        type=int,
        help="with --history: the cluster size to label the run with; default: 1",
    )
    add_argument(
        "--telemetry",
        help="with --history: also add the run to this folder of telemetry tables",
    )

    add_argument = add_command("land", _land)
    add_argument("input", help="the CSV exports")
    add_argument("output", help="the folder of the landed events")
    add_argument(
        "--file-bytes",
        type=int,
        default=ingest.LANDED_FILE_BYTES,
        help="the bound on a file's size",
    )

    add_argument = add_command("check", _check)
    add_argument("input", help="the CSV exports")
    add_argument("output", help="the quarantine folder")

    add_argument = add_command("archive", _archive)
    add_argument("input", help="the CSV exports")
    add_argument("output", help="a folder of input tables that has no such table yet")

    add_argument = add_command("refresh", _refresh)
    add_argument("table", choices=INCREMENTAL_TABLES)
    add_argument("input", help="the events, as Parquet")
    add_argument("output", help="the folder of the table")
    add_argument(
        "--load-dates",
        type=date.fromisoformat,
        nargs="+",
        help="the deliveries to offer; default: all",
    )

    add_argument = add_command("stream", _stream)
    add_argument("job", choices=STREAMING_JOBS)
    add_argument(
        "input",
        help="the inbox; that of app-totals holds the folders stage_records and job_records",
    )
    add_argument("output", help="the folder of the job's tables and checkpoints")
    add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: drain and stop',
    )

    add_argument = add_command("timings", _timings)
    add_argument("input", help="the shared history")

    add_argument = add_command("heatmap", _heatmap)
    add_argument("input", help="the shared history, or the history files")
    _add_output_option(add_argument)

    add_argument = add_command("app-stats", _app_stats)
    add_argument("input", help="a folder with app_id=<id>/stages.json and jobs.json")
    _add_output_option(add_argument)

    add_argument = add_command("import-reports", _import_reports)
    add_argument("input", help="the history files")
    add_argument("output", help="the shared history")
    add_argument(
        "--strict",
        action="store_true",
        help="fail on a corrupt file instead of reporting it",
    )

    add_argument = add_command("import-event-logs", _import_event_logs)
    add_argument("input", help="the event logs")
    add_argument("output", help="the folder of telemetry tables")

    add_argument = add_command("query", _query)
    add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the command list"
    )
    add_argument("input", help="the folder of input tables")
    _add_output_option(add_argument)
    return parser


def _add_output_option(add_argument: Callable) -> None:
    add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing its first rows",
    )
