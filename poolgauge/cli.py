"""The command line: one command per job, for a scheduler or a person to call.

Settings such as the master and `spark.checkpoint.dir` come from `spark-submit` or the cluster.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, expr

from poolgauge import schemas
from poolgauge.jobs import collect, exports, loads, merges, upkeep
from poolgauge.jobs.nightly import run_nightly
from poolgauge.operators.forecast import HORIZON_MONTHS, fit_usage_trends
from poolgauge.operators.readings import pool_history
from poolgauge.plans import get_named_queries
from poolgauge.plans.inputs import read_pools_and_snapshots
from poolgauge.session import start_session
from poolgauge.sources.history import History
from poolgauge.sources.outputs import Table
from poolgauge.sources.publishing import publish_files, superseded_outputs
from poolgauge.sources.report_files import read_report_files
from poolgauge.sources.scratch import release_scratch
from poolgauge.sources.tables import Tables
from poolgauge.streaming import alerts, ingest, reports

Arguments = argparse.Namespace

_FOLDER_OPTIONS = {
    "--sources": "folder with src_pool.parquet, src_file.parquet and src_alias.parquet",
    "--history": "folder of the collected history",
    "--data": "a collected history, or a folder of tables named <table>.parquet",
    "--output": "folder to publish to",
    "--reports": "folder of daily pool report files",
    "--feed": "Parquet file or folder of pool readings",
    "--inbox": "folder in which new files appear",
    "--job": "the --output folder of a silent-pools stream",
}

_CSV_EXPORTS = ("daily-pools", "daily-files", "history", "series")

# The streams that need nothing but the feed, and those that also use the history.
_FEED_STREAMS = {
    "daily-snapshots": reports.DailySnapshots,
    "daily-report": reports.DailyPoolReport,
    "trends": reports.PoolTrends,
    "latest-state": reports.LatestPoolState,
    "low-space": alerts.LowSpaceAlerts,
    "silent-pools": alerts.SilentPools,
}
_HISTORY_STREAMS = ("ingest", "deviations", "file-growth", "report-files")


def init(spark: SparkSession, args: Arguments) -> None:
    """Create the history tables that are missing."""
    history = History(spark, args.history).create(reset=args.reset)
    if args.archive:
        history.continue_from(args.archive)


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Record the live sources as a new run, and print its id."""
    live = Tables(spark, args.sources).live
    print(collect.take_snapshot(History(spark, args.history), live, args.at))


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Take a snapshot, then publish the reports and print their folders. Safe to run again."""
    live = Tables(spark, args.sources).live
    digest = run_nightly(
        live, args.history, args.output, args.at, compressed=not args.plain
    )
    digest_path = publish_files(digest, f"{args.output}/digest", "parquet")
    print(*exports.report_paths(args.output).values(), digest_path, sep="\n")


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Publish the capacity forecast, and print its folder."""
    if args.flat:
        pools = History(spark, args.data).pool_history.read()
        headers = None
    else:
        pools, headers = read_pools_and_snapshots(spark, args.data)
    print(exports.export_forecast(pools, headers, args.output, args.months, args.zone))


def export(spark: SparkSession, args: Arguments) -> None:
    """Publish one of the CSV exports, and print its folder."""
    tables = Tables(spark, args.data)
    headers = tables.snapshots
    match args.layout:
        case "daily-pools":
            print(
                exports.export_daily_pool_csv(
                    tables.pool_snapshots, headers, args.output
                )
            )
        case "daily-files":
            print(
                exports.export_daily_file_csv(
                    tables.file_snapshots, headers, args.output
                )
            )
        case "history":
            print(
                exports.export_history_csv(tables.pool_snapshots, headers, args.output)
            )
        case "series":
            print(
                exports.export_series_csv(
                    tables.pool_snapshots, headers, args.output, args.pool
                )
            )


def report(spark: SparkSession, args: Arguments) -> None:
    """Publish your own daily report as CSV with your own header, and print its folder."""
    tables = Tables(spark, args.data)
    titled = (column.partition("=") for column in args.columns)
    columns = {title: expr(value or title) for title, _, value in titled}
    facts = getattr(tables, args.facts)
    print(exports.export_daily_report(facts, tables.snapshots, columns, args.output))


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace the flat pool history by the valid lines of report files, or append them to it."""
    table = History(spark, args.history).pool_history
    lines = read_report_files(spark, args.reports)
    if args.append:
        quarantine = Table(
            spark, f"{args.history}/rejected_appends", loads.REJECTED_LINES
        )
        loads.append_reports(lines, table, quarantine, args.start)
    else:
        loads.load_reports(lines, table, f"{args.history}/rejected_lines", args.start)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Add the collected readings, then those from report files, that the flat history lacks."""
    history = History(spark, args.history)
    collected = pool_history(history.pool_snapshots.read(), history.snapshots.read())
    loads.backfill(
        read_report_files(spark, args.reports), history.pool_history, collected
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert pool readings into the history, so that corrections replace earlier values."""
    feed = spark.read.schema(schemas.POOL_FEED).parquet(args.feed)
    merges.merge_pool_feed(
        History(spark, args.history), feed, f"{args.history}/rejected_feed"
    )


def thin(spark: SparkSession, args: Arguments) -> None:
    """Write a new history with only each day's last run, and count the runs by outcome."""
    old = Tables(spark, args.data)
    target = History(spark, args.output)
    runs = upkeep.thin_history(
        old.snapshots, old.pool_snapshots, old.file_snapshots, target
    )
    runs.groupBy("outcome").count().orderBy("outcome").show()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Fold the history's small writes together, and print the folders that are no longer read."""
    print(*upkeep.compact_history(History(spark, args.history)), sep="\n")


def superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the hidden earlier editions of the outputs in a folder. Nothing is deleted."""
    print(*superseded_outputs(spark, args.output), sep="\n")


def silences(spark: SparkSession, args: Arguments) -> None:
    """Show the latest silences seen by a silent-pools stream, even if its feed has stopped."""
    raised = alerts.SilentPools(spark, args.job).result(args.at)
    raised.orderBy(desc("last_heard_at"), "name").show(truncate=False)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the files that arrive in an inbox, resuming where it stopped."""
    history = History(spark, args.history) if args.history else None
    match args.job:
        case "ingest":
            job = ingest.FeedIngest(spark, args.output, history)
        case "deviations":
            lines = fit_usage_trends(
                history.pool_snapshots.read(), history.snapshots.read()
            )
            job = alerts.ForecastDeviations(spark, args.output, lines)
        case "file-growth":
            job = reports.FileGrowth(spark, args.output, history.snapshots.read())
        case "report-files":
            job = ingest.ReportFileLoader(spark, args.output, history)
        case name:
            job = _FEED_STREAMS[name](spark, args.output)
    job.start(
        job.watch(args.inbox, args.files_per_batch), args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and publish its rows or show the first of them."""
    named = get_named_queries()[args.name]
    needs_time = "at" in inspect.signature(named).parameters
    rows = (
        named(spark, args.data, at=args.at) if needs_time else named(spark, args.data)
    )
    if args.output:
        options = {"header": "true", "escape": '"'} if args.format == "csv" else {}
        print(publish_files(rows, args.output, args.format, **options))
    else:
        rows.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `run` to its function."""
    parser = argparse.ArgumentParser(prog="poolgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    time = datetime.fromisoformat

    def command(run: Callable[[SparkSession, Arguments], None], *folders: str):
        options = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, required=True, help=_FOLDER_OPTIONS[folder])
        return options

    options = command(init, "--history")
    options.add_argument(
        "--archive", help="Parquet tables of earlier runs, to be read in place"
    )
    options.add_argument(
        "--reset", action="store_true", help="empty the tables that exist"
    )

    options = command(snapshot, "--sources", "--history")
    options.add_argument("--at", type=time, help="the run's time (default: now)")

    options = command(nightly, "--sources", "--history", "--output")
    options.add_argument(
        "--at", type=time, required=True, help="the run's time, also on a retry"
    )
    options.add_argument(
        "--plain", action="store_true", help="write .csv files, not .csv.gz"
    )

    options = command(forecast, "--data", "--output")
    options.add_argument(
        "--months", type=int, nargs="+", default=HORIZON_MONTHS, help="horizons"
    )
    options.add_argument(
        "--zone", default="UTC", help="time zone of the history's clock"
    )
    options.add_argument(
        "--flat", action="store_true", help="use the flat history that was loaded"
    )

    options = command(export, "--data", "--output")
    options.add_argument("layout", choices=_CSV_EXPORTS)
    options.add_argument(
        "--pool", default="DATA", help="the pool whose series is exported"
    )

    options = command(report, "--data", "--output")
    options.add_argument("facts", choices=["pool_snapshots", "file_snapshots"])
    options.add_argument(
        "columns", nargs="+", metavar="TITLE=SQL", help="such as Pool=name"
    )

    options = command(load, "--reports", "--history")
    options.add_argument(
        "--start", help="skip each file's lines before the first matching this"
    )
    options.add_argument(
        "--append", action="store_true", help="keep the rows loaded before"
    )

    command(backfill, "--reports", "--history")
    command(merge, "--feed", "--history")
    command(thin, "--data", "--output")
    command(compact, "--history")
    command(superseded, "--output")

    options = command(silences, "--job")
    options.add_argument(
        "--at", type=time, help="the time at which to judge (default: now)"
    )

    options = command(stream, "--inbox", "--output")
    options.add_argument("job", choices=[*_FEED_STREAMS, *_HISTORY_STREAMS])
    options.add_argument("--history", help=f"needed by {', '.join(_HISTORY_STREAMS)}")
    options.add_argument(
        "--every", help="keep running, such as '5 minutes' (default: catch up)"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    queries = get_named_queries()
    options = command(query, "--data")
    options.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    options.add_argument(
        "--at", type=time, default=datetime.now(), help="the time of the sources"
    )
    options.add_argument("--output", help=_FOLDER_OPTIONS["--output"])
    options.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    options.epilog = "\n".join(
        f"{name:29}{queries[name].__doc__}" for name in sorted(queries)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and free the scratch space that it used."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is stream and args.job in _HISTORY_STREAMS and not args.history:
        parser.error(f"the stream {args.job} needs --history")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("poolgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        f"poolgauge {args.run.__name__}"
    )
    try:
        args.run(spark, args)
    finally:
        release_scratch(spark)
