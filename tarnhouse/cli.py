"""Command-line interface. Exits with status 1 on a failed step or check so schedulers detect it."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.temporal import utc_now
from tarnhouse.jobs import all_jobs
from tarnhouse.lakehouse import SESSION_CATALOG, TABLE_LAYERS, Lakehouse
from tarnhouse.models.selection import UnknownModelError
from tarnhouse.models.staging import VIEWS, register_staging_views
from tarnhouse.monitoring.catalog import describe_catalog, publish_history
from tarnhouse.monitoring.published import build_feed_report
from tarnhouse.monitoring.runs import read_lakehouse_attempts, runs
from tarnhouse.plans.daily_run import run_daily
from tarnhouse.plans.incremental import run_merge
from tarnhouse.plans.per_source import run_per_source
from tarnhouse.plans.rebuild import rebuild_selected
from tarnhouse.plans.reprocess import reprocess_day
from tarnhouse.plans.run_log import RunLog, RunReport
from tarnhouse.plans.run_metadata import run_metrics
from tarnhouse.quality.checks import LAYERS, check_layers
from tarnhouse.quality.diagnosis import diagnose_latest_run
from tarnhouse.quality.suites import store_results
from tarnhouse.run_lock import RunLock, RunLockedError
from tarnhouse.session import build_session
from tarnhouse.sources.compaction import TARGET_FILE_BYTES, compact_raw
from tarnhouse.sources.csv_uploads import ingest_csv, load_seed
from tarnhouse.sources.inputs import LakeInputs, MissingInputError, load
from tarnhouse.sources.json_uploads import ingest_json
from tarnhouse.sources.landing import publish_probe
from tarnhouse.sources.text_files import read_lines
from tarnhouse.storage.journal import ConcurrentWriteError
from tarnhouse.storage.raw_zone import ALL_PARTITIONS_GLOB, NoRawFilesError
from tarnhouse.storage.shared import work_scope
from tarnhouse.storage.tables import TableNotPublishedError

# A command handler. Returning False makes the process exit with status 1.
Handler = Callable[[Lakehouse, argparse.Namespace], bool | None]
Option = tuple[str, dict]

_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    MissingInputError,
    NoRawFilesError,
    RunLockedError,
    TableNotPublishedError,
    UnknownModelError,
)
_commands: list[tuple[Handler, Sequence[Option]]] = []


def command(*options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands.append((handler, options))
        return handler

    return register


def option(name: str, help: str, **kwargs) -> Option:
    return name, {"help": help, **kwargs}


BATCH = option(
    "--batch", "name under which the rows replace their earlier delivery", required=True
)
FILES = option("files", "file, folder or pattern to read")
PATTERN = option(
    "--pattern",
    "Raw folders or files to use, below the Raw root",
    default=ALL_PARTITIONS_GLOB,
)
RUN_ID = option(
    "--run-id", "name of the run and of the batch that it lands", required=True
)
INPUT = option("--input", "Parquet records to land first")
TAKE_OVER = option(
    "--take-over", "take the lock of a run that was killed", action="store_true"
)
QUARANTINE = option(
    "--quarantine", "set aside what would fail the gate", action="store_true"
)
CHECKED_AT = option(
    "--checked-at", "UTC time of the feeds' ages", type=datetime.fromisoformat
)
JOB_NAME = option(
    "name", "job to run; `jobs` lists them", choices=all_jobs(), metavar="name"
)
OUTPUT = option("--output", "new folder for the whole result, as Parquet")


@command(
    RUN_ID,
    INPUT,
    PATTERN,
    QUARANTINE,
    CHECKED_AT,
    option(
        "--resume", "skip the steps that this run has finished", action="store_true"
    ),
    TAKE_OVER,
)
def daily(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Ingest into Raw, then rebuild and validate Silver and Gold; stop at the first failure."""
    run_report = run_daily(
        lake,
        args.run_id,
        lake.spark.read.parquet(args.input) if args.input else None,
        raw_pattern=args.pattern,
        quarantine=args.quarantine,
        resume=args.resume,
        take_over=args.take_over,
        checked_at=args.checked_at,
    )
    return _report_run(lake, run_report, args)


@command(RUN_ID, INPUT, TAKE_OVER)
def daily_per_source(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Run the daily pipeline with a separate quality gate for each source."""
    input_df = lake.spark.read.parquet(args.input) if args.input else None
    outcomes_df = run_per_source(lake, args.run_id, input_df, take_over=args.take_over)
    _show(outcomes_df, args)
    return outcomes_df.filter(F.col("outcome") != "success").isEmpty()


@command(
    option(
        "selectors",
        "model or layer; +name adds its upstream, name+ its downstream",
        nargs="+",
    ),
    PATTERN,
    TAKE_OVER,
)
def rebuild(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Rebuild each selected table from its published upstream table."""
    with RunLock(lake, f"rebuild {' '.join(args.selectors)}", args.take_over):
        row_counts = rebuild_selected(lake, *args.selectors, raw_pattern=args.pattern)
    for table, row_count in row_counts.items():
        print(f"{table}: {row_count} rows")


@command()
def diagnose(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Report why the latest run failed and store the rows that failed its checks."""
    for problem in RunLog.latest_report(lake).problems:
        print(problem)
    _show(diagnose_latest_run(lake), args)


@command()
def metrics(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Show the check failures, table sizes and feed freshness recorded by the daily runs."""
    _show(
        run_metrics(lake).orderBy(F.desc("run_id"), "metric_name", "subject", "detail"),
        args,
    )


@command(
    option("--data-dir", "folder of feed_registry and metric_rules", required=True),
    CHECKED_AT,
)
def feed_report(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Audit every feed in the published tables: quarantine, validity and freshness."""
    registry_df, rules_df = (
        load(lake.spark, args.data_dir, n) for n in ("feed_registry", "metric_rules")
    )
    _show(
        build_feed_report(lake, registry_df, rules_df, args.checked_at or utc_now()),
        args,
    )


@command(
    option(
        "--layer", "layer to test; may be repeated", choices=LAYERS, action="append"
    ),
    option("--store-as", "run id under which to keep the results"),
    PATTERN,
)
def check(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Run the data quality checks for the selected layers (all layers by default)."""
    layers = args.layer or LAYERS
    if any(view.layer in layers for view in VIEWS):
        register_staging_views(lake.raw.read(args.pattern))
    checks = check_layers(lake, *layers)
    if args.store_as is not None:
        store_results(lake, args.store_as, checks)
    print(
        f"{len(checks.failed)} of {len(checks.results)} checks failed",
        *checks.failed,
        sep="\n",
    )
    return checks.passed


@command(FILES, BATCH, TAKE_OVER)
def land(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Ingest Parquet records into the Raw zone."""
    with RunLock(lake, args.batch, args.take_over):
        print(
            f"{lake.raw.publish(lake.spark.read.parquet(args.files), args.batch)} rows landed"
        )


@command(FILES, BATCH, TAKE_OVER)
def land_csv(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Ingest valid records from CSV files with headers and quarantine invalid ones."""
    with RunLock(lake, args.batch, args.take_over):
        _show(ingest_csv(lake, read_lines(lake.spark, args.files), args.batch), args)


@command(
    FILES,
    BATCH,
    option("--source", "source that sent the files", required=True),
    option("--dataset", "dataset that they belong to", required=True),
    TAKE_OVER,
)
def land_json(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Ingest valid records from JSON Lines files and quarantine invalid ones."""
    feed_columns = {"source": F.lit(args.source), "dataset": F.lit(args.dataset)}
    with RunLock(lake, args.batch, args.take_over):
        lines_df = read_lines(lake.spark, args.files).withColumns(feed_columns)
        _show(ingest_json(lake, lines_df, args.batch), args)


@command(TAKE_OVER)
def probe(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Ingest three probe records, one for each mart."""
    with RunLock(lake, "probe", args.take_over):
        publish_probe(lake.raw, utc_now())


@command(FILES)
def seed(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Overwrite the seed table from CSV files with headers; reject files with malformed records."""
    _show(load_seed(lake, read_lines(lake.spark, args.files)), args)


@command(
    FILES,
    option(
        "--batch",
        "new name for these rows; repeat it to finish a stopped merge",
        required=True,
    ),
    QUARANTINE,
    TAKE_OVER,
)
def merge(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Ingest Parquet records, incrementally update and validate Silver, then update Gold."""
    input_df = lake.spark.read.parquet(args.files)
    options = {"quarantine": args.quarantine, "take_over": args.take_over}
    return _report_run(lake, run_merge(lake, input_df, args.batch, **options), args)


@command(
    option("day", "landing day, as YYYY-MM-DD", type=date.fromisoformat), TAKE_OVER
)
def reprocess(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Reprocess one ingestion date from its raw payloads and rebuild Silver."""
    _show(reprocess_day(lake, args.day, take_over=args.take_over), args)


@command(
    option(
        "--target-bytes", "file size to aim for", type=int, default=TARGET_FILE_BYTES
    ),
    PATTERN,
    TAKE_OVER,
)
def compact(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Compact small files in Raw partitions."""
    _show(
        compact_raw(lake, args.target_bytes, args.pattern, take_over=args.take_over),
        args,
    )


@command(
    option(
        "--keep-versions",
        "publishes of each table to keep readable",
        type=int,
        default=3,
    )
)
def expirable(lake: Lakehouse, args: argparse.Namespace) -> None:
    """List the obsolete Raw files and table directories that can be deleted. Deletes nothing."""
    with RunLock(lake, "expirable"):
        tables = (table for layer in TABLE_LAYERS for table in lake.tables(layer))
        folders = (table.expirable_folders(args.keep_versions) for table in tables)
        for path in chain(lake.raw.retired_files(), *folders):
            print(path)


@command()
def catalog(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Store and show the schemas and sizes of the Silver and Gold tables."""
    _show(describe_catalog(lake), args)


@command()
def history(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Show the publish history of every table."""
    tables = [table for layer in TABLE_LAYERS for table in lake.tables(layer)]
    _show(publish_history(lake.spark, tables), args)


@command()
def past_runs(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Show the daily runs with their outcome, retries and duration, newest first."""
    _show(
        runs(read_lakehouse_attempts(lake))
        .drop("source")
        .orderBy(F.desc("started_at")),
        args,
    )


@command(option("statement", "a Spark SQL query"), PATTERN)
def sql(lake: Lakehouse, args: argparse.Namespace) -> None:
    """Query the published tables and the staging views."""
    lake.attach()
    if any(view.name in args.statement.lower() for view in VIEWS):
        register_staging_views(lake.raw.read(args.pattern))
    _show(lake.spark.sql(args.statement), args)


@command(
    JOB_NAME, option("--data-dir", "folder of the input tables", required=True), OUTPUT
)
def job(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Run a built-in job on a directory of input tables."""
    job_func = all_jobs()[args.name]
    job_kwargs = (
        {"lake": lake} if "lake" in inspect.signature(job_func).parameters else {}
    )
    previous_run = RunLog.latest_report(lake)
    passed = _output_result(job_func(lake.spark, args.data_dir, **job_kwargs), args)
    latest_run = RunLog.latest_report(lake)
    return passed and (latest_run == previous_run or latest_run.succeeded)


@command(JOB_NAME, option("--data-dir", "folder of any further input tables"), OUTPUT)
def report(lake: Lakehouse, args: argparse.Namespace) -> bool:
    """Run a built-in job on the Raw zone without modifying the lakehouse."""
    return _output_result(
        all_jobs()[args.name](lake.spark, LakeInputs(lake.raw, args.data_dir)), args
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job_func in all_jobs().items():
            print(f"{name}: {job_func.__doc__.splitlines()[0]}")
        return 0
    lake = Lakehouse(
        build_session(args.master),
        args.root,
        raw_root=args.raw_root,
        catalog=args.catalog,
        table_format=args.table_format,
        prefix=args.prefix,
    )
    try:
        with work_scope(lake.spark):
            return 1 if args.handler(lake, args) is False else 0
    except _EXPECTED_ERRORS as error:
        print(f"tarnhouse {args.command}: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--root", required=True, help="folder or URI of the lakehouse")
    common.add_argument(
        "--raw-root", help="the Raw zone, if it isn't raw/ below the root"
    )
    common.add_argument(
        "--catalog", default=SESSION_CATALOG, help="catalog of the tables"
    )
    common.add_argument(
        "--table-format", default="parquet", help="format of the tables"
    )
    common.add_argument("--prefix", default="", help="start of every namespace's name")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--show", type=int, default=100, help="rows of a result to print"
    )

    parser = argparse.ArgumentParser(prog="tarnhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    for handler, options in _commands:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, parents=[common], help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> bool:
    """Write or show a job's result. Return True if no row matches its failure condition."""
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args)
    return result_df.filter(
        getattr(all_jobs()[args.name], "failure", "false")
    ).isEmpty()


def _report_run(
    lake: Lakehouse, run_report: RunReport, args: argparse.Namespace
) -> bool:
    _show(run_report.to_frame(lake.spark), args)
    for problem in run_report.problems:
        print(problem)
    return run_report.succeeded


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)
