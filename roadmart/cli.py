"""Warehouse CLI for use by a scheduler. Exits with code 1 if a load is rejected or a test fails."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadmart.jobs.catalog import discover_jobs
from roadmart.models.control import DEFAULT_LOOKBACK_HOURS, NETWORK_FEED
from roadmart.models.feed import IDENTITY_COLUMNS, FeedDialect
from roadmart.operators.gate import SUCCESS
from roadmart.plans.acquire import acquire
from roadmart.plans.group_load import load_stations
from roadmart.plans.load import LoadOptions, load
from roadmart.plans.load_report import LoadRejectedError, LoadReport
from roadmart.plans.publish import publish_warehouse
from roadmart.plans.refresh import (
    RefreshReport,
    read_archived_feed,
    refresh,
    refresh_models,
    read_usable_feed,
)
from roadmart.plans.saved_reports import SAVED_REPORTS
from roadmart.plans.warehouse import Warehouse
from roadmart.session import build_session
from roadmart.sources.database import get_session_database
from roadmart.sources.table import PARTITION_GRAINS
from roadmart.streaming.ingest import ingest_csv_files
from roadmart.streaming.landing import read_csv_landing


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(given: Namespace) -> Warehouse:
    return Warehouse(_get_session(), given.warehouse, given.grain)


def _read_feed(warehouse: Warehouse, given: Namespace) -> DataFrame:
    if given.archives:
        return read_archived_feed(
            warehouse, given.archives, force_unpack=given.force_unpack
        )
    if given.csv:
        return read_usable_feed(warehouse, given.csv)
    return warehouse.spark.read.parquet(given.feed_rows)


def _build_load_options(given: Namespace) -> LoadOptions:
    return LoadOptions(
        start_at=given.start_at,
        end_at=given.end_at,
        lookback_hours=given.lookback_hours,
        batch_id=given.batch_id,
        full_refresh=given.full_refresh,
        feed_name=given.feed_name,
        dialect=FeedDialect(tuple(given.identity), given.time_format),
    )


def _print_report(report: LoadReport | RefreshReport) -> int:
    print(json.dumps(asdict(report), default=str))
    return 0 if report.status == SUCCESS else 1


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(given.rows, truncate=False)


def _acquire(given: Namespace) -> None:
    """Extract landed archives and update the manifest."""
    acquire(_open_warehouse(given), given.archives, force=given.force_unpack).groupBy(
        "status"
    ).count().show()


def _load(given: Namespace) -> int:
    """Load a source into the raw table as one batch."""
    warehouse = _open_warehouse(given)
    try:
        return _print_report(
            load(warehouse, _read_feed(warehouse, given), _build_load_options(given))
        )
    except LoadRejectedError as exc:
        return _print_report(exc.report)


def _load_stations(given: Namespace) -> None:
    """Load a source into the raw table with a separate watermark and quality gate per station."""
    warehouse = _open_warehouse(given)
    results_df = load_stations(
        warehouse, _read_feed(warehouse, given), given.batch_id, given.lookback_hours
    )
    results_df.groupBy("status").count().show()


def _ingest(given: Namespace) -> None:
    """Ingest CSV files that have landed since the last run, applying the quality gate per file."""
    warehouse = _open_warehouse(given)
    job = ingest_csv_files(
        read_csv_landing(warehouse.spark, given.landing, given.batch_bytes), warehouse
    )
    if given.every:
        job.start(given.every).awaitTermination()
    else:
        job.catch_up()


def _build(given: Namespace) -> int:
    """Build and test the models, and publish the reports."""
    return _print_report(refresh_models(_open_warehouse(given), given.full_refresh))


def _refresh(given: Namespace) -> int:
    """Load a source, build and test the models, and publish the reports."""
    warehouse = _open_warehouse(given)
    return _print_report(
        refresh(warehouse, _read_feed(warehouse, given), _build_load_options(given))
    )


def _publish(given: Namespace) -> None:
    """Publish the raw layer, star schema and marts to the database at spark.roadmart.jdbc.url."""
    warehouse = _open_warehouse(given)
    nulled_row_counts = publish_warehouse(
        warehouse, get_session_database(warehouse.spark), given.full_refresh
    )
    print(json.dumps({"rows_with_null_for_infinity": nulled_row_counts}))


def _compact(given: Namespace) -> None:
    """Compact small files and list obsolete directories that no table references."""
    warehouse = _open_warehouse(given)
    warehouse.compact()
    for table in warehouse.tables.values():
        for obsolete_dir in table.leftovers():
            print(obsolete_dir)


def _run_sql(given: Namespace) -> None:
    """Run a SQL statement or saved report that references the warehouse tables by name."""
    statement = SAVED_REPORTS.get(given.statement, given.statement)
    _write_or_show(
        _open_warehouse(given).sql(statement, given.start_at, given.end_at), given
    )


def _run_job(given: Namespace) -> None:
    """Run a built-in job on a directory of input datasets."""
    _write_or_show(discover_jobs()[given.job](_get_session(), given.datasets), given)


def _list_jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _add_warehouse_arguments(command: ArgumentParser) -> None:
    command.add_argument("warehouse", help="the warehouse's folder")
    command.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="month",
        help="the period by which rows are filed",
    )


def _add_source_arguments(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--archives", help="a folder of landed ZIP archives")
    source_group.add_argument("--csv", help="a CSV file or a folder of them")
    source_group.add_argument("--feed-rows", help="a Parquet dataset of delivered rows")
    command.add_argument("--force-unpack", action="store_true", help="skip no archive")
    command.add_argument(
        "--lookback-hours",
        type=int,
        default=DEFAULT_LOOKBACK_HOURS,
        help="reach of late rows",
    )
    command.add_argument(
        "--batch-id", help="give the same one again to complete a load that stopped"
    )


def _add_window_arguments(command: ArgumentParser) -> None:
    for flag in ("--start-at", "--end-at"):
        command.add_argument(
            flag, type=datetime.fromisoformat, help="an inclusive bound on event time"
        )


def _add_batch_arguments(command: ArgumentParser) -> None:
    _add_window_arguments(command)
    command.add_argument("--feed-name", default=NETWORK_FEED, help="whose mark to use")
    command.add_argument(
        "--time-format",
        help="a Spark datetime pattern, if the feed's times are not ISO",
    )
    command.add_argument(
        "--identity",
        nargs="+",
        default=IDENTITY_COLUMNS,
        help="the columns that an id hashes",
    )


def _add_full_refresh_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--full-refresh", action="store_true", help="replace instead of merging"
    )


def _add_output_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new folder for all rows as Parquet; without it, the first are shown",
    )
    command.add_argument("--rows", type=int, default=200, help="how many rows to show")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for add_group in argument_groups:
            add_group(command)
        return command

    acquire_parser = add_command("acquire", _acquire, _add_warehouse_arguments)
    acquire_parser.add_argument("archives", help="a folder of landed ZIP archives")
    acquire_parser.add_argument(
        "--force-unpack", action="store_true", help="skip no archive"
    )
    add_command(
        "load",
        _load,
        _add_warehouse_arguments,
        _add_source_arguments,
        _add_batch_arguments,
        _add_full_refresh_argument,
    )
    add_command(
        "load-stations", _load_stations, _add_warehouse_arguments, _add_source_arguments
    )
    ingest_parser = add_command("ingest", _ingest, _add_warehouse_arguments)
    ingest_parser.add_argument("landing", help="the folder in which CSV files land")
    ingest_parser.add_argument(
        "--batch-bytes", type=int, help="about how much to load at a time"
    )
    ingest_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("build", _build, _add_warehouse_arguments, _add_full_refresh_argument)
    add_command(
        "refresh",
        _refresh,
        _add_warehouse_arguments,
        _add_source_arguments,
        _add_batch_arguments,
        _add_full_refresh_argument,
    )
    add_command(
        "publish", _publish, _add_warehouse_arguments, _add_full_refresh_argument
    )
    add_command("compact", _compact, _add_warehouse_arguments)
    sql_parser = add_command(
        "sql",
        _run_sql,
        _add_warehouse_arguments,
        _add_window_arguments,
        _add_output_arguments,
    )
    sql_parser.add_argument(
        "statement", help=f"SQL text, or one of {', '.join(SAVED_REPORTS)}"
    )
    run_parser = add_command("run", _run_job, _add_output_arguments)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("datasets", help="the folder of input datasets")
    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    return args.action(args) or 0
