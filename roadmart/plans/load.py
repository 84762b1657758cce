"""Audited load of a feed into the raw table: incremental, backfill or full refresh."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.models.control import DEFAULT_LOOKBACK_HOURS, NETWORK_FEED
from roadmart.models.feed import (
    FeedDialect,
    accepted_rows,
    rejected_rows,
    require_feed_columns,
    validate_window,
    with_observation_ids,
    drop_superseded_rows,
)
from roadmart.operators.gate import (
    EMPTY,
    SUCCESS,
    explode_batch_checks,
    summarize_batch,
    apply_quality_gate,
    with_distinct_id_count,
)
from roadmart.operators.joins import estimate_fits_broadcast
from roadmart.operators.table_merge import find_matching_files, replace_where
from roadmart.operators.validation import REASON_COLUMN, with_batch_metadata
from roadmart.plans import store
from roadmart.plans.load_report import LoadRejectedError, LoadReport
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import (
    HIGH_COMPRESSION_CODEC,
    run_concurrently,
    create_small_dataframe,
    unsorted_writes,
    written_for_now,
)
from roadmart.sources.table import Table

log = logging.getLogger(__name__)

# The write steps of a load, in execution order.
STEPS = ("quarantine", "rows", "records", "mark")

REJECTED_COLUMN = "_rejected"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a single load.

    By default the window starts `lookback_hours` before the feed's watermark. An explicit `start_at`
    makes the load a backfill, which ignores the watermark. A full refresh also ignores the watermark and
    overwrites the entire raw table, even if a window is given. Both bounds are inclusive.
    """

    start_at: datetime | None = None
    end_at: datetime | None = None
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS
    batch_id: str | None = None
    full_refresh: bool = False
    feed_name: str = NETWORK_FEED
    dialect: FeedDialect = FeedDialect()


def _log_step(step: str) -> None:
    log.info("Load has written its %s", step)


def load(
    warehouse: Warehouse,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
    on_step: Callable[[str], None] = _log_step,
) -> LoadReport:
    """Validate the rows in the load window, quarantine invalid ones, and store the rest if the quality gate passes.

    Raises `ValueError` if the feed is missing a column. Raises `LoadRejectedError` if there are no valid rows
    (nothing is persisted) or if the quality gate fails (only the quarantine is persisted). `on_step` is called
    after each of `STEPS`. Every write is atomic and the watermark advances last, so an interrupted load can be
    completed by rerunning it with the same batch id. With a business key, a row superseded by a later one in
    the same batch is included only in the source row count.
    """
    require_feed_columns(feed)
    report, load_timestamp = run_concurrently(
        warehouse.spark,
        lambda: _init_load_report(warehouse, options),
        lambda: store.next_load_timestamp(warehouse),
    )
    tagged = validate_window(feed, report.start_at, report.end_at, options.dialect)
    if options.dialect.is_business_key:
        tagged = drop_superseded_rows(tagged)

    def prepare_accepted(df: DataFrame) -> DataFrame:
        return with_batch_metadata(accepted_rows(df), report.batch_id, load_timestamp)

    # Parse the feed once and stage it in the shared folder. No table is modified until the quality gate passes.
    if estimate_fits_broadcast(feed):
        staging = _stage_batch(tagged, prepare_accepted)
    else:
        staging = _stage_in_draft(
            warehouse.raw,
            tagged,
            lambda df: prepare_accepted(with_observation_ids(df, options.dialect)),
        )
    with staging as (summary, accepted, rejected):
        report = _apply_gate_to_report(report, feed, summary, options.dialect)
        if report.status != EMPTY:
            warehouse.quarantine.write(rejected, report.batch_id)
            report = replace(
                report, quarantine_folder=warehouse.quarantine.folder(report.batch_id)
            )
            on_step("quarantine")
        if report.status != SUCCESS:
            raise LoadRejectedError(report)
        gather = warehouse.raw.needs_gathering(
            report.max_observed_at - report.min_observed_at
        )
        updated_count = store.upsert_accepted_rows(
            warehouse,
            accepted,
            load_timestamp,
            options.full_refresh,
            gather,
            report.accepted_rows,
        )
    on_step("rows")
    inserted_count = report.accepted_rows - updated_count
    report = replace(
        report,
        inserted_rows=inserted_count,
        updated_rows=updated_count,
        finished_at=datetime.now(UTC),
    )
    return _record_load(warehouse, report, on_step)


def _read_watermark_state(
    warehouse: Warehouse, feed_name: str
) -> tuple[datetime | None, str | None]:
    feed_watermark = warehouse.marks.read().filter(F.col("feed_name") == feed_name)
    return next(
        iter(feed_watermark.select("last_event_at", "last_batch_id").collect()),
        (None, None),
    )


def read_watermark(
    warehouse: Warehouse, feed_name: str = NETWORK_FEED
) -> datetime | None:
    """Return the latest event time loaded for a feed, or None before its first load."""
    return _read_watermark_state(warehouse, feed_name)[0]


def _resolve_watermark_and_start(
    warehouse: Warehouse, options: LoadOptions
) -> tuple[datetime | None, datetime | None]:
    """Return the feed's watermark and the window start. A retry of the batch that set the watermark reuses its window."""
    watermark, last_batch_id = _read_watermark_state(warehouse, options.feed_name)
    if options.start_at is not None or options.full_refresh or watermark is None:
        return watermark, options.start_at
    if options.batch_id is not None and options.batch_id == last_batch_id:
        if (
            previous_run := warehouse.runs.read()
            .filter(F.col("batch_id") == last_batch_id)
            .first()
        ):
            return watermark, previous_run["start_at"]
    return watermark, watermark - timedelta(hours=options.lookback_hours)


def _init_load_report(warehouse: Warehouse, options: LoadOptions) -> LoadReport:
    watermark, start_at = _resolve_watermark_and_start(warehouse, options)
    return LoadReport(
        batch_id=options.batch_id or uuid.uuid4().hex,
        feed_name=options.feed_name,
        run_mode="full_refresh" if options.full_refresh else "incremental",
        requested_start_at=options.start_at,
        start_at=start_at,
        end_at=options.end_at,
        mark_before=watermark,
        started_at=datetime.now(UTC),
    )


@contextmanager
def _stage_batch(
    tagged: DataFrame, to_store: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Stage a validated batch in temporary files and yield its summary, accepted rows and rejected rows."""
    with written_for_now(tagged, compression=HIGH_COMPRESSION_CODEC) as batch:
        yield summarize_batch(batch, stored=True), to_store(batch), rejected_rows(batch)


@contextmanager
def _stage_by_validity(tagged: DataFrame) -> Iterator[DataFrame]:
    """Stage a validated batch, partitioned by `REJECTED_COLUMN` so that reading rejected rows prunes the rest."""
    flagged = tagged.withColumn(REJECTED_COLUMN, F.col(REASON_COLUMN).isNotNull())
    with ExitStack() as stack:
        with unsorted_writes(tagged.sparkSession):
            batch = stack.enter_context(
                written_for_now(
                    flagged,
                    partitionBy=REJECTED_COLUMN,
                    compression=HIGH_COMPRESSION_CODEC,
                )
            )
        yield batch


@contextmanager
def _stage_in_draft(
    raw: Table, tagged: DataFrame, to_store: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, Table, DataFrame]]:
    """Like `_stage_batch`, for a large batch. Ids dominate its size, so they are written only once, to a draft table.

    The batch statistics are computed once, before that write. They are reused to choose the draft's layout,
    size the duplicate id check and evaluate the quality gate.
    """
    with _stage_by_validity(
        tagged.drop("observation_id")
    ) as parsed, raw.draft() as draft:
        stats_df = summarize_batch(parsed)
        stats = stats_df.first().asDict()
        if stats["accepted_rows"]:
            time_span = stats["max_observed_at"] - stats["min_observed_at"]
            draft.overwrite(to_store(parsed), raw.needs_gathering(time_span))
        summary = create_small_dataframe(raw.spark, stats_df.schema, [stats])
        summary = with_distinct_id_count(summary, draft.read(), stats["accepted_rows"])
        yield summary, draft, rejected_rows(parsed.filter(REJECTED_COLUMN))


def _apply_gate_to_report(
    report: LoadReport, feed: DataFrame, summary: DataFrame, dialect: FeedDialect
) -> LoadReport:
    """Add the batch counts and quality gate result. The source is counted only if rows may have been filtered out."""
    evaluate_gate = apply_quality_gate(summary).first
    if (
        report.start_at is None
        and report.end_at is None
        and not dialect.is_business_key
    ):
        gate_result = evaluate_gate()
        source_rows = gate_result["window_rows"]
    else:
        gate_result, source_rows = run_concurrently(
            feed.sparkSession, evaluate_gate, feed.count
        )
    return replace(
        report, source_rows=source_rows, **gate_result.asDict(recursive=True)
    )


def _record_load(
    warehouse: Warehouse, report: LoadReport, on_step: Callable[[str], None]
) -> LoadReport:
    """Write the load summary, run record and check results, then advance the watermark."""
    run_df = report.to_frame(warehouse.spark)
    batch_filter = F.col("batch_id") == report.batch_id
    summary_files, run_files, check_files = find_matching_files(
        [warehouse.load_summaries, warehouse.runs, warehouse.checks], batch_filter
    )

    def record_summary() -> LoadReport:
        summary = replace(report, **store.get_raw_coverage(warehouse))
        replace_where(
            warehouse.load_summaries,
            batch_filter,
            summary.to_frame(warehouse.spark),
            summary_files,
        )
        return summary

    def record_run_if_missing() -> None:
        if not run_files:
            warehouse.runs.append(run_df)

    def record_checks() -> None:
        replace_where(
            warehouse.checks,
            batch_filter,
            explode_batch_checks(run_df, "batch_id"),
            check_files,
        )

    summary, *_ = run_concurrently(
        warehouse.spark, record_summary, record_run_if_missing, record_checks
    )
    on_step("records")
    store.store_watermark(warehouse, report.feed_name, run_df)
    on_step("mark")
    return summary
