"""The report of a successful or rejected load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadmart.runtime import create_small_dataframe

REPORT_SCHEMA = """
    status string, batch_id string, feed_name string, station_id bigint, run_mode string,
    requested_start_at timestamp_ntz, start_at timestamp_ntz, end_at timestamp_ntz, mark_before timestamp_ntz,
    started_at timestamp, finished_at timestamp,
    source_rows bigint, window_rows bigint, accepted_rows bigint, rejected_rows bigint, rejection_rate double,
    distinct_observations bigint, min_observed_at timestamp_ntz, max_observed_at timestamp_ntz,
    checks array<struct<check_name string, check_value double, threshold double, passed boolean>>,
    inserted_rows bigint, updated_rows bigint, quarantine_folder string,
    warehouse_raw_rows bigint, warehouse_min_at timestamp_ntz, warehouse_max_at timestamp_ntz
"""


@dataclass(frozen=True)
class LoadReport:
    """The metrics and outcome of a load. Fields are populated as the load progresses."""

    # Set when the load starts.
    batch_id: str
    feed_name: str
    run_mode: str
    requested_start_at: datetime | None
    start_at: datetime | None
    end_at: datetime | None
    mark_before: datetime | None
    started_at: datetime

    # Set by the quality gate.
    status: str | None = None
    source_rows: int = 0
    window_rows: int = 0
    accepted_rows: int = 0
    rejected_rows: int = 0
    rejection_rate: float = 0.0
    distinct_observations: int = 0
    min_observed_at: datetime | None = None
    max_observed_at: datetime | None = None
    checks: Sequence[dict] = ()
    quarantine_folder: str | None = None

    # Set once the rows are stored.
    finished_at: datetime | None = None
    inserted_rows: int = 0
    updated_rows: int = 0
    warehouse_raw_rows: int | None = None
    warehouse_min_at: datetime | None = None
    warehouse_max_at: datetime | None = None

    @property
    def failed_checks(self) -> list[str]:
        """The names of the batch checks that did not pass."""
        return [check["check_name"] for check in self.checks if not check["passed"]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame. `station_id` is null for a feed-level load."""
        return create_small_dataframe(spark, REPORT_SCHEMA, [asdict(self)])


class LoadRejectedError(ValueError):
    """Raised when a load has no valid rows or fails the quality gate. No table has been modified."""

    def __init__(self, report: LoadReport):
        failed_checks = ", ".join(report.failed_checks)
        super().__init__(
            f"Batch {report.batch_id} was refused as {report.status}; failed checks: {failed_checks}"
        )
        self.report = report
