"""Resumable backfill of all delivered months for reports with file-based feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from monthbook.concurrency import run_concurrently
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.history import union_all
from monthbook.periods import LEGACY_PERIOD, PERIOD, Months
from monthbook.plans.catalog import REPORTS_BY_ROUTE
from monthbook.plans.model import Report
from monthbook.sources.batch import Batch
from monthbook.sources.filesystem import Folder
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs

_BACKFILL_REPORT_NAMES = (
    "ar_urls",
    "publisher",
    "store_reviews",
    "shop_in_shop",
    "banner_injections",
    "feature_icons",
)
BACKFILL_REPORTS = {name: REPORTS_BY_ROUTE[name] for name in _BACKFILL_REPORT_NAMES}

# Called with the report and period after the month's rows are committed, but before its rejected records are.
MidStepCallback = Callable[[Report, int], None]


class BackfillStopped(Exception):
    """Raised to interrupt a backfill. Rerun the backfill to resume."""


class ReportBackfill:
    """Backfill for a single report. A month is checkpointed only after all of its output is committed."""

    def __init__(
        self,
        report: Report,
        inputs: Inputs,
        outputs: Outputs,
        midway: MidStepCallback | None = None,
    ):
        self.report = report
        self.inputs = inputs
        self.history = StoredHistory(report.history, inputs, outputs)
        self._marks = Folder(
            inputs.spark, outputs.path("notes", report.name, "backfilled")
        )
        self._midway = midway

    def complete_periods(self) -> list[int]:
        return sorted(map(int, self._marks.names()))

    def complete_rows(self) -> DataFrame:
        """Read the history, excluding in-progress and partially written months."""
        return self.history.read(Months.only(*self.complete_periods()))

    def run(self, months_per_step: int) -> None:
        landing = self.inputs.landing
        extract = self.report.feed.extract
        latest = landing.latest_deliveries(extract.name)
        for periods in batched(
            sorted({LEGACY_PERIOD, *latest}.difference(self.complete_periods())),
            months_per_step,
        ):
            feed = landing.read_deliveries(
                extract,
                {period: latest[period] for period in periods if period in latest},
            )
            self._load(self.report.staged(feed, self.inputs), periods)

    def _load(self, batch: Batch, periods: Sequence[int]) -> None:
        history = self.history
        if LEGACY_PERIOD in periods:
            batch = batch.after(history.read_old_file())
        tasks = [
            partial(history.table.draft, history.conform(batch.rows)),
            partial(history.rejects.draft, batch.rejects),
            partial(history.note_columns, batch),
        ]
        with batch.parsed_once():
            rows_draft, rejects_draft, _ = run_concurrently(self.inputs.spark, tasks)
        for period in periods:
            history.table.take_month(rows_draft, period)
            if self._midway:
                self._midway(self.report, period)
            history.rejects.take_month(rejects_draft, period)
            (self._marks / str(period)).create()


def backfill(
    inputs: Inputs,
    outputs: Outputs,
    reports: Mapping[str, Sequence[Report]] = BACKFILL_REPORTS,
    months_per_step: int = 12,
    midway: MidStepCallback | None = None,
) -> DataFrame:
    """Load all pending months, including the legacy history, and return row and partner counts for completed months.

    Each step reads up to ``months_per_step`` months in one Spark job and commits them individually, so an interruption
    loses at most one step of work.
    """

    def backfill_report(name: str, report: Report) -> DataFrame:
        job = ReportBackfill(report, inputs, outputs, midway)
        job.run(months_per_step)
        return job.complete_rows().select(lit(name).alias("report"), PERIOD, "partner")

    tasks = [
        partial(backfill_report, name, report)
        for name, group in reports.items()
        for report in group
    ]
    return (
        union_all(run_concurrently(inputs.spark, tasks))
        .groupBy("report", PERIOD)
        .agg(count("*").alias("row_count"), count_distinct("partner").alias("partners"))
    )


def backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_period: int = 202410,
    stop_report: str = "publisher",
) -> DataFrame:
    """Simulate a restart: interrupt a backfill mid-period, then resume using only the state in the output directory."""
    output_dir = Outputs(spark, output_dir).folder

    def interrupt(report: Report, period: int) -> None:
        if (report.name, period) == (stop_report, stop_period):
            raise BackfillStopped(f"stopped in period {period} of {report.name}")

    with suppress(BackfillStopped):
        backfill(Inputs(spark, data_dir), Outputs(spark, output_dir), midway=interrupt)
    return backfill(Inputs(spark, data_dir), Outputs(spark, output_dir))
