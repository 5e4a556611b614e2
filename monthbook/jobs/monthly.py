"""Monthly job that publishes every routed report for the month before the run date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from monthbook.concurrency import run_concurrently
from monthbook.jobs.publication import Publication
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.history import union_all
from monthbook.periods import (
    ALL_MONTHS,
    NEW_MONTHS,
    LEGACY_PERIOD,
    PERIOD,
    period_of_run,
    previous_period,
)
from monthbook.plans.catalog import REPORTS_BY_ROUTE, ROUTED_REPORTS
from monthbook.plans.model import Report
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


def run_month(
    inputs: Inputs,
    outputs: Outputs,
    run_date: date,
    reports: Mapping[str, Sequence[Report]] = REPORTS_BY_ROUTE,
    export: bool = False,
    reload: Sequence[int] = (),
) -> DataFrame:
    """Publish the reports for one month and return the resulting row counts of their history tables.

    Each history also loads any earlier month that is missing or whose source has changed due to a redelivery,
    late-arriving rows or a late-arriving legacy file. Later months are ignored, and rerunning the same date is
    idempotent. A failed report does not prevent the others from finishing. ``export`` also publishes each full history
    as CSV, and ``reload`` lists earlier periods to reprocess after corrections to their lookups or rules.
    """
    period = period_of_run(run_date)
    if not all(LEGACY_PERIOD <= reload_period <= period for reload_period in reload):
        raise ValueError(f"a run for {period} can reload only months up to that one")

    def publish_report(name: str, report: Report) -> DataFrame:
        history = Publication(report, inputs, outputs, period, reload).run(export)
        counted_months = ALL_MONTHS if report.counts_old_rows else NEW_MONTHS
        return (
            history.table.as_of(period)
            .filter(counted_months.holds_period())
            .select(lit(name).alias("report"), PERIOD)
        )

    tasks = [
        partial(publish_report, name, report)
        for name, group in reports.items()
        for report in group
    ]
    # Placeholder rows keep empty reports in the result. Their period is null, so they do not affect the counts.
    placeholder_df = inputs.spark.range(1, numPartitions=1).select(
        explode(lit(list(reports))).alias("report")
    )
    return (
        union_all([placeholder_df, *run_concurrently(inputs.spark, tasks)])
        .groupBy("report")
        .agg(
            count_if(col(PERIOD) == period).alias("month_rows"),
            count(PERIOD).alias("history_rows"),
        )
        .select("report", lit(period).alias(PERIOD), "month_rows", "history_rows")
    )


def store_histories(
    inputs: Inputs,
    outputs: Outputs,
    period: int,
    reports: Iterable[Report] = ROUTED_REPORTS,
) -> None:
    """Load the legacy files and all months through ``period`` into the history tables, without publishing."""
    run_concurrently(
        inputs.spark,
        [Publication(report, inputs, outputs, period).store for report in reports],
    )


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2024, 8, 5),
) -> DataFrame:
    """Publish the stage files, histories, audits, archives and dashboards of all routed reports for one month.

    History tables that do not exist yet are first backfilled with the earlier months.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    new_reports = [
        report
        for report in ROUTED_REPORTS
        if not StoredHistory(report.history, inputs, outputs).table.exists()
    ]
    store_histories(
        inputs, outputs, previous_period(period_of_run(run_date)), new_reports
    )
    return run_month(inputs, outputs, run_date)
