"""Read access to report rows for analytics and control totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthbook.concurrency import run_concurrently
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.history import union_all
from monthbook.periods import PERIOD
from monthbook.plans.model import Report
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


class ReportRows:
    """Report rows for all months, computed from the inputs using the current lookup tables.

    If ``published_dir`` (the output directory of earlier runs) is set, the published rows are read from it instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, published_dir: str | None = None
    ):
        self._inputs = Inputs(spark, data_dir)
        self._published = Outputs(spark, published_dir) if published_dir else None

    def __getitem__(self, report: Report) -> DataFrame:
        if self._published is None:
            return report.rows(self._inputs)
        store = StoredHistory(report.history, self._inputs, self._published)
        if not store.table.exists():
            raise LookupError(
                f"{report.name} has not been published in {self._published.folder}"
            )
        return store.stages()

    def stacked(self, exprs_by_report: Mapping[Report, Sequence[str]]) -> DataFrame:
        """Union several reports, selecting ``report``, the period, and the SQL expressions given for each."""

        def select_rows(report: Report) -> DataFrame:
            return self[report].selectExpr(
                f"'{report.name}' AS report", PERIOD, *exprs_by_report[report]
            )

        return union_all(
            run_concurrently(
                self._inputs.spark,
                [partial(select_rows, report) for report in exprs_by_report],
            )
        )
