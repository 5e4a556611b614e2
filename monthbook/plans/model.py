"""Dataclasses for declaring reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from monthbook.concurrency import run_concurrently
from monthbook.periods import ALL_MONTHS, Months
from monthbook.sources.batch import Batch
from monthbook.sources.feeds import FileFeed, TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout

# A step transforms rows using the run's lookups and rules. It may return extra columns; layouts drop them.
Step = Callable[[DataFrame, Inputs], DataFrame]


def unchanged(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return rows


@dataclass(frozen=True)
class History:
    """A cumulative table, partitioned by month.

    ``old_file`` is the legacy history file; its rows are cleaned by ``clean_old`` and loaded into the legacy period.
    ``reshape`` converts a report's staged rows to this table's rows. ``restate`` is applied on read to both legacy and
    new rows, so changing it requires no rewrite. If ``unique_key`` is set, only the first row per key is kept.
    """

    name: str
    layout: Layout
    old_file: str | None = None
    clean_old: Step = unchanged
    reshape: Step = unchanged
    restate: Step = unchanged
    unique_key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dashboard:
    """A dashboard's source table: a ``view`` of a history. ``layout`` defaults to the history's layout."""

    history: History
    layout: Layout | None = None
    view: Step = unchanged
    file_format: str = "csv"


@dataclass(frozen=True)
class Audit:
    """A data quality check that flags feed or staged rows for manual review. Findings never fail a run."""

    name: str
    find: Step
    in_stage: bool = False


@dataclass(frozen=True, eq=False)
class Report:
    """A report definition: its feed, staging step, required ``lookups``, and stored and published outputs.

    ``history`` stores the staged rows. If ``counts_old_rows`` is false, rows from its legacy file are exported and
    shown in the dashboard, but do not count as report rows.
    """

    feed: TableFeed | FileFeed
    stage: Step
    history: History
    lookups: Sequence[str] = ()
    dashboard: Dashboard | None = None
    audits: Sequence[Audit] = ()
    counts_old_rows: bool = True

    @property
    def name(self) -> str:
        return self.history.name

    @property
    def derived_histories(self) -> list[History]:
        """The report's additional histories: the dashboard's history, if it differs from the report's."""
        return (
            [self.dashboard.history]
            if self.dashboard and self.dashboard.history != self.history
            else []
        )

    def read_feed(self, inputs: Inputs, months: Months = ALL_MONTHS) -> Batch:
        """Read the feed for the given months, opening the lookups concurrently."""
        tasks = [
            partial(self.feed.read, inputs, months),
            partial(inputs.open, *self.lookups),
        ]
        return run_concurrently(inputs.spark, tasks)[0]

    def staged(self, batch: Batch, inputs: Inputs) -> Batch:
        return batch.with_rows(self.stage(batch.rows, inputs))

    def read(self, inputs: Inputs, months: Months = ALL_MONTHS) -> Batch:
        """Read and stage the given months, returning a batch ready to load into a history."""
        return self.staged(self.read_feed(inputs, months), inputs)

    def rows(self, inputs: Inputs) -> DataFrame:
        """Compute the staged rows for all months without writing any output."""
        return self.read(inputs).rows
