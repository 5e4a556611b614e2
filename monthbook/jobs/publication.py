"""Publish a report's stage files, history tables, audits, archives, export and dashboard table from its feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from monthbook.concurrency import run_concurrently, once
from monthbook.jobs.stored_history import StoredHistory
from monthbook.periods import ALL_MONTHS, NEW_MONTHS, LEGACY_PERIOD, PERIOD, Months
from monthbook.plans.model import Audit, Dashboard, History, Report
from monthbook.sources import delimited
from monthbook.sources.batch import Batch
from monthbook.sources.filesystem import Folder
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.sources.parts import publish_in_parts
from monthbook.sources.period_table import PeriodTable
from monthbook.sources.versions import Version


class Publication:
    """A single report run: incremental through ``period``, or a full load of all input months if it is omitted.

    An incremental run loads ``period``, the periods in ``reload``, and any earlier month whose feed or legacy file is
    new or has changed. The feed is cleaned and enriched once and written to the report's primary history table. All
    other outputs are derived from that table.
    """

    def __init__(
        self,
        report: Report,
        inputs: Inputs,
        outputs: Outputs,
        period: int | None = None,
        reload: Sequence[int] = (),
    ):
        self.report = report
        self.inputs = inputs
        self.outputs = outputs
        self.period = period
        self.history = StoredHistory(report.history, inputs, outputs)
        self._derived = [
            StoredHistory(history, inputs, outputs)
            for history in report.derived_histories
        ]
        self._asked_for = {period, *reload}
        self._reported = NEW_MONTHS if period is None else Months.only(*self._asked_for)
        self._visible = Months.between(None, period)

    def run(self, export: bool = True) -> StoredHistory:
        """Write all outputs and return the primary history. A missing input column fails the run before any write."""
        report = self.report
        months = self._months_due(self.history)
        feed = self._feed(months)
        staged_batch = self._computed_stage(months)
        input_tasks = [
            partial(self._load, self.history, self._computed_stage),
            *(
                store.read_old_file
                for store in self._derived
                if LEGACY_PERIOD in self._months_due(store)
            ),
            *(
                partial(self.write_audit, audit, feed, months)
                for audit in report.audits
                if not audit.in_stage
            ),
        ]
        downstream_tasks = [
            *(partial(self._derive_and_publish, store) for store in self._derived),
            partial(self._publish, self.history, export),
            *(
                partial(self.write_audit, audit, feed, months)
                for audit in report.audits
                if audit.in_stage
            ),
        ]
        if report.history.unique_key:
            # This history is deduplicated by key, but the stage files must retain duplicates.
            input_tasks.append(partial(self.write_stage, staged_batch.rows))
        else:
            downstream_tasks.append(
                lambda: self.write_stage(self.history.stages(self._reported))
            )
        self._at_once(*input_tasks)
        self._at_once(*downstream_tasks)
        self._note_sources()
        return self.history

    def store(self) -> None:
        """Update the report's history tables without publishing."""
        self._load(self.history, self._computed_stage)
        for store in self._derived:
            self._load(store, self._stored_stage)
        self._note_sources()

    def run_only(self, history: History) -> StoredHistory:
        """Load and publish a single history directly from the feed, leaving the other outputs unchanged."""
        store = StoredHistory(history, self.inputs, self.outputs)
        self._load(store, self._computed_stage)
        self._publish(store, export=history == self.report.history)
        return store

    def write_stage(self, staged_df: DataFrame) -> str:
        """Overwrite the report's stage files with the reported months and return the output path."""
        columns = self.history.delivered_columns(self._reported)
        output_df = self.history.layout.to_file(
            staged_df.filter(self._reported.holds_period()), columns, keep=[PERIOD]
        )
        path = self.outputs.path("stage", self.report.name)
        delimited.write_stage(output_df, path)
        return path

    def write_audit(
        self, audit: Audit, feed: Batch, months: Months = ALL_MONTHS
    ) -> PeriodTable:
        """Run the audit and overwrite its findings for the months in the feed."""
        findings_df = audit.find(
            self.history.stages(months) if audit.in_stage else feed.rows, self.inputs
        )
        return self.outputs.save_months(
            findings_df, feed.delivered, "audit", self.report.name, audit.name
        )

    @once
    def _months_due(self, store: StoredHistory) -> Months:
        if self.period is None:
            return ALL_MONTHS
        source_versions = self._sources(store)
        pending_periods = store.changed_periods(source_versions) | self._asked_for
        if store.history.unique_key:
            # Reload later months too: a key removed from a corrected month moves to the next month that contains it.
            pending_periods |= {
                period for period in source_versions if period > min(pending_periods)
            }
        return Months.only(
            *pending_periods, *([LEGACY_PERIOD] if store.old_file_is_absent() else [])
        )

    @once
    def _sources(self, store: StoredHistory) -> dict[int, Version]:
        legacy_versions, feed_versions = self._at_once(
            store.old_file_version, self._feed_versions
        )
        return legacy_versions | feed_versions

    @once
    def _feed_versions(self) -> dict[int, Version]:
        return self.report.feed.versions(
            self.inputs, self._of_feed(self._visible), self.history.loaded_versions()
        )

    def _note_sources(self) -> None:
        if self.period is not None:
            for store in (self.history, *self._derived):
                store.note_versions(self._sources(store))

    def _of_feed(self, months: Months) -> Months:
        """Restrict ``months`` to those sourced from the feed rather than the legacy files."""
        legacy_cutoff = self.inputs.rules.old_files_end
        return months if legacy_cutoff is None else months.after(legacy_cutoff)

    @once
    def _feed(self, months: Months) -> Batch:
        return self.report.read_feed(self.inputs, self._of_feed(months))

    @once
    def _computed_stage(self, months: Months) -> Batch:
        return self.report.staged(self._feed(months), self.inputs)

    def _stored_stage(self, months: Months) -> Batch:
        staged_df = self.history.table.read(months).filter(NEW_MONTHS.holds_period())
        return replace(self._feed(months), rows=staged_df, rejects=None, parsed=())

    def _load(
        self, store: StoredHistory, get_staged_batch: Callable[[Months], Batch]
    ) -> None:
        """Reshape and load the staged rows into a history, prepending its legacy file if that period is pending."""
        months = self._months_due(store)
        staged_batch = get_staged_batch(months)
        new_batch = staged_batch.with_rows(
            store.history.reshape(staged_batch.rows, self.inputs)
        )
        store.load(
            new_batch.after(store.read_old_file())
            if LEGACY_PERIOD in months
            else new_batch
        )

    def _derive_and_publish(self, store: StoredHistory) -> None:
        self._load(store, self._stored_stage)
        self._publish(store, export=False)

    def _publish(self, store: StoredHistory, export: bool) -> None:
        dashboard = self.report.dashboard
        versions = store.versions(self._visible)
        tasks = []
        if self.period is not None:
            tasks.append(partial(store.archive, self.period, versions))
        if export:
            tasks.append(
                partial(self._show, store, versions, Dashboard(store.history), "export")
            )
        if dashboard and store.history == dashboard.history:
            tasks.append(partial(self._show, store, versions, dashboard, "dashboard"))
        self._at_once(*tasks)

    def _show(
        self,
        store: StoredHistory,
        versions: Mapping[int, str],
        table: Dashboard,
        subdir: str,
    ) -> None:
        """Refresh the dashboard or export files for a full history. An export is the untransformed history as CSV."""
        layout = table.layout or store.layout
        columns = store.delivered_columns(self._visible)

        def build_output_rows(months: Months) -> DataFrame:
            return layout.to_file(
                table.view(store.read(months), self.inputs), columns, keep=[PERIOD]
            )

        # All files share a header, so adding a column rewrites every month. An empty history still writes its header.
        schema_key = f"{layout} {layout.arrange(columns)} {table.file_format}"
        part_versions = {
            period: f"{version} {schema_key}"
            for period, version in (versions or {LEGACY_PERIOD: "empty"}).items()
        }
        folder = Folder(self.inputs.spark, self.outputs.path(subdir, self.report.name))
        publish_in_parts(folder, part_versions, build_output_rows, table.file_format)

    def _at_once(self, *tasks: Callable) -> list:
        return run_concurrently(self.inputs.spark, tasks)
