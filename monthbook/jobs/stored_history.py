"""Load, read and archive a monthly history table in an output directory."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from monthbook import __version__
from monthbook.concurrency import run_concurrently, once
from monthbook.operators.columns import cast_to_schema, require_columns, select_layout
from monthbook.operators.history import dedup_keep_first
from monthbook.operators.joins import join_matching_nulls
from monthbook.periods import ALL_MONTHS, NEW_MONTHS, LEGACY_PERIOD, PERIOD, Months
from monthbook.plans.model import History
from monthbook.session import compilable_stages
from monthbook.sources.archive import Archive
from monthbook.sources.batch import Batch
from monthbook.sources.filesystem import Folder, Journal
from monthbook.sources.inputs import LEGACY_HISTORIES_TABLE, Inputs
from monthbook.sources.layout import FileColumn, serialize_other_columns
from monthbook.sources.lines import LINE_CONTENT, LINEAGE_COLUMNS, REJECT_COLUMNS
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import PeriodTable
from monthbook.sources.versions import Version, digest, compute_month_versions


class StoredHistory:
    """Manage the ``history/<name>`` table and ``rejects/<name>``, which holds lines to fix and their reject reasons.

    Rows loaded from text files carry their source file and line as lineage.
    """

    def __init__(self, history: History, inputs: Inputs, outputs: Outputs):
        self.history = history
        self.layout = history.layout
        self.inputs = inputs
        self.outputs = outputs
        column_types = (
            dict.fromkeys(LINEAGE_COLUMNS, "bigint") | history.layout.column_types
        )
        self.table = PeriodTable(
            inputs.spark, outputs.path("history", history.name), column_types
        )
        self.rejects = PeriodTable(
            inputs.spark,
            outputs.path("rejects", history.name),
            REJECT_COLUMNS,
            sparse=True,
        )

    @property
    def old_file(self) -> str | None:
        return self.inputs.rules.old_files.get(self.history.name, self.history.old_file)

    @once
    def old_file_is_absent(self) -> bool:
        """Return whether a legacy file is configured for this history but missing from the inputs."""
        return self.old_file is not None and (
            self._old_lines() is None or self._old_lines().isEmpty()
        )

    @once
    def read_old_file(self) -> Batch | None:
        """Read and clean this history's legacy file, or return None if it is not configured or is missing.

        A missing file is reported in ``audit/<name>/absent_old_file`` as long as its rows have not been stored.
        """
        audit_dir = Folder(
            self.inputs.spark,
            self.outputs.path("audit", self.history.name, "absent_old_file"),
        )
        is_missing = (
            self.old_file_is_absent() and LEGACY_PERIOD not in self.table.periods()
        )
        if is_missing and not audit_dir.exists():
            audit_dir.create_text(
                "finding.json",
                json.dumps({"history": self.history.name, "file_name": self.old_file}),
            )
        elif audit_dir.exists() and not is_missing:
            audit_dir.set_aside()
        if self.old_file is None or self.old_file_is_absent():
            return None
        legacy_batch = self.inputs.old_histories.read(self.old_file, self.layout)
        return legacy_batch.with_rows(
            self.history.clean_old(legacy_batch.rows, self.inputs)
        )

    def old_file_version(self) -> dict[int, Version]:
        """Return the source version of the legacy period, or an empty dict if there is no legacy file."""
        if self.old_file is None or self.old_file_is_absent():
            return {}
        return compute_month_versions(
            lambda _: self._old_lines(),
            LINE_CONTENT,
            ALL_MONTHS,
            self.loaded_versions(),
        )

    @once
    def loaded_versions(self) -> dict[int, Version]:
        """Return the source version of each month as recorded by previous runs."""
        entries = self._notes("sources").entries()
        return {
            int(period): Version(*version)
            for entry in entries
            for period, version in entry.items()
        }

    def changed_periods(self, source_versions: Mapping[int, Version]) -> set[int]:
        """Return the periods whose source content is new or has changed since the last load."""
        loaded_content = {
            period: version.content
            for period, version in self.loaded_versions().items()
        }
        return {
            period
            for period, version in source_versions.items()
            if version.content != loaded_content.get(period)
        }

    def note_versions(self, source_versions: Mapping[int, Version]) -> None:
        """Record the loaded source versions. If a run stops before this step, the next run reloads those months."""
        if new_versions := dict(
            source_versions.items() - self.loaded_versions().items()
        ):
            self._notes("sources").append(new_versions)

    def load(self, batch: Batch) -> None:
        """Overwrite the batch's month partitions, quarantine its malformed lines and record its columns.

        Loading is idempotent, and months can be loaded in any order.
        """
        self._store(
            batch,
            (
                self._replace_first_rows
                if self.history.unique_key
                else self._replace_months
            ),
        )

    def merge(self, batch: Batch) -> None:
        """Like :meth:`load`, but insert only keys not already stored in any month. Requires a unique key."""
        self._store(batch, self._insert_unseen)

    def note_columns(self, batch: Batch) -> None:
        """For an open layout, record the source columns of each month in the batch."""
        if batch.columns is not None:
            self._notes("columns").append(batch.columns_by_period())

    def read(self, months: Months = ALL_MONTHS) -> DataFrame:
        """Read the stored rows for the given months and apply restatements."""
        return self.history.restate(self.table.read(months), self.inputs)

    def delivered_columns(self, months: Months = ALL_MONTHS) -> list[FileColumn]:
        """For an open layout, return the distinct source columns of the given months in order of first appearance."""
        entries = self._notes("columns").entries() if self.layout.is_open else []
        latest_columns = {
            int(period): columns
            for entry in entries
            for period, columns in entry.items()
        }
        columns = (
            FileColumn(*column)
            for period in sorted(latest_columns)
            if period in months
            for column in latest_columns[period]
        )
        return list(dict.fromkeys(columns))

    def versions(self, months: Months) -> dict[int, str]:
        """Return a fingerprint for each stored month in ``months`` that changes whenever a read could differ."""
        logic_version = f"{__version__} {self.inputs.rules.fingerprint()}"
        return {
            period: f"{self.table.version(period)} {logic_version}"
            for period in self.table.periods()
            if period in months
        }

    def archive(
        self, period: int, versions: Mapping[int, str] | None = None
    ) -> Archive:
        """Snapshot the history as of a period, restated under the current rules. Accepts precomputed ``versions``."""
        months = Months.between(None, period)
        archive = Archive(self.outputs, self.history.name)
        archive.freeze(
            period, self.read, self.versions(months) if versions is None else versions
        )
        return archive

    def listing(self, with_origin: bool = False) -> DataFrame:
        """Return the full history. Undeclared columns of an open layout are serialized into the ``extra`` column."""
        df = select_layout(
            self.read(),
            [
                PERIOD,
                *(LINEAGE_COLUMNS if with_origin else ()),
                *self.layout.column_types,
            ],
        )
        return serialize_other_columns(df) if self.layout.is_open else df

    def stages(self, months: Months = NEW_MONTHS) -> DataFrame:
        """Return the given months as loaded, without legacy rows or restatements."""
        return select_layout(
            self.table.read(months.after(LEGACY_PERIOD)),
            [PERIOD, *self.layout.column_types],
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Check for required columns, then project and cast to the table schema."""
        require_columns(
            df, self.layout.column_types, f"the stage of {self.history.name}"
        )
        return cast_to_schema(df, self.table.column_types)

    def _store(self, batch: Batch, write_rows: Callable[[Batch], None]) -> None:
        steps = write_rows, self._set_aside, self.note_columns
        # Extracting rejects only splits the lines again, which is far cheaper than caching every typed row.
        with compilable_stages(self.inputs.spark):
            run_concurrently(
                self.inputs.spark, [partial(step, batch) for step in steps]
            )

    def _set_aside(self, batch: Batch) -> None:
        if batch.rejects is not None:
            self.rejects.replace_months(batch.rejects, batch.delivered)

    def _replace_months(self, batch: Batch) -> None:
        self.table.replace_months(self.conform(batch.rows), batch.delivered)

    def _replace_first_rows(self, batch: Batch) -> None:
        """Keep the first row per key across the batch and other stored months, and overwrite changed partitions."""
        key = self.history.unique_key
        order_by = [PERIOD, *LINEAGE_COLUMNS]
        batch_df = self.conform(batch.rows)
        if not self.table.periods():
            self.table.replace_months(dedup_keep_first(batch_df, key, order_by))
            return
        other_months_df = self.table.read(
            Months.only(*set(self.table.periods()).difference(batch.delivered()))
        )
        staging_table = self.table.draft(
            dedup_keep_first(other_months_df.unionByName(batch_df), key, order_by)
        )
        checksum = digest(*batch_df.columns)
        new_checksums, old_checksums = (
            set(table.read().groupBy(PERIOD).agg(checksum).collect())
            for table in (staging_table, self.table)
        )
        self.table.take_months(
            staging_table, {period for period, _ in new_checksums ^ old_checksums}
        )

    def _insert_unseen(self, batch: Batch) -> None:
        key = self.history.unique_key
        deduped_df = dedup_keep_first(
            self.conform(batch.rows), key, order=[PERIOD, *LINEAGE_COLUMNS]
        )
        if self.table.periods():
            # Preserve a month's existing rows when it is merged again.
            new_rows_df = join_matching_nulls(
                deduped_df, self.table.read().select(*key), key, "left_anti"
            )
            deduped_df = self.table.read(Months.only(*batch.delivered())).unionByName(
                new_rows_df
            )
        self.table.replace_months(deduped_df)

    def _old_lines(self) -> DataFrame | None:
        return (
            self.inputs.old_histories.lines_of(self.old_file)
            if LEGACY_HISTORIES_TABLE in self.inputs
            else None
        )

    def _notes(self, journal_name: str) -> Journal:
        return Journal(
            self.inputs.spark,
            self.outputs.path("notes", self.history.name, journal_name),
        )
