"""Table and file feeds that supply a report's new rows. Both return rows with a ``fiscal_period`` column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from monthbook.functions.fiscal import date_to_period
from monthbook.operators.columns import require_columns
from monthbook.periods import ALL_MONTHS, PERIOD, Months
from monthbook.sources.batch import Batch
from monthbook.sources.filesystem import Folder, Journal
from monthbook.sources.inputs import Inputs
from monthbook.sources.lines import LINE_CONTENT, TextFile, in_deliveries
from monthbook.sources.period_table import periods_in
from monthbook.sources.versions import Version, compute_month_versions


def with_period(df: DataFrame) -> DataFrame:
    """Add the fiscal period derived from ``report_month``, regardless of when the row arrived."""
    return df.withColumn(PERIOD, date_to_period("report_month"))


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a table of parsed extracts. In a shared table, ``name`` is its value in the ``feed`` column."""

    table: str
    name: str | None
    extract: TextFile

    def is_own_row(self) -> Column:
        return col("feed") == self.name if self.name else lit(True)

    def select(self, table_df: DataFrame, months: Months = ALL_MONTHS) -> DataFrame:
        """Select this feed's rows from a batch or streaming DataFrame. Raise if a required column is missing."""
        required_cols = [
            "report_month",
            *self.extract.layout.names,
            *(["feed"] if self.name else []),
        ]
        df = require_columns(table_df, required_cols, self.table).filter(
            self.is_own_row()
        )
        if months != ALL_MONTHS:
            # Ingested tables are partitioned by period, so filtering on it enables partition pruning.
            df = df.filter(
                months.holds_period()
                if PERIOD in df.columns
                else months.holds_day("report_month")
            )
        return with_period(df)

    def rows(self, inputs: Inputs, months: Months = ALL_MONTHS) -> DataFrame:
        return self.select(inputs[self.table], months)

    def read(self, inputs: Inputs, months: Months = ALL_MONTHS) -> Batch:
        df = self.rows(inputs, months)
        return Batch(
            df,
            delivered=cache(lambda: {*periods_in(df), *self._taken_in(inputs, months)}),
        )

    def versions(
        self, inputs: Inputs, months: Months, known_versions: Mapping[int, Version]
    ) -> dict[int, Version]:
        """Return the version of each delivered month in ``months``, using ``known_versions`` to avoid rescans."""
        columns = [
            *self.extract.layout.names,
            *{"line_id"}.intersection(inputs[self.table].columns),
        ]
        empty_versions = dict.fromkeys(self._taken_in(inputs, months), Version("", ""))
        return empty_versions | compute_month_versions(
            partial(self.rows, inputs), columns, months, known_versions
        )

    def location(self, inputs: Inputs) -> Folder:
        """Return the table or partition directory that this feed is ingested into."""
        table_dir = inputs.location(self.table)
        return table_dir / f"feed={self.name}" if self.name else table_dir

    def intake_notes(self, inputs: Inputs) -> Journal:
        """Return the ingestion journal. Each entry lists the (period, delivery number) pairs that were loaded."""
        return Journal(inputs.spark, (self.location(inputs) / "_deliveries").path)

    def _taken_in(self, inputs: Inputs, months: Months) -> set[int]:
        """Return the ingested months from the journal, which is the only record of empty deliveries."""
        return {
            period
            for entry in self.intake_notes(inputs).entries()
            for period, _ in entry
            if period in months
        }


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by text extracts in the landing area."""

    extract: TextFile

    def read(self, inputs: Inputs, months: Months = ALL_MONTHS) -> Batch:
        return inputs.landing.read(self.extract, months)

    def versions(
        self, inputs: Inputs, months: Months, known_versions: Mapping[int, Version]
    ) -> dict[int, Version]:
        """Return the version of each month's latest delivery, using ``known_versions`` to avoid rescans."""
        latest = inputs.landing.latest_deliveries(self.extract.name, months)
        lines = inputs.landing.lines.filter(col("file_name") == self.extract.name)

        def read_latest_lines(target_months: Months) -> DataFrame:
            return lines.filter(
                in_deliveries(
                    {
                        period: latest[period]
                        for period in latest
                        if period in target_months
                    }
                )
            )

        return compute_month_versions(
            read_latest_lines, LINE_CONTENT, months, known_versions
        )
