"""A batch of rows to load into a history, together with its source metadata."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from monthbook.operators.history import append_history
from monthbook.periods import PERIOD
from monthbook.sources.layout import FileColumn
from monthbook.sources.period_table import Delivered


@dataclass(frozen=True)
class Batch:
    """Lazily evaluated rows and source metadata. Every DataFrame includes ``fiscal_period``.

    ``delivered`` returns the delivered months, including those that yield no rows.
    ``rejects`` holds unparseable text lines, and ``columns`` holds the headers of open-layout files.
    ``parsed`` holds the parsed lines from which both rows and rejects are derived.
    """

    rows: DataFrame
    delivered: Delivered
    rejects: DataFrame | None = None
    columns: DataFrame | None = None
    parsed: tuple[DataFrame, ...] = ()

    @contextmanager
    def parsed_once(self) -> Iterator[None]:
        """Cache the parsed lines within the context, so that writing rows and rejects parses the text only once."""
        for lines_df in self.parsed:
            lines_df.persist()
        try:
            yield
        finally:
            for lines_df in self.parsed:
                lines_df.unpersist()

    def with_rows(self, rows: DataFrame) -> Batch:
        return replace(self, rows=rows)

    def after(self, previous: Batch | None) -> Batch:
        """Return this batch appended to ``previous``, or unchanged if ``previous`` is None."""
        if previous is None:
            return self
        return Batch(
            append_history(previous.rows, self.rows),
            lambda: {*previous.delivered(), *self.delivered()},
            _union(previous.rejects, self.rejects),
            _union(previous.columns, self.columns),
            previous.parsed + self.parsed,
        )

    def columns_by_period(self) -> dict[int, list[FileColumn]]:
        """Return each month's distinct columns in first-seen order. Only schema metadata is collected to the driver."""
        df = self.columns.groupBy(PERIOD, "name", "declared").agg(
            F.min(struct("file_id", "position")).alias("at")
        )
        by_period = defaultdict(list)
        for column in sorted(df.collect(), key=lambda row: (row[PERIOD], row.at)):
            by_period[column[PERIOD]].append(FileColumn(column.name, column.declared))
        return dict(by_period)


def _union(left_df: DataFrame | None, right_df: DataFrame | None) -> DataFrame | None:
    if left_df is None:
        return right_df
    return left_df if right_df is None else left_df.unionByName(right_df)
