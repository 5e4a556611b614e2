"""Fiscal periods as job parameters.

The fiscal year starts in July and is named for the year it ends in. A period is ``fiscal year * 100 + fiscal month``,
so July 2022 is 202301, and its folder is ``1-2023``. For the equivalent column expressions, see
:mod:`monthbook.functions.fiscal`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

PERIOD = "fiscal_period"

# Rows imported from a legacy history file are not partitioned by month; this sentinel sorts before every real period.
LEGACY_PERIOD = 0

FOLDER_PATTERN = "([1-9]|1[0-2])-([1-9][0-9]{3})"

# An inclusive (start, end) range of periods. None leaves that side unbounded.
Span = tuple[int | None, int | None]


def period_of_run(run_date: date) -> int:
    """Return a run's reporting period: the calendar month before its run date."""
    year, month = divmod(run_date.year * 12 + run_date.month + 4, 12)
    return year * 100 + month + 1


def year_and_month(period: int) -> tuple[int, int]:
    """Return the calendar year and month of a fiscal period."""
    year, month = divmod(period // 100 * 12 + period % 100 - 7, 12)
    return year, month + 1


def next_period(period: int) -> int:
    """Return the next period, rolling over from June to July of the next fiscal year."""
    return period + 89 if period % 100 == 12 else period + 1


def previous_period(period: int) -> int:
    return period - 89 if period % 100 == 1 else period - 1


def folder_name(period: int) -> str:
    """Return a period's folder name, without zero padding. Folder names do not sort chronologically."""
    return f"{period % 100}-{period // 100}"


def parse_folder(name: str) -> int:
    """Parse a folder name such as ``10-2024`` into a period. Raise ``ValueError`` for any other format."""
    match = re.fullmatch(FOLDER_PATTERN, name)
    if not match:
        raise ValueError(
            f"{name!r} is not a folder name of the form <fiscal month>-<fiscal year>, such as '1-2023'"
        )
    return int(match[2]) * 100 + int(match[1])


@dataclass(frozen=True)
class Months:
    """A selection of fiscal periods, stored as inclusive ranges."""

    spans: tuple[Span, ...]

    @classmethod
    def only(cls, *periods: int) -> Months:
        spans: list[Span] = []
        for period in sorted(set(periods)):
            is_contiguous = spans and next_period(spans[-1][1]) == period
            spans.append((spans.pop()[0] if is_contiguous else period, period))
        return cls(tuple(spans))

    @classmethod
    def between(cls, start: int | None, end: int | None) -> Months:
        return cls(((start, end),))

    def __or__(self, other: Months) -> Months:
        return Months(self.spans + other.spans)

    def after(self, period: int) -> Months:
        """Return the selected months that are strictly after ``period``."""
        start = next_period(period)
        return Months(
            tuple(
                (max(low or 0, start), high)
                for low, high in self.spans
                if high is None or high >= start
            )
        )

    def __contains__(self, period: int) -> bool:
        return any(
            (low is None or low <= period) and (high is None or period <= high)
            for low, high in self.spans
        )

    def holds_period(self, column: str = PERIOD) -> Column:
        """Build a predicate on a period column that enables partition pruning on a history table."""
        return _in_spans(column, self.spans, str)

    def folders(self) -> list[str] | None:
        """Return the folder names of the selected months, or None if any span is unbounded."""
        if any(None in span for span in self.spans):
            return None
        candidates = (
            period for start, end in self.spans for period in range(start, end + 1)
        )
        return [folder_name(period) for period in candidates if 1 <= period % 100 <= 12]

    def holds_day(self, column: str) -> Column:
        """Build a predicate on a date column, using plain date ranges so it is pushed down to the Parquet scan."""
        return _in_spans(
            column,
            self.spans,
            lambda period: "make_date({}, {}, 1)".format(*year_and_month(period)),
        )


def _in_spans(
    column: str, spans: Iterable[Span], lower_bound_sql: Callable[[int], str]
) -> Column:
    """Build a predicate matching any of the spans. ``lower_bound_sql`` renders a period's minimum value as SQL."""
    predicates = []
    for start, end in spans:
        lower_condition = (
            "true" if start is None else f"{column} >= {lower_bound_sql(start)}"
        )
        upper_condition = (
            "true" if end is None else f"{column} < {lower_bound_sql(next_period(end))}"
        )
        predicates.append(f"{lower_condition} AND {upper_condition}")
    return expr(" OR ".join(predicates) or "false")


ALL_MONTHS = Months.between(None, None)
NEW_MONTHS = Months.between(next_period(LEGACY_PERIOD), None)
