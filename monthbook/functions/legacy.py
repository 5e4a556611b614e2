"""Reproduce known bugs from the legacy pipeline, for comparing legacy and new output in a parallel run.

Reports use these functions only with ``Rules(legacy=True)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, nullif, when, year

from monthbook.functions import ColumnOrName, fiscal
from monthbook.functions.labels import guard_formula, pad_label


def month_name(period: ColumnOrName) -> Column:
    """Return the month name, or null for December."""
    return nullif(fiscal.month_name(period), lit("December"))


def calendar_month(period: ColumnOrName) -> Column:
    """Return the calendar month number, or null for December."""
    return nullif(fiscal.calendar_month(period), lit(12))


def calendar_quarter(period: ColumnOrName) -> Column:
    """Return Q1 for January to March, Q2 for April to November, and null for December."""
    month = fiscal.calendar_month(period)
    return when(month <= 3, "Q1").when(month <= 11, "Q2")


def calendar_year(period: ColumnOrName, run_date: ColumnOrName | None = None) -> Column:
    """Derive the calendar year using the run year as the fiscal year, which makes July to November one year too low.

    If ``run_date`` is omitted, the run is assumed to be in the month after the period.
    """
    if run_date is None:
        run_year = fiscal.calendar_year(
            fiscal.index_to_period(fiscal.month_index(period) + 1)
        )
    else:
        run_year = year(run_date)
    return fiscal.calendar_year(run_year * 100 + fiscal.fiscal_month(period))


def strip_namespace(identifier: ColumnOrName, prefix: str) -> Column:
    """The prefix was stripped as a set of characters: ``node:ms:security`` became ``curity``."""
    return ltrim(identifier, lit(prefix))


def repair_label(label: ColumnOrName) -> Column:
    """Labels were guarded without looking at the guard they had: ``="01-Jul"`` became ``="="01-Jul""``."""
    return guard_formula(pad_label(label))


PERIOD_FIELDS = fiscal.PERIOD_FIELDS | {
    "month_name": month_name,
    "calendar_year": calendar_year,
    "calendar_month": calendar_month,
    "calendar_quarter": calendar_quarter,
}
