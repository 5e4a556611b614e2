"""Column expressions for the July-to-June fiscal calendar, so one job can derive fields for any number of months.

All fields derive from the period (202301 for July 2022) and are independent of the system clock and time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    expr,
    get,
    lit,
    make_date,
    substring,
    substring_index,
    trunc,
    when,
)

from monthbook.functions import ColumnOrName, as_column
from monthbook.periods import FOLDER_PATTERN

# The months in fiscal order.
MONTH_NAMES = "July August September October November December January February March April May June".split()
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
MONTH_LABELS = [
    f"{number:02d}-{abbreviation}"
    for number, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1)
]


def date_to_period(date_col: ColumnOrName) -> Column:
    """Return the fiscal period containing the date."""
    shifted = add_months(date_col, 6)
    return F.year(shifted) * 100 + F.month(shifted)


def reported_month(run_date: ColumnOrName) -> Column:
    """Return the first day of the reporting month, which is the month before the run date."""
    return add_months(trunc(run_date, "month"), -1)


def reporting_period(run_date: ColumnOrName) -> Column:
    """Return the reporting period for a run date, e.g. 202301 for a run in August 2022."""
    return date_to_period(reported_month(run_date))


def is_late(report_month: ColumnOrName, landed_at: ColumnOrName) -> Column:
    """Check whether a row landed after the end of the month following its report month."""
    return as_column(landed_at).cast("date") >= add_months(
        trunc(report_month, "month"), 2
    )


def fiscal_year(period: ColumnOrName) -> Column:
    return (as_column(period) / 100).cast("int")


def fiscal_month(period: ColumnOrName) -> Column:
    return as_column(period) % 100


def fiscal_quarter(period: ColumnOrName) -> Column:
    """Return the fiscal quarter, from 1 (July to September) to 4 (April to June)."""
    return _lookup_by_fiscal_month(period, [month // 3 + 1 for month in range(12)])


def month_index(period: ColumnOrName) -> Column:
    """Return a month index that is contiguous across years, for computing differences between periods."""
    return fiscal_year(period) * 12 + fiscal_month(period) - 1


def index_to_period(index: ColumnOrName) -> Column:
    """Convert a :func:`month_index` value back to a period."""
    index = as_column(index)
    return ((index / 12).cast("int") * 100 + index % 12 + 1).cast("int")


def fiscal_label(period: ColumnOrName) -> Column:
    """Return the fiscal month label, ``01-Jul`` to ``12-Jun``."""
    return _lookup_by_fiscal_month(period, MONTH_LABELS)


def month_num(period: ColumnOrName) -> Column:
    """Return the fiscal month as a two-digit string, e.g. ``01`` for July."""
    return _lookup_by_fiscal_month(period, [label[:2] for label in MONTH_LABELS])


def month_text(period: ColumnOrName) -> Column:
    """Return the abbreviated month name, ``Jul`` to ``Jun``."""
    return _lookup_by_fiscal_month(period, MONTH_ABBREVIATIONS)


def month_name(period: ColumnOrName) -> Column:
    """Return the full month name, ``July`` to ``June``."""
    return _lookup_by_fiscal_month(period, MONTH_NAMES)


def calendar_month(period: ColumnOrName) -> Column:
    """Return the calendar month number, e.g. 7 for July and 1 for January."""
    return _lookup_by_fiscal_month(
        period, [(month + 6) % 12 + 1 for month in range(12)]
    )


def calendar_year(period: ColumnOrName) -> Column:
    """Return the calendar year. For July to December, this is the fiscal year minus one."""
    return fiscal_year(period) - _lookup_by_fiscal_month(period, [1] * 6 + [0] * 6)


def calendar_quarter(period: ColumnOrName) -> Column:
    """Return the calendar quarter, from ``Q1`` (January to March) to ``Q4`` (October to December)."""
    return _lookup_by_fiscal_month(
        period, [f"Q{(month + 6) % 12 // 3 + 1}" for month in range(12)]
    )


def first_day_of(period: ColumnOrName) -> Column:
    """Return the first calendar day of the period."""
    return make_date(calendar_year(period), calendar_month(period), lit(1))


def period_key(period: ColumnOrName) -> Column:
    """Return the period's folder name, e.g. ``1-2023``."""
    return concat_ws("-", fiscal_month(period), fiscal_year(period))


def is_valid_folder(folder: ColumnOrName) -> Column:
    """Check whether a name exactly matches the period folder format. ``01-2025`` and ``6-2024 old`` do not."""
    return as_column(folder).rlike(rf"^{FOLDER_PATTERN}\z")


def folder_to_period(folder: ColumnOrName) -> Column:
    """Convert a :func:`period_key` folder name back to a period, or null if the name is invalid."""
    month, year = (
        substring_index(folder, "-", count).try_cast("int") for count in (1, -1)
    )
    return when(is_valid_folder(folder), year * 100 + month)


def parse_fiscal_year(text: ColumnOrName) -> Column:
    """Parse a label such as ``FY22`` to 2022. Any other format returns null."""
    text = as_column(text)
    return when(
        text.rlike(r"^FY[0-9]{2}\z"), substring(text, 3, 2).try_cast("int") + 2000
    )


def _lookup_by_fiscal_month(period: ColumnOrName, values: list) -> Column:
    """Look up one of twelve values by fiscal month. Return null if the period has no month, as in legacy rows."""
    return get(expr(f"array{tuple(values)}"), fiscal_month(period) - 1)


# Period-derived columns that reports add to their rows.
PERIOD_FIELDS = {
    "fiscal_year": fiscal_year,
    "fiscal_quarter": fiscal_quarter,
    "fiscal_month": fiscal_month,
    "folder": period_key,
    "month_label": fiscal_label,
    "month_num": month_num,
    "month_text": month_text,
    "month_name": month_name,
    "calendar_year": calendar_year,
    "calendar_month": calendar_month,
    "calendar_quarter": calendar_quarter,
}
