from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from monthbook import periods
from monthbook.functions import fiscal, legacy
from monthbook.periods import ALL_MONTHS, NEW_MONTHS, LEGACY_PERIOD, Months
from tests.support import values

FISCAL_2023 = [
    (date(2022, 7, 1), 202301, "1-2023", "01-Jul", "July", "Q3", 1),
    (date(2022, 8, 31), 202302, "2-2023", "02-Aug", "August", "Q3", 1),
    (date(2022, 9, 15), 202303, "3-2023", "03-Sep", "September", "Q3", 1),
    (date(2022, 10, 31), 202304, "4-2023", "04-Oct", "October", "Q4", 2),
    (date(2022, 11, 1), 202305, "5-2023", "05-Nov", "November", "Q4", 2),
    (date(2022, 12, 31), 202306, "6-2023", "06-Dec", "December", "Q4", 2),
    (date(2023, 1, 1), 202307, "7-2023", "07-Jan", "January", "Q1", 3),
    (date(2023, 2, 28), 202308, "8-2023", "08-Feb", "February", "Q1", 3),
    (date(2023, 3, 31), 202309, "9-2023", "09-Mar", "March", "Q1", 3),
    (date(2023, 4, 1), 202310, "10-2023", "10-Apr", "April", "Q2", 4),
    (date(2023, 5, 31), 202311, "11-2023", "11-May", "May", "Q2", 4),
    (date(2023, 6, 30), 202312, "12-2023", "12-Jun", "June", "Q2", 4),
]
INVALID_FOLDERS = [
    "01-2025",
    "13-2024",
    "0-2024",
    "6-2024 old",
    "1-2025\n",
    "1-25",
    "1-0999",
    "1-٢٠٢٥",
    "",
]


@pytest.fixture
def year(frame):
    return frame("day date", *(month[0] for month in FISCAL_2023)).withColumn(
        "period", fiscal.date_to_period("day")
    )


def test_derives_period_attributes_for_every_fiscal_month(year):
    column_fns = (
        fiscal.period_key,
        fiscal.fiscal_label,
        fiscal.month_name,
        fiscal.calendar_quarter,
        fiscal.fiscal_quarter,
    )
    assert (
        values(year, "day", "period", *(fn("period") for fn in column_fns))
        == FISCAL_2023
    )


def test_period_converts_back_to_calendar_month(year):
    column_fns = (
        fiscal.calendar_year,
        fiscal.calendar_month,
        fiscal.first_day_of,
        fiscal.month_num,
        fiscal.month_text,
    )
    expected = [
        (day.year, day.month, day.replace(day=1), *label.split("-"))
        for day, _, _, label, *_ in FISCAL_2023
    ]
    assert values(year, *(fn("period") for fn in column_fns)) == expected


def test_python_period_helpers_match_column_expressions(year):
    actual = values(
        year,
        fiscal.reporting_period("day"),
        fiscal.index_to_period(fiscal.month_index("period") + 1),
    )
    assert actual == [
        (periods.period_of_run(day), periods.next_period(period))
        for day, period, *_ in FISCAL_2023
    ]
    for day, period, folder, *_ in FISCAL_2023:
        assert (*periods.year_and_month(period), periods.folder_name(period)) == (
            day.year,
            day.month,
            folder,
        )
        assert periods.parse_folder(folder) == period


def test_reporting_period_is_month_before_run_date():
    run_dates = [date(2022, 8, 5), date(2023, 1, 31), date(2023, 7, 1)]
    assert [periods.period_of_run(day) for day in run_dates] == [202301, 202306, 202312]


def test_invalid_folders_have_no_period(frame):
    assert set(
        values(
            frame("name string", *INVALID_FOLDERS, None),
            fiscal.folder_to_period("name"),
        )
    ) == {None}
    for name in INVALID_FOLDERS:
        with pytest.raises(ValueError, match="not a folder name"):
            periods.parse_folder(name)


def test_fiscal_label_is_null_for_legacy_and_invalid_periods(frame):
    assert set(
        values(
            frame("period int", LEGACY_PERIOD, 202313, None),
            fiscal.fiscal_label("period"),
        )
    ) == {None}


def test_row_is_late_after_following_month_ends(frame):
    arrivals_df = frame(
        "at timestamp_ntz",
        datetime(2023, 1, 31, 23, 59, 59, 999999),
        datetime(2023, 2, 1),
    )
    assert values(arrivals_df, fiscal.is_late(lit(date(2022, 12, 31)), "at")) == [
        False,
        True,
    ]


def test_legacy_calendar_values(year):
    assert (
        values(year, legacy.calendar_year("period")) == [2021] * 5 + [2022] + [2023] * 6
    )
    assert (
        values(year, legacy.calendar_year("period", lit(date(2030, 1, 1))))
        == [2029] * 6 + [2030] * 6
    )
    assert (
        values(year, legacy.calendar_quarter("period"))
        == ["Q2"] * 5 + [None] + ["Q1"] * 3 + ["Q2"] * 3
    )
    names_and_numbers = values(
        year, legacy.month_name("period"), legacy.calendar_month("period")
    )
    assert names_and_numbers[4:7] == [("November", 11), (None, None), ("January", 1)]


@pytest.mark.parametrize(
    "months",
    [
        ALL_MONTHS,
        NEW_MONTHS,
        Months.only(),
        Months.only(0, 202301, 202302, 202312),
        Months.between(None, 202306),
    ],
)
def test_month_selection_filters_dates_and_periods_consistently(year, months):
    expected = [(period in months,) * 2 for _, period, *_ in FISCAL_2023]
    assert (
        values(year, months.holds_day("day"), months.holds_period("period")) == expected
    )


def test_consecutive_months_merge_across_fiscal_year_boundary():
    assert Months.only(202401, 202312, 202403).spans == (
        (202312, 202401),
        (202403, 202403),
    )
    assert (Months.between(202312, 202401) | Months.only(LEGACY_PERIOD)).folders() == [
        "12-2023",
        "1-2024",
    ]
