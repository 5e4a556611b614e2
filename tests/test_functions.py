from __future__ import annotations

from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from monthbook.functions import (
    cells,
    keys,
    labels,
    legacy,
    measures,
    string_array_literal,
)
from tests.support import values


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (labels.guard_formula, {"01-Jul": '="01-Jul"'}),
        (labels.guard_apostrophe, {"01-Jul": "'01-Jul"}),
        (labels.unguard, {'="="01-Jul""': "01-Jul", "'01-Jul": "'01-Jul"}),
        (
            labels.pad_label,
            {
                "1-Jul": "01-Jul",
                "01-Jul": "01-Jul",
                "7": "07",
                '="01-Jul"': '="01-Jul"',
            },
        ),
        (
            labels.repair_label,
            dict.fromkeys(["1-Jul", "01-Jul", '="01-Jul"', '="="1-Jul""'], '="01-Jul"'),
        ),
        (legacy.repair_label, {"1-Jul": '="01-Jul"', '="01-Jul"': '="="01-Jul""'}),
        (
            labels.month_of_label,
            {
                "'6-Dec": 6,
                '="12-Jun"': 12,
                "01-Aug": None,
                "001-Jul": None,
                "01-Jul,02-Aug": None,
            },
        ),
        (
            lambda label: concat_ws("/", *labels.split_label(label)),
            {"01-Jul": "01/Jul", None: ""},
        ),
        (
            partial(keys.strip_namespace, prefix="node:ms:"),
            {
                "node:ms:security": "security",
                "node:ms:node:ms:7": "node:ms:7",
                "NODE:MS:7": "NODE:MS:7",
            },
        ),
        (
            partial(legacy.strip_namespace, prefix="node:ms:"),
            {"node:ms:security": "curity", "node:ms:123": "123"},
        ),
        (keys.ascii_lower, {"ÄB İz": "Äb İz"}),
        (
            measures.parse_currency,
            {"$1,299.99": Decimal("1299.99"), "5.5": Decimal("5.50"), "$7": Decimal(7)},
        ),
        (
            measures.parse_currency,
            dict.fromkeys(
                ["TBD", "", "$", "1.005", "-3", "1e3", " 4", "4\n", ".5", "9" * 40]
            ),
        ),
    ],
)
def test_text_functions(frame, function, cases):
    cases = {None: None} | cases
    assert dict(values(frame("text string", *cases), "text", function("text"))) == cases


def test_lenient_and_strict_concat_keys_handle_nulls_differently(frame):
    df = frame("a string, b string", ("Suite", "Home"), ("Suite", None), (None, "Home"))
    assert values(df, keys.concat_key_lenient("a", "b")) == [
        "SuiteHome",
        "Suite",
        "nanHome",
    ]
    assert values(df, keys.concat_key_strict("a", "b")) == ["SuiteHome", None, None]


def test_revenue_is_exact_and_requires_positive_quantity(frame):
    price = measures.parse_currency(
        measures.value_if(col("quantity") > 0, lit("$1,299.99"))
    )
    revenue = values(
        frame("quantity bigint", 3, 2**62, 0, -1, None),
        measures.line_revenue("quantity", price),
    )
    assert revenue == [Decimal("3899.97"), 2**62 * Decimal("1299.99"), None, None, None]


def test_total_of_nulls_is_zero_and_division_by_zero_is_null(frame):
    df = frame("count bigint", None)
    assert values(
        df,
        measures.total("count"),
        measures.safe_divide(lit(1), measures.total("count")),
    ) == [(0, None)]


def test_array_literals_preserve_quotes_and_backslashes(spark):
    strings = ["it's", "a\\'b", '"', ""]
    assert values(
        spark.range(1), string_array_literal(strings), string_array_literal([])
    ) == [(strings, [])]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            {
                "007": "007",
                " NA": " NA",
                "na": "na",
                **dict.fromkeys(cells.NULL_TOKENS),
            },
        ),
        (
            "bigint",
            {"365.0": 365, "-007": -7, "5000000000": 5_000_000_000, "9" * 19: None},
        ),
        (
            "bigint",
            dict.fromkeys(
                [
                    "12k",
                    "1,204",
                    "7.00",
                    "7.5",
                    "+1",
                    " 1",
                    "1 ",
                    "1\n",
                    "1e3",
                    "1.",
                    "-",
                    "٣",
                    "",
                ]
            ),
        ),
        ("int", {"2147483647": 2**31 - 1, "2147483648": None}),
        (
            "double",
            {
                "0.25": 0.25,
                "-3": -3.0,
                **dict.fromkeys(["NaN", "Infinity", "1e3", ".5", "1d", "9" * 400]),
            },
        ),
        (
            measures.MONEY_TYPE,
            {
                "2.675": Decimal("2.68"),
                "-0.005": Decimal("-0.01"),
                "9" * 37: None,
                "$5": None,
            },
        ),
    ],
)
def test_cells_are_cast_strictly(frame, data_type, cases):
    assert (
        dict(
            values(
                frame("cell string", *cases),
                "cell",
                expr(cells.cast_cell_sql("cell", data_type)),
            )
        )
        == cases
    )


def reference_split(line: str, separator: str) -> list[str] | None:
    """Parse a line into fields one character at a time, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == separator:
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


@pytest.mark.parametrize("separator", [",", "\t"])
def test_split_cells_matches_reference_parser_on_all_short_lines(frame, separator):
    lines = [
        "".join(line)
        for length in range(9)
        for line in product(["é", '"', separator], repeat=length)
    ]
    split_col = cells.split_cells("line", separator)
    result_cols = when(
        ~cells.has_unclosed_quote(split_col), split_col
    ), cells.is_well_quoted("line", separator)
    expected = [
        (fields, fields is not None)
        for fields in (reference_split(line, separator) for line in lines)
    ]
    assert values(frame("line string", *lines), *result_cols) == expected


def test_parses_very_long_quoted_cell(frame):
    cell = 'say "hi", ' * 50_000
    df = frame("line string", 'a,"' + cell.replace('"', '""') + '",')
    assert values(
        df, cells.split_cells("line", ","), cells.is_well_quoted("line", ",")
    ) == [(["a", cell, ""], True)]


def test_control_characters_are_not_delimiters_in_lines_with_quotes(frame):
    assert values(
        frame("line string", 'a\x1fb,"c,\x1f"'), cells.split_cells("line", ",")
    ) == [["a\x1fb", "c,\x1f"]]
