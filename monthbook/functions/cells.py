"""Delimited text parsing: split lines into cells and cast cells to typed values.

Spark's CSV source requires the same header in all files and silently repairs malformed quoting. Extract headers vary
between files, and lines with malformed quoting must be quarantined, so extracts are parsed with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    element_at,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from monthbook.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Missing-value placeholders written by spreadsheets and export tools.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

QUOTED_CELL_PATTERN = '"(?>[^"]*)(?:""(?>[^"]*))*+"'

# Sentinel that replaces separators outside quotes. Lines that already contain it fall back to per-cell parsing.
_CELL_DELIMITER = "\N{INFORMATION SEPARATOR ONE}"

# Allow a trailing ".0" for counts that were stored as floats upstream.
INTEGER_PATTERN = r"^-?[0-9]++(?:\.0)?\z"
DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"


def split_cells(line: ColumnOrName, separator: str) -> Column:
    """Split a comma- or tab-separated line into cells and unquote them. Whitespace is not trimmed.

    A cell that starts with a double quote is quoted; elsewhere a quote is literal. A quoted cell that is not closed
    directly before a separator or the end of the line becomes a final null cell: see :func:`has_unclosed_quote`.
    """
    line = as_column(line)
    quoted = f"{QUOTED_CELL_PATTERN}(?={separator})"
    unclosed = '".*'
    unquoted = f"[^{separator}]*(?={separator})"
    raw_cells = regexp_extract_all(
        concat(line, lit(separator)),
        lit(f"(?s)({quoted}|{unclosed}|{unquoted}){separator}?"),
    )
    strict_quoting_pattern = rf'^(?:[^"]*+(?<![^{separator}]){QUOTED_CELL_PATTERN}(?![^{separator}]))*+[^"]*+\z'
    return (
        when(~line.contains('"'), split(line, separator))
        .when(
            line.rlike(strict_quoting_pattern) & ~line.contains(_CELL_DELIMITER),
            _split_around_quotes(line, separator),
        )
        .otherwise(transform(raw_cells, _unquote))
    )


def _split_around_quotes(line: Column, separator: str) -> Column:
    """Split a line whose quotes all belong to closed quoted cells, iterating per quote rather than per cell.

    After splitting on quotes, even-indexed segments are unquoted. An empty one in the interior is an escaped quote.
    """

    def normalize_segment(segment: Column, index: Column) -> Column:
        delimited = replace(segment, lit(separator), lit(_CELL_DELIMITER))
        return (
            when(index % 2 == 1, segment)
            .when((segment == "") & (index > 0), '"')
            .otherwise(delimited)
        )

    segments = split(
        when(line.endswith('"'), left(line, length(line) - 1)).otherwise(line), '"'
    )
    return split(concat_ws("", transform(segments, normalize_segment)), _CELL_DELIMITER)


def _unquote(cell: Column) -> Column:
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(~cell.startswith('"'), cell).when(cell.endswith('"'), unescaped)


def has_unclosed_quote(cells: ColumnOrName) -> Column:
    """Check whether the output of :func:`split_cells` contains an unclosed quoted cell."""
    return isnull(element_at(cells, -1))


def ends_within_quotes(line: ColumnOrName, separator: str) -> Column:
    """Check whether a line is well formed except for a final quoted cell that continues on the next line."""
    return as_column(line).rlike(
        rf'{_complete_cells_pattern(separator)}"(?:[^"]++|"")*+\z'
    )


def is_well_quoted(line: ColumnOrName, separator: str) -> Column:
    """Check that every quoted cell closes directly before a separator, the line end or a trailing carriage return."""
    return as_column(line).rlike(
        rf'{_complete_cells_pattern(separator)}(?:{QUOTED_CELL_PATTERN}\r?|(?!")[^{separator}]*+)\z'
    )


def _complete_cells_pattern(separator: str) -> str:
    return f'^(?:(?:{QUOTED_CELL_PATTERN}|(?!")[^{separator}]*+){separator})*+'


def cast_cell_sql(cell: str, data_type: str = "string") -> str:
    """Build SQL that casts a cell to ``data_type``. Null tokens and invalid or out-of-range numbers become null.

    ``cell`` is itself a SQL expression, such as a column name. Files have dozens of columns, and SQL strings for
    ``selectExpr`` are much faster to build than the equivalent Column expression trees.
    """
    if data_type == "string":
        return f"CASE WHEN {cell} NOT IN {NULL_TOKENS} THEN {cell} END"
    if data_type in ("int", "bigint"):
        cast_expr = f"try_cast(substring_index({cell}, '.', 1) AS {data_type})"
        return f"CASE WHEN {cell} RLIKE r'{INTEGER_PATTERN}' THEN {cast_expr} END"
    cast_expr = f"try_cast({cell} AS {data_type})"
    range_check = (
        f" AND abs({cast_expr}) < double('inf')" if data_type == "double" else ""
    )
    return (
        f"CASE WHEN {cell} RLIKE r'{DECIMAL_PATTERN}'{range_check} THEN {cast_expr} END"
    )
