"""Column transformations. Unlike Spark, these helpers match column names case-sensitively."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from monthbook.functions import fiscal
from monthbook.functions import legacy as legacy_values
from monthbook.periods import PERIOD


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    rows: DataFrame, names: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Check that the required columns exist, failing fast with a list of all missing ones."""
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return rows


def select_layout(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order. Raise an error if any are missing."""
    names, existing = list(names), rows.columns
    require_columns(rows, names)
    if len({name.lower() for name in existing}) == len(existing):
        return rows.selectExpr(*map(quoted, names))
    positional_df = rows.toDF(*(f"column_{i}" for i in range(len(existing))))
    return positional_df.select(
        *(f"column_{existing.index(name)}" for name in names)
    ).toDF(*names)


def set_columns(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns. Reject names that differ from an existing column only in case, to avoid overwriting it."""
    conflicts = [
        (old, new)
        for old in rows.columns
        for new in values
        if old != new and old.lower() == new.lower()
    ]
    if conflicts:
        raise ValueError(
            "the columns {} and {} differ only in case".format(*conflicts[0])
        )
    return rows.withColumns(dict(values))


def cast_to_schema(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns in order, filling missing columns with null."""
    existing = set(rows.columns)
    exprs = {
        name: quoted(name) if name in existing else "NULL" for name in column_types
    }
    return rows.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) {quoted(name)}"
            for name, dtype in column_types.items()
        )
    )


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so one can take another's old name. Missing columns are ignored."""
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def drop_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns. Raise an error if any are missing."""
    return select_layout(
        require_columns(rows, names),
        [name for name in rows.columns if name not in names],
    )


def add_constants(rows: DataFrame, **values: str | int) -> DataFrame:
    """Set columns to literal values. Integers are cast to ``bigint``, the type used for counts."""
    types = {
        name: "bigint" if isinstance(value, int) else "string"
        for name, value in values.items()
    }
    return set_columns(
        rows, {name: lit(value).cast(types[name]) for name, value in values.items()}
    )


def blank_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Set columns to the empty string, adding missing ones as placeholders."""
    return add_constants(rows, **dict.fromkeys(names, ""))


def copy_column(rows: DataFrame, source: str, *targets: str) -> DataFrame:
    """Copy the source column to each target column."""
    return set_columns(rows, dict.fromkeys(targets, col(quoted(source))))


def insert_at(rows: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a column at a zero-based position. Raise an error if it already exists."""
    if name in rows.columns:
        raise ValueError(f"the column {name} already exists")
    return select_layout(
        set_columns(rows, {name: value}),
        [*rows.columns[:position], name, *rows.columns[position:]],
    )


def stamp_period(rows: DataFrame, *fields: str, legacy: bool = False) -> DataFrame:
    """Derive calendar columns, such as ``fiscal_year`` or ``month_label``, from each row's period."""
    field_builders = legacy_values.PERIOD_FIELDS if legacy else fiscal.PERIOD_FIELDS
    period = col(PERIOD)
    return set_columns(rows, {name: field_builders[name](period) for name in fields})
