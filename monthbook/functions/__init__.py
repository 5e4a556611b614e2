"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal with a single Spark call instead of one per element."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    literals = ", ".join(f"'{value}'" for value in escaped)
    return expr(f"CAST(array({literals}) AS array<string>)")
