"""Case-sensitive row filters. Null handling intentionally varies and is documented on each filter."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull


def drop_null(rows: DataFrame, name: str) -> DataFrame:
    """Drop rows where the column is null. Empty and whitespace-only strings are kept."""
    return rows.filter(isnotnull(name))


def exclude_prefix(rows: DataFrame, name: str, *prefixes: str) -> DataFrame:
    """Drop rows where the column is null or starts with any of the prefixes."""
    return rows.filter(~_starts_with(name, prefixes))


def exclude_prefix_keep_null(rows: DataFrame, name: str, *prefixes: str) -> DataFrame:
    """Drop rows where the column starts with any of the prefixes. Nulls are kept."""
    return rows.filter(isnull(name) | ~_starts_with(name, prefixes))


def exclude_contains(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Drop rows where the column is null or contains ``text``."""
    return rows.filter(~col(name).contains(text))


def exclude_equal(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Drop rows where the column equals ``value``. Nulls are kept."""
    return rows.filter(~col(name).eqNullSafe(value))


def keep_in(rows: DataFrame, name: str, values: Iterable[str]) -> DataFrame:
    """Keep only rows where the column is in ``values``. Nulls are dropped."""
    return rows.filter(col(name).isin(*values))


def audit_missing(
    rows: DataFrame, name: str, measure: str, threshold: int, columns: Iterable[str]
) -> DataFrame:
    """Select ``columns`` from rows where column ``name`` is null and ``measure`` is strictly above the threshold."""
    return rows.filter(isnull(name) & (col(measure) > threshold)).select(*columns)


def _starts_with(name: str, prefixes: Iterable[str]) -> Column:
    column = col(name)
    return reduce(or_, (column.startswith(prefix) for prefix in prefixes))
