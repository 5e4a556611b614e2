"""Helpers for month labels such as ``01-Jul``, which spreadsheets convert to dates unless they are escaped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    length,
    lit,
    nullifzero,
    replace,
    substring_index,
    when,
)

from monthbook.functions import ColumnOrName, as_column
from monthbook.functions.fiscal import MONTH_LABELS


def guard_formula(label: ColumnOrName) -> Column:
    """Escape a label by wrapping it in a text formula: ``="01-Jul"``."""
    return concat(lit('="'), label, lit('"'))


def guard_apostrophe(label: ColumnOrName) -> Column:
    """Mark a label as text with a leading apostrophe."""
    return concat(lit("'"), label)


def unguard(label: ColumnOrName) -> Column:
    """Remove all levels of formula escaping, preserving apostrophes."""
    return replace(replace(label, lit("=")), lit('"'))


def pad_label(label: ColumnOrName) -> Column:
    """Prepend one zero to labels under six characters, restoring the zero that spreadsheets strip from ``01-Jul``."""
    label = as_column(label)
    return when(length(label) < 6, concat(lit("0"), label)).otherwise(label)


def repair_label(label: ColumnOrName) -> Column:
    """Zero-pad a label and normalize it to exactly one level of formula escaping."""
    return guard_formula(pad_label(unguard(label)))


def split_label(label: ColumnOrName) -> tuple[Column, Column]:
    """Split an unescaped label into two strings, e.g. ``01`` and ``Jul``."""
    return substring_index(label, "-", 1), substring_index(label, "-", -1)


def month_of_label(label: ColumnOrName) -> Column:
    """Return a label's fiscal month, or null if the label is invalid. Escaping and zero-padding are optional."""
    normalized_label = pad_label(replace(unguard(label), lit("'")))
    return nullifzero(find_in_set(normalized_label, lit(",".join(MONTH_LABELS))))
