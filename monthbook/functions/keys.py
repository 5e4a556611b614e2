"""String expressions for building lookup keys and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substr, translate, when

from monthbook.functions import ColumnOrName, as_column

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def concat_key_lenient(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two values as the price list does: a null first part becomes ``nan``, a null second is omitted."""
    return concat(coalesce(first, lit("nan")), coalesce(second, lit("")))


def concat_key_strict(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two values, returning null if either is null."""
    return concat(first, second)


def strip_namespace(identifier: ColumnOrName, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, if it matches exactly."""
    identifier = as_column(identifier)
    return when(
        identifier.startswith(prefix), substr(identifier, lit(len(prefix) + 1))
    ).otherwise(identifier)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ASCII_UPPER, ASCII_UPPER.lower())
