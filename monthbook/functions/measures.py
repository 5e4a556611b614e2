"""Column expressions for currency, sums and rates. Monetary values are decimals, so totals are exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    translate,
    try_divide,
    try_multiply,
    when,
)

from monthbook.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def is_price(text: ColumnOrName) -> Column:
    """Check whether a string is an unsigned number with at most two decimal places, ignoring ``$`` and commas."""
    return translate(text, "$,", "").rlike(r"^[0-9]+(\.[0-9]{1,2})?\z")


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a price such as ``$1,299.99`` as a decimal, returning null for invalid values such as ``TBD``."""
    return when(is_price(text), translate(text, "$,", "").try_cast(MONEY_TYPE))


def line_revenue(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by unit price, returning null rather than 0 if either is null."""
    return try_multiply(quantity, unit_price).cast(MONEY_TYPE)


def value_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the value if the condition is true, otherwise null."""
    return when(condition, as_column(value))


def total(measure: ColumnOrName) -> Column:
    """Sum a measure, treating nulls as 0."""
    return coalesce(F.sum(measure), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
