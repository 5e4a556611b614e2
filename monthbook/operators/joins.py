"""Join helpers that tolerate skewed keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle. An
aggregate joined on its grouping keys is not reshuffled, but the null-safe join keys used here force that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def without_keys(totals: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``totals``, already aggregated by ``keys``, that have no match in ``known``.

    Uses a left join and filter because Spark would push an anti join below the aggregate, where keys are still skewed.
    """
    known_keys = known.select(*keys, lit(True).alias("_known"))
    return (
        totals.join(known_keys, list(keys), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window function would send a whole group to one task. Here groups are partially aggregated before the shuffle, and
    the join can be split regardless of group size.
    """
    return join_matching_nulls(df, df.groupBy(*keys).agg(*aggregates), keys, "left")
