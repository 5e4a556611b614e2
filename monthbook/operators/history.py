"""Union, gap-fill and deduplicate data across months."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
)
from pyspark.sql.types import StringType

from monthbook.functions import string_array_literal
from monthbook.operators.columns import quoted
from monthbook.periods import PERIOD


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch with the history by column name, keeping duplicates and filling missing columns with null.

    History columns come first, followed by new ones. A column that is a string on only one side is cast to string to
    avoid data loss.
    """
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in history.schema
    }
    string_casts = {
        field.name: col(quoted(field.name)).cast("string")
        for field in batch.schema
        if field.name in is_string
        and is_string[field.name] != isinstance(field.dataType, StringType)
    }
    if string_casts:
        history, batch = history.withColumns(string_casts), batch.withColumns(
            string_casts
        )
    return history.unionByName(batch, allowMissingColumns=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union multiple DataFrames using :func:`append_history`."""
    return reduce(append_history, dfs)


def fill_grid(months: DataFrame, key: str, expected: Sequence[str]) -> DataFrame:
    """Return one row per expected key for every period in the input, with nulls in the other columns of added rows.

    The input must be unique by ``key`` and period. Key cardinality must be low, since each period's keys are collected
    into a map.
    """
    value_struct = struct(
        *(name for name in months.columns if name not in (key, PERIOD))
    )
    return (
        months.groupBy(PERIOD)
        .agg(map_from_entries(collect_list(struct(key, value_struct))).alias("_by_key"))
        .withColumn(key, explode(string_array_literal(expected)))
        .withColumn("_figures", try_element_at("_by_key", key))
        .select(key, PERIOD, "_figures.*")
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by the ``order`` columns. Nulls compare as equal.

    Partial aggregation leaves one candidate per key in each task before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order)).alias("_first")
    columns = [
        quoted(name) if name in keys else f"_first.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(first_row).selectExpr(*columns)
