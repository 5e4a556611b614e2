"""Row-level value corrections: overrides, null filling and recoding."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when


def override_by_key(
    rows: DataFrame, join_key: str, patches: DataFrame | Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Override column values with the patch for each key, even where the row already has a value.

    Patches are applied with a join, so there may be any number of them. In a patch DataFrame, nulls are ignored and
    multiple values for the same key and column resolve to the maximum, so the join never duplicates rows.
    """
    if isinstance(patches, Mapping):
        columns = sorted(
            {name for attributes in patches.values() for name in attributes}
        )
        records = [
            {**attributes, join_key: key_value}
            for key_value, attributes in patches.items()
        ]
        schema = pa.schema((name, pa.string()) for name in (join_key, *columns))
        patch_df = rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, schema)
        )
    else:
        columns = [name for name in patches.columns if name != join_key]
        patch_df = patches.groupBy(join_key).agg(*map(F.max, columns))
    aliases = {name: f"_forced_{name}" for name in columns}
    joined_df = rows.join(
        patch_df.toDF("_patched_key", *aliases.values()),
        col(join_key) == col("_patched_key"),
        "left",
    )
    patched_df = joined_df.withColumns(
        {name: coalesce(aliases[name], name) for name in columns}
    )
    return patched_df.drop("_patched_key", *aliases.values())


def override_when(
    rows: DataFrame, name: str, condition: Column, value: str
) -> DataFrame:
    """Set a column to ``value`` where the condition is true."""
    return rows.withColumn(name, when(condition, value).otherwise(col(name)))


def fill_default(rows: DataFrame, **defaults: str) -> DataFrame:
    """Fill nulls with a per-column default."""
    return rows.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def fill_from_column(rows: DataFrame, name: str, fallback: str) -> DataFrame:
    """Fill nulls with the value of the ``fallback`` column."""
    return rows.withColumn(name, coalesce(name, fallback))


def recode_values(rows: DataFrame, name: str, aliases: Mapping[str, str]) -> DataFrame:
    """Replace values that exactly match an alias with their canonical spelling."""
    return rows.replace(dict(aliases), subset=[name]) if aliases else rows


def prefer_mapped(rows: DataFrame, name: str, mapped: str, sentinel: str) -> DataFrame:
    """Overwrite a column with the ``mapped`` column's value, unless that is null or the missing-value sentinel."""
    return rows.withColumn(name, coalesce(nullif(mapped, lit(sentinel)), name))
