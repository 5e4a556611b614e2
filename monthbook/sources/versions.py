"""Detect which months of a source changed since they were loaded, and reconcile two copies of a source."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, lit, xxhash64

from monthbook.operators.columns import quoted
from monthbook.operators.joins import join_matching_nulls
from monthbook.periods import PERIOD, Months
from monthbook.session import materialize

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


class Version(NamedTuple):
    """Digests of a month's file metadata and row content."""

    files: str
    content: str


def digest(*columns: str) -> Column:
    """Build an aggregate checksum that depends on the values and row count, but not on row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20,0)")))


def compute_month_versions(
    read_months: Callable[[Months], DataFrame],
    columns: Sequence[str],
    months: Months,
    known_versions: Mapping[int, Version],
) -> dict[int, Version]:
    """Compute the version of each requested month that has rows. ``read_months`` must read directly from files.

    A month whose file metadata matches ``known_versions`` is unchanged, so its ``columns`` are not scanned.
    """
    unchanged = {}
    if known_versions:
        file_digests = dict(
            read_months(months)
            .groupBy(PERIOD)
            .agg(digest(*_FILE_METADATA_COLUMNS))
            .collect()
        )
        unchanged = {
            period: version
            for period, version in known_versions.items()
            if version.files == file_digests.get(period)
        }
        if len(unchanged) == len(file_digests):
            return unchanged
        months = Months.only(*file_digests.keys() - unchanged.keys())
    recomputed = (
        read_months(months)
        .groupBy(PERIOD)
        .agg(digest(*_FILE_METADATA_COLUMNS), digest(*map(quoted, columns)))
        .collect()
    )
    return unchanged | {period: Version(*digests) for period, *digests in recomputed}


def count_differences(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count the rows in ``actual_df`` (``row_count``) and on only one side (``differing_rows``) for each period.

    Both inputs must have the same columns in the same order. Duplicates are counted, the comparison is null-safe, and
    ``row_count`` is null for periods found only in ``expected_df``. Only months whose :func:`digest` differs are
    shuffled for a row-level comparison.
    """
    columns = list(map(quoted, actual_df.columns))
    combined_df = actual_df.withColumn("_side", lit(1)).union(
        expected_df.withColumn("_side", lit(-1))
    )
    digests_df = combined_df.groupBy(PERIOD, "_side").agg(
        count("*").alias("rows"), digest(*columns).alias("digest")
    )
    summary_df = materialize(
        digests_df.groupBy(PERIOD).agg(
            expr("sum(rows) FILTER (WHERE _side = 1) AS row_count"),
            expr("count(*) = 1 OR min(digest) != max(digest) AS differs"),
        )
    )
    # Safe to collect: there is at most one row per month.
    period_filters = [
        col(PERIOD).eqNullSafe(row[PERIOD])
        for row in summary_df.filter("differs").collect()
    ]
    candidates_df = combined_df.filter(reduce(operator.or_, period_filters, lit(False)))
    diff_df = candidates_df.groupBy(*columns).agg(
        F.abs(F.sum("_side")).alias("_surplus")
    )
    diff_df = diff_df.groupBy(PERIOD).agg(F.sum("_surplus").alias("_surplus"))
    counts_df = join_matching_nulls(summary_df, diff_df, [PERIOD], "left")
    return counts_df.selectExpr(
        PERIOD, "row_count", "coalesce(_surplus, 0) AS differing_rows"
    )
