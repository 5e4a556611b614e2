"""Check that ingestion and validation move little more data than the source files contain."""

from __future__ import annotations

import pyarrow.parquet as pq
from monthbook.sources.versions import count_differences
from tests.support import to_multiset, get_physical_plan

ROW_SCHEMA = "fiscal_period int, partner string, url string"


def test_count_differences_detects_duplicates_swapped_nulls_and_missing_months(frame):
    common_rows = [(1, "a", None), (1, "a", None), (2, "b", "c")]
    current_df = frame(
        ROW_SCHEMA,
        *common_rows,
        (2, "b", "c"),
        (3, None, "d"),
        (4, "e", "e"),
        (None, "g", "g"),
    )
    original_df = frame(ROW_SCHEMA, *common_rows, (3, "d", None), (5, "f", "f"))
    expected = [(1, 2, 0), (2, 2, 1), (3, 1, 2), (4, 1, 1), (5, None, 1), (None, 1, 1)]
    assert to_multiset(count_differences(current_df, original_df)) == to_multiset(
        expected
    )


def test_rows_of_identical_months_are_not_shuffled(spark):
    df = spark.range(100).selectExpr(
        "int(id % 2) AS fiscal_period", "string(id) AS url"
    )
    counts_df = count_differences(df, df)
    assert "url" not in get_physical_plan(counts_df)
    assert to_multiset(counts_df) == to_multiset([(0, 50, 0), (1, 50, 0)])
