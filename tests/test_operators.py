from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthbook.operators import columns, filters, lookups
from monthbook.operators import values as corrections
from monthbook.operators.history import append_history, dedup_keep_first, fill_grid
from monthbook.operators.joins import with_group_aggregates
from tests import support
from tests.support import to_multiset, values

keyed_rows = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A", "a "]), st.integers(0, 3)),
    max_size=12,
)
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def test_column_operators_apply_layout_and_report_all_missing_columns(frame):
    df = frame("a int, `b.c` int", (1, 2))
    assert values(columns.select_layout(df, ["b.c", "a"])) == [(2, 1)]
    assert values(columns.cast_to_schema(df, {"z": "int", "a": "string"})) == [
        (None, "1")
    ]
    assert columns.drop_columns(df, "a").columns == ["b.c"]
    with pytest.raises(columns.MissingColumnsError, match="A, z"):
        columns.select_layout(df, ["A", "a", "z"])
    with pytest.raises(columns.MissingColumnsError):
        columns.drop_columns(df, "z")


def test_rename_columns_is_simultaneous_and_case_sensitive(frame):
    df = frame("product int, model int, pn int", (1, 2, 3))
    renamed_df = columns.rename_columns(
        df, {"product": "category", "model": "product", "PN": "other"}
    )
    assert renamed_df.first().asDict() == {"category": 1, "product": 2, "pn": 3}


def test_distinguishes_column_names_that_differ_only_in_case(frame):
    df = frame("model int, Model int, month int", (1, 2, 3))
    assert columns.drop_columns(df, "model").first().asDict() == {
        "Model": 2,
        "month": 3,
    }
    with pytest.raises(ValueError, match="month and Month differ only in case"):
        columns.add_constants(df, Month="x")


def test_override_by_key_handles_many_overrides_without_fanout(frame):
    df = frame("id string, name string", ("9999", None), ("x", "kept"), (None, "no id"))
    overrides_dict = {
        str(number): {"name": f"name {number}"} for number in range(10_000)
    }
    overrides_df = frame(
        "id string, name string",
        ("9999", "name 9999"),
        ("9999", "another"),
        ("x", None),
        (None, "never"),
    )
    for overrides in (overrides_dict, overrides_df):
        assert to_multiset(
            corrections.override_by_key(df, "id", overrides), "name"
        ) == to_multiset(["name 9999", "kept", "no id"])
    assert to_multiset(corrections.override_by_key(df, "id", {})) == to_multiset(df)


def test_adding_columns(frame):
    df = (
        frame("fiscal_period int, fiscal_year int, model string", (202306, 1999, "raw"))
        .transform(columns.stamp_period, "fiscal_year", "month_label")
        .transform(columns.copy_column, "model", "feed_model")
        .transform(columns.blank_columns, "model")
        .transform(columns.add_constants, submits=0)
        .transform(columns.insert_at, 1, "second", lit("x"))
    )
    assert values(df) == [(202306, "x", 2023, "", "06-Dec", "raw", 0)]
    with pytest.raises(ValueError, match="already exists"):
        columns.insert_at(df, 0, "model", lit(1))


@pytest.mark.parametrize(
    ("step", "arguments", "kept"),
    [
        (filters.drop_null, [], ["", "1Way", "1way", " 1W", "a.b"]),
        (filters.exclude_prefix, ["1W", "a"], ["", "1way", " 1W"]),
        (filters.exclude_prefix_keep_null, ["1W", "a"], [None, "", "1way", " 1W"]),
        (filters.exclude_contains, ["."], ["", "1Way", "1way", " 1W"]),
        (filters.exclude_equal, ["1Way"], [None, "", "1way", " 1W", "a.b"]),
        (filters.keep_in, [["1way", ""]], ["", "1way"]),
    ],
)
def test_filter_matching_and_null_handling(frame, step, arguments, kept):
    assert (
        values(
            step(
                frame("name string", None, "", "1Way", "1way", " 1W", "a.b"),
                "name",
                *arguments,
            )
        )
        == kept
    )


def test_audit_threshold_is_exclusive_and_applied_per_row(frame):
    df = frame(
        "name string, count int",
        (None, 1000),
        (None, 1001),
        (None, 1001),
        (None, None),
        ("", 5000),
    )
    assert values(filters.audit_missing(df, "name", "count", 1000, ["count"])) == [
        1001,
        1001,
    ]


@pytest.mark.parametrize(
    ("correct", "expected"),
    [
        (
            lambda df: corrections.override_by_key(df, "b", {"new": {"a": "patched"}}),
            ["patched", None, "kept"],
        ),
        (
            lambda df: corrections.override_when(df, "a", col("b") == "xxx", "forced"),
            ["old", "forced", "kept"],
        ),
        (
            lambda df: corrections.fill_default(df, a="Unmapped"),
            ["old", "Unmapped", "kept"],
        ),
        (lambda df: corrections.fill_from_column(df, "a", "b"), ["old", "xxx", "kept"]),
        (
            lambda df: corrections.recode_values(df, "a", {"old": "kept", "kept": "x"}),
            ["kept", None, "x"],
        ),
        (
            lambda df: corrections.prefer_mapped(df, "a", "b", "xxx"),
            ["new", None, "kept"],
        ),
    ],
)
def test_corrections(frame, correct, expected):
    assert (
        values(
            correct(
                frame(
                    "a string, b string", ("old", "new"), (None, "xxx"), ("kept", None)
                )
            ),
            "a",
        )
        == expected
    )


@few_examples
@given(keyed_rows, keyed_rows)
def test_lookup_join_is_null_safe_left_join(spark, feed_rows, lookup_rows):
    feed_df = support.make_df(spark, "key string, n int", feed_rows)
    lookup_df = support.make_df(spark, "id string, value int", lookup_rows)
    expected = [
        (key, n, value)
        for key, n in feed_rows
        for value in [v for lookup_key, v in lookup_rows if lookup_key == key] or [None]
    ]
    assert to_multiset(
        lookups.lookup_join(feed_df, lookup_df, "key", "id", "value")
    ) == to_multiset(expected)


def test_lookup_raises_on_column_name_collision(frame):
    df = frame("pn string, model string", ("1", "raw"))
    with pytest.raises(ValueError, match="already have the columns model"):
        lookups.enrich_product(df, df, "model")


def test_append_history_unions_by_name_without_data_loss(frame):
    appended_df = append_history(
        frame("b int, a int", (1, 2), (1, 2)), frame("c int, a string", (3, "n/a"))
    )
    assert appended_df.columns == ["b", "a", "c"]
    assert values(appended_df) == [(1, "2", None), (1, "2", None), (None, "n/a", 3)]


@few_examples
@given(keyed_rows, st.integers(1, 4))
def test_dedup_keeps_first_row_per_key_regardless_of_partitioning(
    spark, rows, num_partitions
):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = support.make_df(
        spark, "place int, key string, n int", indexed_rows
    ).repartition(num_partitions)
    assert to_multiset(dedup_keep_first(df, ["key"], ["place"])) == to_multiset(
        {row[1]: row for row in reversed(indexed_rows)}.values()
    )


def test_group_aggregates_treat_null_key_as_separate_group(frame):
    df = frame("key string, n int", (None, 1), (None, 2), ("", 4))
    totals_df = with_group_aggregates(df, ["key"], F.sum("n").alias("sum"))
    assert to_multiset(totals_df) == to_multiset(
        [(None, 1, 3), (None, 2, 3), ("", 4, 4)]
    )


def test_fill_grid_returns_every_expected_key_for_every_month(frame):
    df = frame(
        "key string, fiscal_period int, n int", ("a", 202301, 1), ("stray", 202302, 2)
    )
    expected = [
        ("a", 202301, 1),
        ("b", 202301, None),
        ("a", 202302, None),
        ("b", 202302, None),
    ]
    assert to_multiset(fill_grid(df, "key", ["a", "b"])) == to_multiset(expected)
