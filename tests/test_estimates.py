"""Compare approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from monthbook.analytics import estimates
from monthbook.statements import render_statement
from tests.support import connect_duckdb, make_feed_row, sample_data_dir, values


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return (
        sample_data_dir("0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir)
        .sql(render_statement("exact_content_reach"))
        .fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in values(estimates.approx_content_reach(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key] == (
            row_count,
            *(pytest.approx(n, rel=0.05, abs=2 if n else 0) for n in distinct_counts),
        )


def test_reach_sketches_update_incrementally(inputs_of, outputs):
    for month, partners in (("2023-06", ["a", ""]), ("2023-07", ["a", "b", None])):
        df = inputs_of(
            inline_fact=[make_feed_row(month, "ar", partner=name) for name in partners]
        )["inline_fact"]
        sketches = estimates.store_reach_sketches(df, outputs)
    reach = dict(values(estimates.estimate_reach(sketches.read()), "span", "partners"))
    assert reach == {202312: 2, 202401: 2, 2023: 2, 2024: 2, 0: 3}


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir)
        .sql(render_statement("sorted_traffic"))
        .fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in values(estimates.approx_traffic_quantiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, traffic in exact.items():
        row_count, over_threshold, *quantiles = estimated[key]
        assert (row_count, over_threshold) == (
            len(traffic),
            sum(value > 1000 for value in traffic),
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(traffic, value)
            high_rank = bisect_right(traffic, value)
            assert (
                low_rank < high_rank
                and low_rank / row_count <= probability + 0.002
                and high_rank / row_count >= probability - 0.002
            )
