"""Tests for data quality checks against hand-computed results, and for analytics on published histories."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from monthbook.analytics.commerce import partner_region_revenue
from monthbook.cli import discover_jobs
from monthbook.jobs.monthly import run_month
from monthbook.plans import catalog
from monthbook.quality import baselines, landing, lookups
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.statements import render_statement
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_feed_row,
    make_landing_lines,
    make_legacy_lines,
    values,
)

JOBS_WITH_PUBLISHED_DIR = {
    name: job
    for name, job in discover_jobs().items()
    if "published_dir" in inspect.signature(job).parameters
}


def test_volume_check_flags_missing_low_and_high_months(spark, tables):
    row_counts = {"2023-04": 10, "2023-05": 12, "2023-07": 4, "2023-08": 20}
    gated_rows = [
        make_feed_row(month, "gated")
        for month, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    result_df = baselines.feed_volume_check(
        spark, tables(campaign_fact=[*gated_rows, make_feed_row("2023-06", "trend")])
    )
    verdicts = values(
        result_df.filter("extract = 'gated.tsv'").orderBy("fiscal_period"),
        "usual_rows",
        "verdict",
    )
    assert verdicts == [
        (None, "no_baseline"),
        (10, "usual"),
        (11, "missing"),
        (11, "low"),
        (10, "high"),
    ]


def test_volume_check_covers_file_feeds_and_months_without_data(spark, tables):
    landing_lines = [
        line
        for n in (10, 12)
        for line in make_landing_lines(n, f"{n}-2023/publisher.tsv", "partner", "Acme")
    ]
    result_df = baselines.feed_volume_check(
        spark, tables(drop_lines=landing_lines)
    ).filter("extract = 'publisher.tsv'")
    assert values(result_df.orderBy("fiscal_period"), "verdict") == [
        "no_baseline",
        "missing",
        "usual",
    ]


def test_null_check_flags_newly_null_but_not_always_null_columns(spark, tables):
    data_dir = tables(
        campaign_fact=[
            make_feed_row("2023-06", "gated", download=1),
            make_feed_row("2023-07", "gated"),
        ]
    )
    flagged_df = baselines.feed_null_check(spark, data_dir).filter("stands_out")
    assert values(flagged_df, "fiscal_period", "column_name") == [(202401, "download")]


def test_redelivery_diff_matches_columns_by_name(spark, tables):
    data_dir = tables(
        drop_lines=[
            *make_landing_lines(1, "1-2025/a.tsv", "x\ty", "first\tdelivery"),
            *make_landing_lines(
                2, "1-2025/a.tsv", "x\ty", "1\t2", "1\t2", "3\t4", delivery=2
            ),
            *make_landing_lines(
                3, "1-2025/a.tsv", "y\tnote\tx", '"2"\tNA\t1', "5\t\t3", delivery=4
            ),
            *make_landing_lines(4, "2-2025/a.tsv", "x", "never corrected"),
        ]
    )
    assert values(landing.redelivery_differences(spark, data_dir)) == [
        (202501, "a.tsv", 4, 2, 1, 1, 2)
    ]


def test_product_matching_ignores_case_spaces_and_leading_zeros(spark, tables):
    data_dir = tables(
        logo_fact=[
            make_feed_row("2022-07", "os", pn=pn)
            for pn in ("ab-1 ", "7", "007", "70", "0")
        ],
        product_map=[{"pn": pn} for pn in ("AB-1", "007", "07", "07", "")],
    )
    suggestions = to_multiset(
        lookups.suggest_product_mappings(spark, data_dir),
        "pn",
        "suggestion",
        "candidates",
    )
    assert suggestions == to_multiset([("ab-1 ", "AB-1", 1), ("7", "007", 2)])


def test_value_is_stale_only_if_lookup_now_returns_different_values(spark, tables):
    lines = (
        "Partner (Pre-aggregated),Partner Type",
        "Acme,Retailer",
        "Acme,Unmapped",
        "Gone,Retailer",
    )
    data_dir = tables(
        master_lines=make_legacy_lines(1, "ecomm_raw.csv", *lines),
        partner_map=[
            {"partner": "Acme", "partner_type": partner_type}
            for partner_type in ("Retailer", "Reseller")
        ],
    )
    stale_values = values(
        lookups.stale_lookup_values(spark, data_dir),
        "lookup_key",
        "stored_value",
        "present_value",
    )
    assert stale_values == [("Acme", "Unmapped", "Reseller")]


def test_null_token_or_default_matching_current_lookup_is_not_stale(spark, tables):
    lines = (
        "Partner (Pre-aggregated),Partner Type,User Country,Region",
        "Acme,Unmapped,Puerto Rico,NA",
    )
    data_dir = tables(
        master_lines=make_legacy_lines(1, "ecomm_raw.csv", *lines),
        partner_map=[
            {"partner": "Acme", "partner_type": partner_type}
            for partner_type in ("Retailer", None)
        ],
        geo_map=[{"country_name": "Puerto Rico", "sales_region": "NA"}],
    )
    assert values(lookups.stale_lookup_values(spark, data_dir)) == []


def test_similar_file_names_do_not_collide_in_quarantine(spark, tables, outputs):
    # The lines containing only a quote are intentionally malformed.
    file_names = ["é.tsv", "ü.tsv", "_.tsv", "x" * 200 + "1", "x" * 200 + "2"]
    landing_lines = [
        line
        for n, name in enumerate(file_names)
        for line in make_landing_lines(n, f"1-2025/{name}", "a", '"')
    ]
    landing.quarantine_bad_lines(
        spark, tables(drop_lines=landing_lines), outputs.folder
    )
    assert len(
        set(values(spark.read.parquet(outputs.path("quarantine")), "file"))
    ) == len(file_names)


@pytest.fixture(scope="module")
def published_dir(spark, awkward_dir) -> str:
    outputs = Outputs(spark)
    reports = {
        name: [report]
        for name, report in catalog.REPORTS.items()
        if report.feed in catalog.TABLE_FEEDS
    }
    run_month(Inputs(spark, awkward_dir), outputs, date(2024, 9, 5), reports)
    return outputs.folder


@pytest.mark.parametrize("name", JOBS_WITH_PUBLISHED_DIR)
def test_published_histories_give_same_results_without_source_feeds(
    spark, awkward_dir, empty_dir, published_dir, name
):
    expected = connect_duckdb(awkward_dir).sql(render_statement(name)).fetchall()
    assert to_multiset(
        JOBS_WITH_PUBLISHED_DIR[name](spark, empty_dir, published_dir)
    ) == to_multiset(expected)


def test_unpublished_report_raises_lookup_error(spark, empty_dir, outputs):
    with pytest.raises(LookupError, match="ecommerce has not been published"):
        partner_region_revenue(spark, empty_dir, outputs.folder)
