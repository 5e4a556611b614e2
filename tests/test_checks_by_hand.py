"""Data quality checks for deliveries, lookups and legacy history files, on synthetic data with hand-computed results.

A line containing only a quote character is intentionally malformed.
"""

from __future__ import annotations

from decimal import Decimal

from monthbook.jobs.repairs import repair_old_calendar_years
from monthbook.quality import audits, landing, lookups, old_files, reconciliation
from tests.support import (
    to_multiset,
    make_feed_row,
    make_landing_lines,
    make_legacy_lines,
    values,
)


def make_cart_row(month: str = "2022-07", **overrides) -> dict:
    return make_feed_row(month, partner="Acme", program="Core") | overrides


def test_files_are_routed_by_exact_folder_and_name(spark, tables):
    data_dir = tables(
        drop_lines=[
            *make_landing_lines(1, "10-2024/ecomm.tsv", "h", "a", "b"),
            *make_landing_lines(2, "10-2024/ecomm.tsv", "h", '"', "", delivery=2),
            *make_landing_lines(3, "10-2024/ecomm.tsv", "h", delivery=2),
            *make_landing_lines(4, "10-2024/Ecomm.tsv", "h"),
            *make_landing_lines(5, "10-2024/product_finder.tsv", "h"),
            *make_landing_lines(6, "10-2024/campaign_partner.tsv", "h"),
            *make_landing_lines(7, "01-2025/ecomm.tsv", "h"),
        ]
    )
    files = to_multiset(
        landing.route_drop_files(spark, data_dir).drop(
            "folder", "file_name", "landed_at"
        )
    )
    unrouted = [
        (202410, "unknown"),
        (202410, "dormant"),
        (202410, "no_job"),
        (None, "bad_folder"),
    ]
    assert files == to_multiset(
        [(202410, "routed", 2, 2, 1, 2), *((*row, 1, 1, 0, 0) for row in unrouted)]
    )


def test_feed_is_missing_if_absent_or_latest_delivery_is_empty(spark, tables):
    data_dir = tables(
        drop_lines=[
            *make_landing_lines(1, "9-2024/ecomm.tsv", "h", '"'),
            *make_landing_lines(2, "10-2024/ecomm.tsv", "h", "a"),
            *make_landing_lines(3, "10-2024/ecomm.tsv", "h", delivery=2),
            *make_landing_lines(4, "1-2025/stray.tsv", "h"),
            *make_landing_lines(5, "01-2025/ecomm.tsv", "h", "a"),
        ]
    )
    missing_df = landing.missing_feeds(spark, data_dir)
    expected = [
        (202410, "ecomm.tsv", "empty", 202409),
        (202501, "ecomm.tsv", "absent", 202409),
    ]
    assert (
        to_multiset(missing_df.filter("file_name = 'ecomm.tsv'"))
        == to_multiset(expected)
        and missing_df.count() == 2 + 3 * 8
    )


def test_header_validation_matches_exact_names_in_any_order(spark, tables):
    headers = ["Url\tx\tpartner\tpn\tpn", "URL\tpartner", '"pn\tpartner\tUrl']
    lines = [
        line
        for n, header in enumerate(headers)
        for line in make_landing_lines(n, "1-2025/ar_url.tsv", header)
    ]
    result_df = landing.validate_feed_headers(spark, tables(drop_lines=lines)).orderBy(
        "file_id"
    )
    expected = [(5, "", True), (2, "Url,pn", False), (0, "Url,partner,pn", False)]
    assert values(result_df, "column_count", "missing_columns", "accepted") == expected


def test_schema_drift_orders_columns_by_first_appearance(spark, tables):
    data_dir = tables(
        master_lines=make_legacy_lines(1, "publisher_raw.csv", "year,pn"),
        drop_lines=[
            *make_landing_lines(1, "1-2025/publisher.tsv", "replaced"),
            *make_landing_lines(2, "1-2025/publisher.tsv", "Year\t\tpn", delivery=2),
            *make_landing_lines(3, "2-2025/publisher.tsv", '"'),
        ],
    )
    columns = values(
        landing.history_schema_drift(spark, data_dir)
        .drop("feed")
        .orderBy("layout_position")
    )
    assert columns == [
        ("year", 1, 0, 0, 1, True),
        ("pn", 2, 0, 202501, 0, False),
        ("Year", 3, 202501, 202501, 1, True),
    ]


def test_legacy_file_audit_assigns_first_matching_status(spark, tables):
    data_dir = tables(
        master_lines=[
            *make_legacy_lines(1, "ar_bi.csv", "a", "1", "1", "", "1,2"),
            *make_legacy_lines(2, "ar_raw.csv", "a", "1"),
            *make_legacy_lines(3, "ar_raw.csv", '"', "1"),
            *make_legacy_lines(4, "os_raw.csv", "a", '"'),
            *make_legacy_lines(5, "product_finder_raw.csv", "lost", "1")[1:],
        ]
    )
    files = {
        name: rest
        for name, *rest in values(old_files.audit_master_files(spark, data_dir))
    }
    assert files.pop("ar_bi.csv") == ["present", 1, 0, 2, 1] and files.pop(
        "ar_raw.csv"
    ) == ["unreadable", 2, 1, 1, 1]
    assert files.pop("os_raw.csv") == ["empty", 1, 0, 0, 1]
    assert files.pop("product_finder_raw.csv") == ["unclaimed", 1, 1, 0, 1]
    assert list(files.values()) == [["absent", 0, 0, 0, 0]] * 26


def test_duplicate_null_lookup_keys_cause_fanout(spark, tables):
    feed_impressions = [("inline", 5), ("inline", None), ("ar", 9)]
    data_dir = tables(
        inline_fact=[
            make_feed_row("2022-07", feed, impressions=count)
            for feed, count in feed_impressions
        ],
        partner_map=[
            *({"partner_type": kind} for kind in ("A", None, None)),
            *[{"partner": "unused"}] * 2,
        ],
    )
    assert values(lookups.audit_lookup_fanout(spark, data_dir)) == [
        ("partner_map", None, 3, 2, 2, 4, 10)
    ]


def test_price_audit_flags_missing_duplicate_and_unparseable_prices_and_key_collisions(
    spark, tables
):
    products = [("a", "b"), ("ab", None), (None, "x"), ("r", ""), ("m", "")]
    prices = [("ab", "$1,299.9"), ("nanx", "1.999"), ("r", "1"), ("r", "1")]
    data_dir = tables(
        ecomm_fact=[
            *(
                make_cart_row(level_1=a, level_2=b, add_to_cart_qty=2)
                for a, b in products
            ),
            make_cart_row(add_to_cart_qty=0),
        ],
        code_maps=[
            {"map_name": "price", "map_key": key, "price": price}
            for key, price in prices
        ],
    )
    findings = to_multiset(
        lookups.audit_prices(spark, data_dir),
        "concat_key",
        "price_rows",
        "finding",
        "key_collision",
    )
    expected_issues = [
        ("nanx", 1, "unreadable", False),
        ("r", 2, "repeated", False),
        ("m", 0, "missing", False),
    ]
    assert findings == to_multiset([("ab", 1, "ok", True)] * 2 + expected_issues)


def test_unmapped_keys_rank_by_traffic_and_then_by_code_point(spark, tables):
    names = ["acme", "Zed", "Acme", "b", None]
    data_dir = tables(
        inline_fact=[
            make_feed_row("2022-07", "ar", partner=name, impressions=1)
            for name in names
        ],
        logo_fact=[make_feed_row("2022-09", "os", partner="b", impression=1)],
        partner_map=[{"partner": "Acme"}],
    )
    keys = values(
        lookups.unmapped_keys(spark, data_dir).orderBy("priority"),
        "lookup_key",
        "traffic",
        "last_period",
    )
    assert keys == [("b", 2, 202303), ("Zed", 1, 202301), ("acme", 1, 202301)]


def test_proposes_most_frequent_partner_name_per_subscriber(spark, tables):
    unnamed_rows = [
        make_cart_row(partner=None, subscriber_id=subscriber_id, logos_served=1001)
        for subscriber_id in ("s", "t", None, "f00d0001")
    ]
    data_dir = tables(
        ecomm_fact=[
            *unnamed_rows,
            make_cart_row("2023-01", subscriber_id="s", partner="a"),
        ],
        campaign_fact=[
            make_feed_row("2022-07", "trend", subscriber_id="s", partner="B"),
            make_feed_row("2022-07", "asset", subscriber_id="s", partner="a"),
        ],
    )
    expected = [("s", 1, 1001, 2, "B", 1), ("t", 1, 1001, 0, None, 0)]
    assert to_multiset(audits.recover_partner_names(spark, data_dir)) == to_multiset(
        expected
    )


def test_row_balance_counts_each_row_under_first_matching_outcome(spark, tables):
    dropped_rows = [
        make_cart_row(partner=name, program=None)
        for name in (None, "1Way", "Dev Sandbox 2", "1way")
    ]
    data_dir = tables(
        ecomm_fact=[
            *dropped_rows,
            make_cart_row(program="x PLEASE_CHECK"),
            make_cart_row(),
            make_cart_row(partner="1W", subscriber_id="f00d0001"),
        ],
        partner_map=[{"partner": "Acme"}] * 3,
    )
    assert values(reconciliation.ecommerce_row_balance(spark, data_dir)) == [
        (202301, 7, 1, 1, 1, 1, 1, 1, 2, 2, 4)
    ]


def test_month_is_double_loaded_only_if_every_row_is_duplicated(spark, tables):
    july = ["FY22,1-Jul,7", "FY22,1-Jul,7.0", *["FY22,1-Jul,"] * 3]
    august = [*["FY22,2-Aug,1"] * 2, "FY22,2-Aug,2"]
    data_dir = tables(
        master_lines=make_legacy_lines(
            1, "ecomm_raw.csv", "Fiscal Year,Month,Logos Served", *july, *august, "x"
        )
    )
    expected = [(0, 1, 1, 1, False), (202201, 5, 2, 2, True), (202202, 3, 2, 1, False)]
    assert to_multiset(
        reconciliation.find_double_loaded_months(spark, data_dir)
    ) == to_multiset(expected)


def test_reconciles_master_and_dashboard_revenue_to_the_cent(spark, tables):
    master = "Month,Total Revenue", '"=""01-Jul""",1.005', "2-Aug,1", "09,1"
    dashboard = "Month_text,Total Revenue", "Jul,1.01", "Aug,TBD", "Oct,1"
    data_dir = tables(
        master_lines=make_legacy_lines(1, "ecomm_raw.csv", *master)
        + make_legacy_lines(2, "ecomm_bi.csv", *dashboard)
    )
    months = to_multiset(
        reconciliation.reconcile_master_with_bi(spark, data_dir),
        "month_text",
        "bi_revenue",
        "verdict",
    )
    unmatched = [(None, 0, "master_only"), ("Oct", 1, "bi_only")]
    assert months == to_multiset(
        [("Jul", Decimal("1.01"), "equal"), ("Aug", 0, "differs"), *unmatched]
    )


def test_repairs_calendar_year_only_if_fiscal_year_and_month_are_valid(spark, tables):
    lines = (
        "Fiscal Year,Month_num,Calander Year",
        "FY22,06,2020",
        "FY22,7.0,2022",
        "FY22,1,",
        "FY2022,1,5",
        "FY22,13,",
    )
    repaired_df = repair_old_calendar_years(
        spark, tables(master_lines=make_legacy_lines(1, "ecomm_bi.csv", *lines))
    )
    expected = [(2021, True), (2022, False), (2021, True), (5, False), (None, False)]
    assert (
        values(repaired_df.orderBy("line_no"), "calander_year", "changed") == expected
    )


def test_archive_running_totals_span_empty_months_and_year_boundaries(spark, tables):
    cart_rows = [
        make_cart_row("2023-05", logos_served=5),
        make_cart_row("2023-05"),
        make_cart_row("2023-07", logos_served=2),
    ]
    data_dir = tables(
        ecomm_fact=cart_rows, inline_fact=[make_feed_row("2023-06", "inline")]
    )
    totals_df = reconciliation.archive_control_totals(spark, data_dir)
    expected = [(202311, 2, 5, 2, 5), (202312, 0, 0, 2, 5), (202401, 1, 2, 3, 7)]
    assert (
        to_multiset(totals_df.filter("report = 'ecommerce'").drop("report"))
        == to_multiset(expected)
        and totals_df.count() == 12
    )
