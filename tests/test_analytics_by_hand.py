"""Test the dashboard analytics on synthetic inputs against hand-calculated results."""

from __future__ import annotations

from monthbook.analytics import campaigns, commerce, content, partners
from tests.support import to_multiset, make_feed_row, values

PRICES = [{"map_name": "price", "map_key": "nan", "price": "$10"}]


def test_trend_lags_exactly_one_month_and_resets_ytd_in_july(spark, tables):
    monthly_impressions = {"2023-04": 10, "2023-06": 20, "2023-07": 0}
    common_fields = {"partner": "A", "click_through": 1, "buy_now": 2}
    rows = [
        make_feed_row(month, "trend", campaign_impressions=count, **common_fields)
        for month, count in monthly_impressions.items()
    ]
    trend_df = campaigns.campaign_monthly_trend(
        spark, tables(campaign_fact=rows)
    ).orderBy("fiscal_period")
    expected = [(2, 0.1, None, 10), (2, 0.05, None, 30), (2, None, 20, 0)]
    assert (
        values(
            trend_df, "leads", "click_rate", "previous_impressions", "ytd_impressions"
        )
        == expected
    )


def test_downloads_pivot_to_twelve_month_columns_per_channel(spark, tables):
    gated_rows = [
        make_feed_row(month, "gated", download=n)
        for month, n in [("2022-07", 1), ("2023-06", 2), ("2023-07", None)]
    ]
    data_dir = tables(
        campaign_fact=[
            *gated_rows,
            make_feed_row("2022-12", "asset", asset="x", event_count=4),
        ],
        campaign_topic_map=[{"asset": "x", "campaign_topic": "T"}] * 2,
    )
    assert to_multiset(
        campaigns.downloads_by_fiscal_month(spark, data_dir)
    ) == to_multiset(
        [
            ("gated", 2023, None, 1, *[0] * 10, 2, 3),
            ("gated", 2024, None, *[0] * 13),
            ("asset", 2023, "T", *[0] * 5, 8, *[0] * 6, 8),
        ]
    )


def test_rollup_sums_revenue_and_counts_distinct_partners(spark, tables):
    common_fields = {
        "partner": "A",
        "program": "P",
        "fiscal_year": "FY99",
        "add_to_cart_qty": 1,
    }
    cart_rows = [
        make_feed_row(month, **common_fields) for month in ("2022-09", "2022-10")
    ]
    rollup_df = commerce.revenue_fiscal_rollup(
        spark, tables(ecomm_fact=cart_rows, code_maps=PRICES)
    )
    quarter_rows = [
        (depth, 2023, quarter, 10, 1) for depth in (2, 3, 4) for quarter in (1, 2)
    ]
    expected = [(0, None, None, 20, 1), (1, 2023, None, 20, 1), *quarter_rows]
    assert to_multiset(
        rollup_df, "depth", "fiscal_year", "fiscal_quarter", "revenue", "partners"
    ) == to_multiset(expected)


def test_funnel_rates_are_ratios_of_sums(spark, tables):
    funnel_counts = [
        ("device", 10, 10, 1),
        ("device", 90, None, 4),
        ("console", 0, 0, 1),
        ("os", 5, 5, 5),
    ]
    rows = [
        make_feed_row("2022-07", feed, impression=a, view_details=b, add_to_cart=c)
        for feed, a, b, c in funnel_counts
    ]
    funnel = to_multiset(
        commerce.cart_funnel_by_program(spark, tables(logo_fact=rows)),
        "report",
        "detail_rate",
        "cart_rate",
    )
    assert funnel == to_multiset(
        [("device_recommendations", 0.1, 0.5), ("console", None, None)]
    )


def test_null_regions_match_across_years(spark, tables):
    monthly_impressions = {"2022-07": 10, "2022-08": 0, "2023-07": 15, "2023-08": 5}
    rows = [
        make_feed_row(month, "inline", impressions=count, interacted=3)
        for month, count in monthly_impressions.items()
    ]
    yoy_df = content.inline_year_over_year(spark, tables(inline_fact=rows)).orderBy(
        "fiscal_period"
    )
    expected = [(0.3, None, None), (None, None, None), (0.2, 10, 0.5), (0.6, 0, None)]
    assert (
        values(yoy_df, "engagement_rate", "last_year_impressions", "growth") == expected
    )


def test_widgets_are_counted_by_calendar_quarter(spark, tables):
    common_fields = {
        "partner": "A",
        "feed_year": 1999,
        "impressions": 500,
        "video_play": 1,
        "gallery_zoom": 3,
    }
    rows = [
        make_feed_row("2022-12", "review", access_country_name=country, **common_fields)
        for country in ("USA", "Canada", "Peru")
    ]
    mix_df = content.quarterly_review_widget_mix(spark, tables(inline_fact=rows))
    shares = to_multiset(
        mix_df, "calendar_year", "calendar_quarter", "uses_per_thousand", "widget_share"
    )
    assert shares == to_multiset(
        [
            (2022, "Q4", 2.0, 0.25),
            (2022, "Q4", 6.0, 0.75),
            *[(2022, "Q4", 0.0, 0.0)] * 6,
        ]
    )


def test_scorecard_distinguishes_missing_data_from_zero_traffic(spark, tables):
    data_dir = tables(
        ecomm_fact=[
            make_feed_row("2022-07", partner=name, program="P", add_to_cart_qty=1)
            for name in ("A", "A", "1W")
        ],
        inline_fact=[
            make_feed_row("2022-07", "inline", partner=name)
            for name in ("A", "A", "1W", None)
        ],
        code_maps=PRICES,
    )
    expected = [
        (202301, "A", 20, None, 0, None, 2),
        (202301, "1W", None, None, 0, None, 1),
    ]
    assert to_multiset(partners.partner_scorecard(spark, data_dir)) == to_multiset(
        expected
    )


def test_live_spans_cross_fiscal_years_and_split_on_inactive_months(spark, tables):
    monthly_impressions = [
        ("A", "2023-04", 1),
        ("A", "2023-05", 0),
        ("A", "2023-06", 2),
        ("A", "2023-07", 3),
        ("B", "2023-06", 4),
    ]
    rows = [
        make_feed_row(month, "ar", partner=name, impressions=count)
        for name, month, count in monthly_impressions
    ]
    assert to_multiset(
        partners.partner_live_spans(spark, tables(inline_fact=rows))
    ) == to_multiset(
        [
            ("A", 202310, 202310, 1, 1, "resumed"),
            ("A", 202312, 202401, 2, 5, "live"),
            ("B", 202312, 202312, 1, 4, "stopped"),
        ]
    )
