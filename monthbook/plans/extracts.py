"""Reports that append text extracts to their history with little or no transformation.

The layouts define the files' column headers. Open layouts declare the expected columns and pass all others through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthbook.operators.columns import stamp_period
from monthbook.plans.model import Dashboard, History, Report, Step, unchanged
from monthbook.sources.feeds import FileFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, number, text
from monthbook.sources.lines import TextFile

AR_URL_LAYOUT = Layout.fixed(text("pn"), text("partner"), text("url", "Url"))

PRODUCT_FINDER_LAYOUT = Layout.fixed(
    number("feed_month", "month"),
    number("feed_year", "yr"),
    text("subscriber_id", "subscriberid"),
    text("partner"),
    text("country", "Country"),
    text("finder_action", "Action"),
    text("finder_steps", "Steps"),
    text("steps_selected", "Steps_selected"),
    text("conversion_mfr", "Conversion_MFR"),
    text("conversion_pn", "Conversion_PN"),
    count("event_count", "EventCount"),
)

PUBLISHER_LAYOUT = Layout.open(
    number("feed_month", "month"),
    number("fiscal_year", "year"),
    text("partner"),
    text("pn"),
    text("access_country_name"),
    count("impressions"),
    count("interactions"),
)

STORE_REVIEWS_LAYOUT = Layout.open(
    number("feed_month", "month"),
    number("fiscal_year", "year"),
    text("partner"),
    text("pn"),
    text("requested_language"),
    count("review_impressions"),
    count("review_clicks"),
)

SHOP_IN_SHOP_LAYOUT = Layout.open(
    number("feed_month", "month"),
    number("feed_year", "year"),
    text("partner"),
    text("page"),
    count("visits"),
)

FEATURE_ICONS_LAYOUT = Layout.open(
    number("feed_month", "month"),
    number("feed_year", "year"),
    text("partner"),
    text("pn"),
    text("icon"),
    count("icon_hover"),
    count("icon_click"),
)

BANNER_LAYOUT = Layout.open(
    number("feed_month", "Month"),
    number("fiscal_year", "Year"),
    text("mfr_name"),
    text("pn", "ClearMfPn"),
    text("partner", "partner_name"),
    text("access_country_name"),
    count("inj", "Inj"),
)

BANNER_DASHBOARD_LAYOUT = BANNER_LAYOUT.with_headers(
    feed_month="MonthNum", inj="inj"
).insert(2, text("month_label", "Month", position=2))


def stamp_year(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Overwrite the year in the file with the fiscal year of its period folder."""
    return stamp_period(feed, "fiscal_year")


def stamp_label(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return stamp_period(rows, "month_label")


def _build_full_history_report(name: str, extract: TextFile, stage: Step) -> Report:
    """Build a report that uses its history table as its dashboard table."""
    history = History(name, extract.layout, f"{name}_raw.csv")
    return Report(FileFeed(extract), stage, history, dashboard=Dashboard(history))


def _build_banner_report(name: str) -> Report:
    return Report(
        feed=FileFeed(TextFile(f"{name}.tsv", BANNER_LAYOUT)),
        stage=stamp_year,
        history=History(name, BANNER_LAYOUT, f"{name}_raw.csv"),
        dashboard=Dashboard(
            History(
                f"{name}_bi",
                BANNER_DASHBOARD_LAYOUT,
                f"{name}_bi.csv",
                reshape=stamp_label,
            )
        ),
    )


AR_URLS = Report(
    feed=FileFeed(TextFile.strict("ar_url.tsv", AR_URL_LAYOUT)),
    stage=unchanged,
    history=History("ar_urls", AR_URL_LAYOUT, "ar_url_raw.csv"),
    dashboard=Dashboard(History("ar_urls_bi", AR_URL_LAYOUT, "ar_url_bi.csv")),
)

PRODUCT_FINDER = Report(
    feed=FileFeed(TextFile.strict("product_finder.tsv", PRODUCT_FINDER_LAYOUT)),
    stage=unchanged,
    history=History("product_finder", PRODUCT_FINDER_LAYOUT, "product_finder_raw.csv"),
)

FEATURE_ICONS = Report(
    feed=FileFeed(
        TextFile(
            "feature_icons.tsv",
            FEATURE_ICONS_LAYOUT,
            required=["mobile"],
            dropped=["mobile"],
        )
    ),
    stage=unchanged,
    history=History("feature_icons", FEATURE_ICONS_LAYOUT, "feature_icons_raw.csv"),
)

PUBLISHER = _build_full_history_report(
    "publisher", TextFile("publisher.tsv", PUBLISHER_LAYOUT), stamp_year
)

SHOP_IN_SHOP = _build_full_history_report(
    "shop_in_shop", TextFile("shop_in_shop.tsv", SHOP_IN_SHOP_LAYOUT), unchanged
)

STORE_REVIEWS = _build_full_history_report(
    "store_reviews",
    TextFile(
        "store_reviews.tsv",
        STORE_REVIEWS_LAYOUT,
        renamed={"inline_content_impressions": "review_impressions"},
    ),
    stamp_year,
)

# One report per banner sponsor.
BANNER_INJECTIONS = {
    sponsor: _build_banner_report(f"banner_{sponsor}") for sponsor in ("a", "b", "c")
}
