"""Logo placement reports: device recommendations, consoles and the operating-system campaign.

The layouts match the header names of the extracts and published files, including misspellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthbook.functions.labels import guard_apostrophe
from monthbook.operators.columns import stamp_period
from monthbook.operators.filters import audit_missing, drop_null
from monthbook.operators.lookups import enrich_partner, enrich_product
from monthbook.periods import PERIOD
from monthbook.plans.model import Audit, Dashboard, History, Report
from monthbook.sources.feeds import TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, number, text
from monthbook.sources.lines import TextFile

DEVICE_LAYOUT = Layout.fixed(
    number("feed_month", "month"),
    number("fiscal_year", "year"),
    text("month_label", "Mon"),
    text("program"),
    text("access_country_name"),
    text("requested_language"),
    text("partner", "partner_name"),
    text("skey"),
    text("account_type", "Account"),
    text("mfr_name"),
    text("pn", "product_sku"),
    text("product", "Product"),
    text("cross_sell_mfr", "Cross_Sell_SKU_Manufacturer"),
    text("cross_sell_pn", "Cross_Sell_SKU_PN"),
    text("title", "Title"),
    text("price", "Price"),
    count("impression"),
    count("interaction"),
    count("viewport"),
    count("view_details", "viewdetail"),
    count("add_to_cart", "atc"),
)

CONSOLE_LAYOUT = Layout.fixed(
    text("program"),
    number("feed_month", "month"),
    number("fiscal_year", "year"),
    number("fiscal_month", "month_num"),
    text("month_text", "month_t"),
    text("mfr_name"),
    text("partner"),
    text("pn"),
    text("model", "Mode"),
    text("access_country_name"),
    text("requested_language"),
    count("impression", "Logos_served"),
    count("interaction", "Logos_interaction"),
    count("hover_impression", "Hover_impression"),
    count("view_details", "View_details"),
    count("add_to_cart", "Add_to_cart"),
)

OS_LAYOUT = Layout.fixed(
    number("feed_month", "month_num"),
    number("fiscal_year", "year"),
    text("month_label", "Month"),
    text("program"),
    text("access_country_name"),
    text("requested_language"),
    text("partner", "partner_name"),
    text("mfr_name"),
    text("pn", "product_sku"),
    text("action_context", "ActionContext"),
    text("account_type", "Account"),
    text("product", "Product"),
    count("impression"),
    count("interaction"),
    count("viewport"),
    count("hover_impression", "Hover_impression"),
    count("click"),
    count("tab_navitation"),
    count("feature_click"),
)

# Columns that with_account_and_product adds to an extract.
_DERIVED_COLUMNS = ("fiscal_year", "month_label", "account_type", "product")

DEVICE_EXTRACT = TextFile.strict("device.tsv", DEVICE_LAYOUT.without(*_DERIVED_COLUMNS))
OS_EXTRACT = TextFile.strict(
    "os.tsv", OS_LAYOUT.without(*_DERIVED_COLUMNS).with_headers(feed_month="month")
)
CONSOLE_EXTRACT = TextFile.strict(
    "console.tsv",
    CONSOLE_LAYOUT.without("fiscal_year", "fiscal_month", "month_text", "model"),
)


def with_account_and_product(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the account type, product category, fiscal year and apostrophe-escaped month label."""
    return (
        feed.transform(enrich_partner, inputs["partner_map"], "account_type")
        .transform(enrich_product, inputs["product_map"], "product")
        .transform(stamp_period, "fiscal_year", "month_label")
        .withColumn("month_label", guard_apostrophe("month_label"))
    )


def console_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    with_model = enrich_product(feed, inputs["product_map"], "model")
    return stamp_period(with_model, "fiscal_year", "fiscal_month", "month_text")


def os_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    return with_account_and_product(drop_null(feed, "partner"), inputs)


def os_missing_partners(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Return high-traffic rows with no partner. Runs after the lookup joins, which may fan out rows."""
    columns = [PERIOD, "partner", "access_country_name", "mfr_name", "pn", "impression"]
    enriched = with_account_and_product(feed, inputs)
    return audit_missing(
        enriched, "partner", "impression", inputs.rules.audit_threshold, columns
    )


_DEVICE_HISTORY = History("device_recommendations", DEVICE_LAYOUT, "device_raw.csv")
_CONSOLE_HISTORY = History("console", CONSOLE_LAYOUT, "console_raw.csv")
_OS_HISTORY = History("os_campaign", OS_LAYOUT, "os_raw.csv")

DEVICE_RECOMMENDATIONS = Report(
    feed=TableFeed("logo_fact", "device", DEVICE_EXTRACT),
    stage=with_account_and_product,
    lookups=["partner_map", "product_map"],
    history=_DEVICE_HISTORY,
    dashboard=Dashboard(_DEVICE_HISTORY, file_format="parquet"),
    counts_old_rows=False,
)

CONSOLE = Report(
    feed=TableFeed("logo_fact", "console", CONSOLE_EXTRACT),
    stage=console_stage,
    lookups=["product_map"],
    history=_CONSOLE_HISTORY,
    dashboard=Dashboard(_CONSOLE_HISTORY, file_format="parquet"),
    counts_old_rows=False,
)

OS_CAMPAIGN = Report(
    feed=TableFeed("logo_fact", "os", OS_EXTRACT),
    stage=os_stage,
    lookups=["partner_map", "product_map"],
    history=_OS_HISTORY,
    dashboard=Dashboard(_OS_HISTORY, OS_LAYOUT.without("product")),
    audits=[Audit("missing_partners", os_missing_partners)],
    counts_old_rows=False,
)
