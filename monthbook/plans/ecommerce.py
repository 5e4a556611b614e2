"""The e-commerce report: cross-sell offers and cart activity with revenue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from monthbook.functions.keys import concat_key_lenient
from monthbook.functions.labels import guard_formula, split_label, unguard
from monthbook.functions.measures import line_revenue, value_if
from monthbook.operators.columns import blank_columns, rename_columns, stamp_period
from monthbook.operators.filters import audit_missing, exclude_contains, exclude_prefix
from monthbook.operators.lookups import (
    enrich_geo,
    enrich_locale,
    enrich_partner,
    enrich_price,
)
from monthbook.operators.values import fill_default
from monthbook.periods import PERIOD
from monthbook.plans.model import Audit, Dashboard, History, Report
from monthbook.plans.patches import patch_subscribers
from monthbook.rules import UNMAPPED
from monthbook.sources.feeds import FileFeed, TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, money, number, rate, text
from monthbook.sources.lines import TextFile

# Input columns and headers, as produced by the upstream query.
EXTRACT = TextFile.strict(
    "ecomm.tsv",
    Layout.fixed(
        text("program", "Program"),
        text("fiscal_year", "FiscalYear"),
        text("fiscal_quarter", "FiscalQuarter"),
        text("partner"),
        text("subscriber_id", "SubscriberId"),
        text("lcid", "Lcid"),
        text("cross_sell_mfr", "CrossSell_Manufacturer"),
        text("level_1", "Level_1"),
        text("level_2", "Level_2"),
        text("level_3", "Level_3"),
        text("level_4", "Level_4"),
        text("action_context", "ActionContext"),
        count("logos_served", "Logos_served"),
        count("hover_impression", "Hover_impression"),
        rate("hover_rate", "Hover_rate"),
        count("view_details", "View_details"),
        count("add_to_cart", "Add_to_cart"),
        count("add_to_cart_qty", "Add_to_cart_qty"),
        count("add_to_cart_qty_base", "Add_to_cart_qty_base"),
    ),
)

# Output columns and headers. Downstream workbooks and dashboards depend on these names, including the misspellings.
LAYOUT = Layout.fixed(
    text("program", "Program"),
    text("fiscal_year", "Fiscal Year"),
    text("fiscal_quarter", "Fiscal Quarter"),
    text("month_label", "Month"),
    text("partner_type", "Partner Type"),
    text("country_name", "User Country"),
    text("sales_region", "Region"),
    text("cross_sell_mfr", "Cross Sell SKU Mfr"),
    text("level_1", "1 - Product Type"),
    text("level_2", "2 - Product Version"),
    text("level_3", "3 - License/Product Type"),
    text("level_4", "4 - License Count/Yrs"),
    count("logos_served", "Logos Served"),
    count("hover_impression", "Hover Impressions"),
    rate("hover_rate", "Hover Rate"),
    count("view_details", "View Details"),
    count("add_to_cart", "Add to Cart"),
    count("add_to_cart_qty", "Add to Cart Qty w/ Multiplier"),
    count("add_to_cart_qty_base", "Add to Cart Qty"),
    text("action_context", "Action Context"),
    text("subscriber_id", "Subscriber ID"),
    text("lcid", "LCID"),
    text("partner_rollup", "Partner Name (Aggregated)"),
    text("account_type", "Account Type"),
    text("unit_price", "Unit Price"),
    money("total_revenue", "Total Revenue"),
    text("concat_key", "Concat"),
    text("partner", "Partner (Pre-aggregated)"),
    text("delete_flag", "Delete?"),
    text("delete_tester", "DeleteTester"),
    text("stopped_not_live", "Stopped/NotLive"),
)

DASHBOARD_LAYOUT = Layout.fixed(
    *LAYOUT.pick("program", "fiscal_year"),
    number("calander_year", "Calander Year"),
    text("month_num", "Month_num"),
    text("month_text", "Month_text"),
    *LAYOUT.pick("partner_type", "country_name", "sales_region", "cross_sell_mfr"),
    *LAYOUT.pick("level_1", "level_2", "level_3", "level_4"),
    *LAYOUT.pick("logos_served", "hover_impression", "hover_rate", "view_details"),
    *LAYOUT.pick("add_to_cart", "add_to_cart_qty", "add_to_cart_qty_base"),
    *LAYOUT.pick("partner_rollup", "unit_price", "total_revenue"),
)


def patch_partners(feed: DataFrame, inputs: Inputs) -> DataFrame:
    return patch_subscribers(feed, inputs, inputs.rules.ecommerce_patches)


def filter_reportable_rows(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Apply patches, exclude flagged programs and null, internal or sandbox partners, and add the price join key."""
    rules = inputs.rules
    return (
        patch_partners(feed, inputs)
        .transform(
            exclude_prefix, "partner", rules.internal_prefix, rules.sandbox_prefix
        )
        .transform(exclude_contains, "program", rules.flagged_program)
        .withColumn("concat_key", concat_key_lenient("level_1", "level_2"))
    )


def stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Add partner, country, region and price. Unit price and revenue apply only where the cart quantity is positive."""
    has_cart_quantity = col("add_to_cart_qty") > 0
    return (
        filter_reportable_rows(feed, inputs)
        .transform(
            enrich_partner,
            inputs["partner_map"],
            "partner_rollup",
            "partner_type",
            "account_type",
        )
        .transform(enrich_locale, inputs["code_maps"])
        .transform(enrich_geo, inputs["geo_map"], "country_name")
        .transform(enrich_price, inputs["code_maps"])
        .transform(fill_default, partner_type=UNMAPPED)
        .transform(stamp_period, "month_label")
        .transform(blank_columns, "delete_flag", "delete_tester", "stopped_not_live")
        .withColumns(
            {
                "month_label": guard_formula("month_label"),
                "unit_price": value_if(has_cart_quantity, "price"),
                "total_revenue": value_if(
                    has_cart_quantity, line_revenue("add_to_cart_qty", "price_amount")
                ),
            }
        )
    )


def missing_partners(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Return high-traffic rows that the report drops because their partner is still missing after patching."""
    columns = [PERIOD, "partner", "subscriber_id", "logos_served"]
    return audit_missing(
        patch_partners(feed, inputs),
        "partner",
        "logos_served",
        inputs.rules.audit_threshold,
        columns,
    )


def unreadable_prices(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Return staged rows that have a price but null revenue because the price could not be parsed as a number."""
    invalid_prices_df = rows.filter(isnotnull("unit_price") & isnull("total_revenue"))
    return invalid_prices_df.select(
        PERIOD, "partner", "concat_key", "unit_price", "add_to_cart_qty"
    )


def dashboard_rows(rows: DataFrame, inputs: Inputs) -> DataFrame:
    label_parts = dict(
        zip(("month_num", "month_text"), split_label(unguard("month_label")))
    )
    with_period_df = stamp_period(
        rows.withColumns(label_parts), "calendar_year", legacy=inputs.rules.legacy
    )
    return rename_columns(with_period_df, {"calendar_year": "calander_year"})


LEGACY_MASTER_FILE = "ecomm_raw.csv"
DASHBOARD_HISTORY = History(
    "ecommerce_bi", DASHBOARD_LAYOUT, "ecomm_bi.csv", reshape=dashboard_rows
)

ECOMMERCE = Report(
    feed=TableFeed("ecomm_fact", None, EXTRACT),
    stage=stage,
    lookups=["partner_map", "code_maps", "geo_map"],
    history=History("ecommerce", LAYOUT, LEGACY_MASTER_FILE),
    dashboard=Dashboard(DASHBOARD_HISTORY),
    audits=[
        Audit("missing_partners", missing_partners),
        Audit("unreadable_prices", unreadable_prices, in_stage=True),
    ],
    counts_old_rows=False,
)

ECOMMERCE_FROM_FILES = replace(
    ECOMMERCE,
    feed=FileFeed(EXTRACT),
    history=History("ecommerce_from_files", LAYOUT, LEGACY_MASTER_FILE),
    dashboard=None,
    counts_old_rows=True,
)
