"""Syndicated campaign reports: banner trend, asset downloads and gated downloads.

The layouts define the column headers of the extracts and the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from monthbook.functions import keys, legacy
from monthbook.functions.labels import guard_formula, repair_label
from monthbook.operators.columns import (
    add_constants,
    blank_columns,
    copy_column,
    rename_columns,
    stamp_period,
)
from monthbook.operators.filters import audit_missing, drop_null, exclude_equal
from monthbook.operators.lookups import (
    enrich_asset_code,
    enrich_campaign_by_asset,
    enrich_campaign_by_name,
    enrich_geo,
    enrich_partner,
)
from monthbook.operators.values import (
    fill_default,
    fill_from_column,
    override_when,
    prefer_mapped,
    recode_values,
)
from monthbook.periods import PERIOD
from monthbook.plans.model import Audit, Dashboard, History, Report
from monthbook.plans.patches import patch_subscribers
from monthbook.rules import UNMAPPED
from monthbook.sources.feeds import TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, number, text
from monthbook.sources.lines import TextFile

# Sentinel used in the campaign lookup for campaigns without a display name.
PLACEHOLDER_NAME = "xxx"

TREND_EXTRACT = TextFile.strict(
    "trend.tsv",
    Layout.fixed(
        text("subscriber_id", "SubscriberId"),
        text("partner", "partner_name"),
        text("registered_country"),
        text("registered_url"),
        text("country"),
        text("campaign_name", "campaignname"),
        text("banner_size"),
        text("language_name", "LanguageName"),
        count("campaign_impressions"),
        count("click_through"),
        count("contact_us"),
        count("buy_now"),
        count("click_within"),
    ),
)

TREND_LAYOUT = Layout.fixed(
    number("fiscal_year", "FiscalYear"),
    text("month_label", "Month of FiscalYear"),
    text("month_text", "Month"),
    text("campaign_topic", "Campaign Topic"),
    text("campaign_name", "Campaign Name"),
    text("banner_size", "Banner"),
    text("partner", "Partner Name"),
    text("sales_region", "Region"),
    text("country_name", "Country Name"),
    text("language_name", "Locale Name"),
    text("registered_url", "Registration URL"),
    count("campaign_impressions", "Impressions"),
    count("click_through", "Click Throughs"),
    count("contact_us", "Contact Us"),
    count("buy_now", "Buy Now"),
    count("contact_us_submit", "Contact Us Submit"),
    count("click_within", "Microsite Click-withins"),
    text("campaign_code", "Campaign Code"),
    text("partner_type", "Partner Type"),
    text("change_if_1", "Change if 1"),
    text("partner_rollup", "Partner Name (Aggregated)"),
)

TREND_DASHBOARD_LAYOUT = Layout.fixed(
    *TREND_LAYOUT.pick("fiscal_year", "month_label", "month_text", "campaign_topic"),
    text("mna_hierarchy", "MNA Hierarchy"),
    *TREND_LAYOUT.pick("campaign_name", "partner"),
    text("country_stage", "Country Stage"),
    *TREND_LAYOUT.pick("sales_region", "country_name"),
    text("partner_status", "Status"),
    text("registered_date", "Registered Date"),
    *TREND_LAYOUT.pick("partner_type", "language_name"),
    text("week_num", "WeekNum"),
    *TREND_LAYOUT.pick("campaign_impressions"),
    number("fiscal_month", "MonthNum"),
    text("week_number", "Week Number"),
    text("week_end_date", "Week End Date"),
    *TREND_LAYOUT.pick("click_through", "contact_us", "buy_now"),
    text("total_downloads", "Total Downloads"),
    *TREND_LAYOUT.pick("click_within"),
)

ASSET_EXTRACT = TextFile.strict(
    "asset.tsv",
    Layout.fixed(
        text("download_type", "DownloadType"),
        text("asset", "Asset"),
        text("partner", "SubscriberName"),
        text("parent_topic_name", "ParentTopicName"),
        text("topic_name", "TopicName"),
        text("topic_source", "TopicSource"),
        text("level2_name", "Level2Name"),
        count("event_count", "EventCount"),
    ),
)

ASSET_LAYOUT = Layout.fixed(
    text("month_label", "Month"),
    number("fiscal_year", "Fiscal Year"),
    text("display_month", "DisplayMonth"),
    count("event_count", "eventcount"),
    text("topic_source", "Partner Name"),
    text("countryname"),
    text("countrystage"),
    text("sales_region", "region"),
    text("partnertype"),
    text("asset_type", "Asset Type"),
    text("asset", "Asset Name"),
    text("partner_type", "Partner Type"),
    text("campaign_topic", "Asset Topic"),
    text("topic_name", "Asset Sub"),
    text("campaign_name", "Asset Sub-Topic"),
    text("level2_name", "2nd Level Sub-Topic"),
    text("asset_code", "Asset Code"),
    text("asset_key", "d"),
)

ASSET_DASHBOARD_LAYOUT = (
    ASSET_LAYOUT.without("asset_key")
    .with_headers(month_label="month", fiscal_year="year")
    .insert(2, number("fiscal_month", "Month_Num"))
    .insert(12, text("campaign_sponsor", "Campaign Sponsor"))
)

GATED_EXTRACT = TextFile.strict(
    "gated.tsv",
    Layout.fixed(
        text("topic_id", "TopicId"),
        text("topic_name", "TopicName"),
        text("country"),
        text("language_name", "LanguageName"),
        text("partner", "partner_name"),
        count("download"),
    ),
)

GATED_LAYOUT = Layout.fixed(
    text("month_num", "month num"),
    number("fiscal_year", "Fiscal Year"),
    text("month_text", "Month"),
    text("topic_id"),
    text("topic_name"),
    text("access_country_name"),
    text("requested_language"),
    text("partner", "partner_name"),
    count("download"),
)


def patch_partners(feed: DataFrame, inputs: Inputs) -> DataFrame:
    return patch_subscribers(feed, inputs, inputs.rules.campaign_patches)


def respell_countries(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return recode_values(rows, "country_name", inputs.rules.country_aliases)


def resolve_country(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Use the partner's registered country, falling back to the visitor's. USA visitors always map to United States."""
    return (
        feed.transform(copy_column, "registered_country", "country_name")
        .transform(fill_from_column, "country_name", "country")
        .transform(
            override_when, "country_name", col("country") == "USA", "United States"
        )
        .transform(respell_countries, inputs)
    )


def trend_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Drop null partners after patching, then add country, region, partner type, campaign topic and display name."""
    return (
        patch_partners(feed, inputs)
        .transform(drop_null, "partner")
        .transform(resolve_country, inputs)
        .transform(enrich_campaign_by_name, inputs["campaign_topic_map"])
        .transform(enrich_geo, inputs["geo_map"], "country_name")
        .transform(enrich_partner, inputs["partner_map"], "partner_type")
        .transform(prefer_mapped, "campaign_name", "true_name", PLACEHOLDER_NAME)
        .transform(fill_default, partner_type=UNMAPPED)
        .transform(
            add_constants,
            contact_us_submit=0,
            campaign_code="",
            change_if_1="",
            partner_rollup="",
        )
        .transform(stamp_period, "fiscal_year", "month_label", "month_text")
        .withColumn("month_label", guard_formula("month_label"))
    )


def trend_missing_partners(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Return high-traffic rows that the report drops because their partner is still missing after patching."""
    columns = [PERIOD, "partner", "subscriber_id", "campaign_impressions"]
    patched_df = patch_partners(feed, inputs)
    return audit_missing(
        patched_df,
        "partner",
        "campaign_impressions",
        inputs.rules.audit_threshold,
        columns,
    )


def trend_dashboard_rows(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the unescaped month label, the fiscal month, and placeholders for columns populated only in legacy rows."""
    with_period_df = stamp_period(rows, "month_label", "fiscal_month")
    return blank_columns(
        with_period_df,
        *(
            name
            for name in TREND_DASHBOARD_LAYOUT.names
            if name not in with_period_df.columns
        ),
    )


def asset_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Exclude the sandbox partner's downloads and add each asset's campaign, topic, type and code."""
    return (
        exclude_equal(feed, "partner", inputs.rules.sandbox_partner)
        .select(PERIOD, *ASSET_EXTRACT.layout.names)
        .withColumn("asset_key", keys.concat_key_strict("download_type", "asset"))
        .transform(enrich_campaign_by_asset, inputs["campaign_topic_map"])
        .transform(enrich_asset_code, inputs["code_maps"])
        .transform(copy_column, "parent_topic_name", "partnertype", "partner_type")
        .transform(blank_columns, "countryname", "countrystage", "sales_region")
        .transform(
            stamp_period,
            "month_label",
            "fiscal_year",
            "month_name",
            legacy=inputs.rules.legacy,
        )
        .transform(rename_columns, {"month_name": "display_month"})
    )


def repair_labels(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return rows.withColumn(
        "month_label",
        (legacy.repair_label if inputs.rules.legacy else repair_label)("month_label"),
    )


def asset_dashboard_rows(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return add_constants(
        stamp_period(rows, "fiscal_month"),
        campaign_sponsor=inputs.rules.campaign_sponsor,
    )


def gated_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Strip the namespace from each download's topic ID and add period columns. No rows are filtered out."""
    strip_namespace = (
        legacy.strip_namespace if inputs.rules.legacy else keys.strip_namespace
    )
    return (
        copy_column(feed, "topic_id", "feed_topic_id")
        .withColumn(
            "topic_id", strip_namespace("topic_id", inputs.rules.topic_namespace)
        )
        .transform(stamp_period, "month_num", "fiscal_year", "month_text")
        .transform(
            rename_columns,
            {"country": "access_country_name", "language_name": "requested_language"},
        )
    )


CAMPAIGN_TREND = Report(
    feed=TableFeed("campaign_fact", "trend", TREND_EXTRACT),
    stage=trend_stage,
    lookups=["campaign_topic_map", "geo_map", "partner_map"],
    history=History("campaign_trend", TREND_LAYOUT, "trend_raw.csv"),
    dashboard=Dashboard(
        History(
            "campaign_trend_bi",
            TREND_DASHBOARD_LAYOUT,
            "trend_bi.csv",
            reshape=trend_dashboard_rows,
            restate=respell_countries,
        )
    ),
    audits=[Audit("missing_partners", trend_missing_partners)],
    counts_old_rows=False,
)

CAMPAIGN_ASSETS = Report(
    feed=TableFeed("campaign_fact", "asset", ASSET_EXTRACT),
    stage=asset_stage,
    lookups=["campaign_topic_map", "code_maps"],
    history=History(
        "campaign_assets", ASSET_LAYOUT, "asset_raw.csv", restate=repair_labels
    ),
    dashboard=Dashboard(
        History(
            "campaign_assets_bi",
            ASSET_DASHBOARD_LAYOUT,
            "asset_bi.csv",
            reshape=asset_dashboard_rows,
        )
    ),
    counts_old_rows=False,
)

GATED_CONTENT = Report(
    feed=TableFeed("campaign_fact", "gated", GATED_EXTRACT),
    stage=gated_stage,
    history=History("gated_content", GATED_LAYOUT, "gated_raw.csv"),
    dashboard=Dashboard(
        History(
            "gated_content_bi",
            GATED_LAYOUT.with_headers(fiscal_year="fiscal year"),
            "gated_bi.csv",
        )
    ),
    counts_old_rows=False,
)
