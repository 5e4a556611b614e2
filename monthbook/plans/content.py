"""Product content reports: inline, injected, augmented reality, and the quarterly business review.

The layouts define the column headers of the extracts and the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthbook.functions.fiscal import fiscal_label
from monthbook.functions.labels import guard_formula, unguard
from monthbook.operators.columns import (
    blank_columns,
    drop_columns,
    insert_at,
    rename_columns,
    stamp_period,
)
from monthbook.operators.filters import (
    exclude_prefix,
    exclude_prefix_keep_null,
    keep_in,
)
from monthbook.operators.lookups import (
    enrich_catalog,
    enrich_geo,
    enrich_partner,
    enrich_product,
)
from monthbook.operators.values import fill_default
from monthbook.periods import PERIOD
from monthbook.plans.model import Dashboard, History, Report
from monthbook.rules import UNMAPPED
from monthbook.sources.feeds import TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, number, text
from monthbook.sources.lines import TextFile

_VISITOR_FIELDS = (text("access_country_name"), text("requested_language"))
_ENGAGEMENT_FIELDS = (
    count("impressions", "inline_content_impressions"),
    count("viewport", "inline_content_viewport"),
    count("interactions", "inline_content_interactions"),
)

INLINE_EXTRACT = TextFile.strict(
    "inline.tsv",
    Layout.fixed(
        text("mfr_name"),
        text("pn"),
        text("partner"),
        text("program"),
        *_VISITOR_FIELDS,
        *_ENGAGEMENT_FIELDS,
        count("interacted", "impression_w_interaction_all"),
    ),
)

INLINE_LAYOUT = Layout.fixed(
    number("fiscal_year", "year"),
    number("calendar_month", "monthcalendarnum"),
    text("month_label", "nnmmm"),
    number("fiscal_month", "monthnum"),
    text("month_text", "monthtext"),
    text("mfr_name"),
    text("pn"),
    text("partner"),
    text("program"),
    *_VISITOR_FIELDS,
    count("impressions", "Impressions"),
    count("viewport", "Viewport"),
    count("interactions", "Interactions"),
    count("interacted", "Interacted"),
    text("account_type", "Account Type"),
    text("model", "Model"),
    text("category", "Category"),
    text("sales_region", "Region"),
)

INLINE_DASHBOARD_LAYOUT = INLINE_LAYOUT.without(
    "account_type", "model", "category", "sales_region"
)

AR_LAYOUT = Layout.fixed(
    number("feed_month", "month"),
    number("fiscal_year", "year"),
    text("mfr_name"),
    text("pn", "clean_mfr_pn"),
    text("supplied_pn", "supplied_mfg_pn"),
    text("category", "Category"),
    text("product", "Product"),
    text("sales_region", "Region"),
    *_VISITOR_FIELDS,
    text("partner", "partner_name"),
    text("action_name", "ActionName"),
    text("asset"),
    text("program", "Program"),
    text("page_block", "Block"),
    text("mobile", "Mobile"),
    count("interactions", "interaction_count"),
    count("viewport_all"),
)

_AR_LOOKUP_COLUMNS = ("category", "product", "sales_region")

AR_EXTRACT = TextFile.strict(
    "ar.tsv",
    AR_LAYOUT.without("fiscal_year", *_AR_LOOKUP_COLUMNS).with_headers(mobile="mobile"),
)

AR_DASHBOARD_LAYOUT = (
    AR_LAYOUT.without(*_AR_LOOKUP_COLUMNS)
    .with_headers(feed_month="monthnum")
    .insert(2, text("month_label", "Month"))
)

INJECTED_LAYOUT = Layout.fixed(
    number("fiscal_year", "year"),
    number("feed_month", "month"),
    text("month_label", "mm"),
    text("mfr_name"),
    text("pn"),
    text("model"),
    text("partner"),
    text("account_type", "Account"),
    *_VISITOR_FIELDS,
    *_ENGAGEMENT_FIELDS,
    text("url", "Url"),
)

INJECTED_EXTRACT = TextFile.strict(
    "injected.tsv",
    INJECTED_LAYOUT.without("fiscal_year", "month_label", "model", "account_type"),
)

# Content widget interaction metrics included in the quarterly review.
WIDGETS = (
    "video_play",
    "feature_zoom",
    "feature_hover",
    "gallery_zoom",
    "gallery_hover",
    "hotspot_interactions",
    "interactions_360",
    "comptable_interactions",
)

REVIEW_LAYOUT = Layout.fixed(
    number("feed_year", "Year"),
    number("feed_month", "Month"),
    text("calendar_quarter", "Quarter"),
    text("mfr_name"),
    text("partner"),
    text("pn"),
    *_VISITOR_FIELDS,
    text("program"),
    text("label_list", "Labels"),
    text("supcean", "Supcean"),
    text("model_no", "NewPN"),
    text("category", "Category"),
    text("business_unit", "Business Unit"),
    text("product_id", "ProductId"),
    *_ENGAGEMENT_FIELDS,
    count("interacted", "interacted_inline"),
    *map(count, WIDGETS),
)

REVIEW_EXTRACT = TextFile.strict(
    "review.tsv",
    REVIEW_LAYOUT.without("calendar_quarter", "model_no", "category", "business_unit"),
)


def inline_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Enrich all rows with account type, model, category and region. Unmatched lookups leave nulls."""
    period_columns = (
        "fiscal_year",
        "calendar_month",
        "month_label",
        "fiscal_month",
        "month_text",
    )
    return (
        feed.transform(enrich_partner, inputs["partner_map"], "account_type")
        .transform(enrich_product, inputs["product_map"], "model", "product")
        .transform(enrich_geo, inputs["geo_map"], "access_country_name")
        .transform(stamp_period, *period_columns, legacy=inputs.rules.legacy)
        .transform(rename_columns, {"product": "category"})
    )


def ar_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep rows with an external or null partner and add region and product attributes.

    This report publishes the lookup's ``product`` as ``category`` and its ``model`` as ``product``.
    """
    return (
        exclude_prefix_keep_null(feed, "partner", inputs.rules.internal_prefix)
        .transform(enrich_geo, inputs["geo_map"], "access_country_name")
        .transform(enrich_product, inputs["product_map"], "product", "model")
        .transform(rename_columns, {"product": "category", "model": "product"})
        .transform(fill_default, category="Other", product=UNMAPPED)
        .transform(stamp_period, "fiscal_year")
    )


def ar_dashboard_rows(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return insert_at(
        drop_columns(rows, *_AR_LOOKUP_COLUMNS), 2, "month_label", fiscal_label(PERIOD)
    )


def without_own_and_unnamed_partners(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return exclude_prefix(rows, "partner", inputs.rules.company_prefix)


def injected_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Exclude internal and null partners, then add account type and model.

    The model always comes from the lookup because the feed's value is unreliable.
    """
    return (
        without_own_and_unnamed_partners(feed, inputs)
        .transform(enrich_partner, inputs["partner_map"], "account_type")
        .transform(enrich_product, inputs["product_map"], "model")
        .transform(stamp_period, "fiscal_year", "month_label")
        .withColumn("month_label", guard_formula("month_label"))
    )


def injected_dashboard_view(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return blank_columns(rows, "model").withColumn(
        "month_label", unguard("month_label")
    )


def review_stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep non-null external partners in the review countries, then add catalog attributes and calendar quarter."""
    return (
        without_own_and_unnamed_partners(feed, inputs)
        .transform(keep_in, "access_country_name", inputs.rules.review_countries)
        .transform(enrich_catalog, inputs["code_maps"])
        .transform(stamp_period, "calendar_quarter", legacy=inputs.rules.legacy)
    )


INLINE_CONTENT = Report(
    feed=TableFeed("inline_fact", "inline", INLINE_EXTRACT),
    stage=inline_stage,
    lookups=["partner_map", "product_map", "geo_map"],
    history=History("inline_content", INLINE_LAYOUT, "inline_raw.csv"),
    dashboard=Dashboard(
        History("inline_content_bi", INLINE_DASHBOARD_LAYOUT, "inline_bi.csv")
    ),
    counts_old_rows=False,
)

AR_INTERACTIONS = Report(
    feed=TableFeed("inline_fact", "ar", AR_EXTRACT),
    stage=ar_stage,
    lookups=["geo_map", "product_map"],
    history=History("ar_interactions", AR_LAYOUT, "ar_raw.csv"),
    dashboard=Dashboard(
        History(
            "ar_interactions_bi",
            AR_DASHBOARD_LAYOUT,
            "ar_bi.csv",
            reshape=ar_dashboard_rows,
        )
    ),
    counts_old_rows=False,
)

# Excluded rows are never stored. Reapplying the filter on read makes a prefix change apply to stored months too.
_INJECTED_HISTORY = History(
    "injection_inline",
    INJECTED_LAYOUT,
    "injected_raw.csv",
    clean_old=without_own_and_unnamed_partners,
    restate=without_own_and_unnamed_partners,
)

INJECTION_INLINE = Report(
    feed=TableFeed("inline_fact", "injected", INJECTED_EXTRACT),
    stage=injected_stage,
    lookups=["partner_map", "product_map"],
    history=_INJECTED_HISTORY,
    dashboard=Dashboard(
        _INJECTED_HISTORY,
        INJECTED_LAYOUT.without("account_type"),
        injected_dashboard_view,
    ),
    counts_old_rows=False,
)

_REVIEW_HISTORY = History("quarterly_review", REVIEW_LAYOUT, "review_raw.csv")

QUARTERLY_REVIEW = Report(
    feed=TableFeed("inline_fact", "review", REVIEW_EXTRACT),
    stage=review_stage,
    lookups=["code_maps"],
    history=_REVIEW_HISTORY,
    dashboard=Dashboard(_REVIEW_HISTORY),
    counts_old_rows=False,
)
