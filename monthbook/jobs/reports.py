"""Report jobs, one per report. Each publishes every month in the inputs and returns the stored history.

Publishing writes the staging TSV, the monthly history partitions, the audits, the CSV export and the dashboard table;
see :class:`monthbook.jobs.publication.Publication`. The ``_bi`` and ``_history`` jobs refresh a single history. Reports
built on feed tables return only new months, although their legacy rows are still stored and published.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthbook.concurrency import run_concurrently
from monthbook.jobs.publication import Publication
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.columns import insert_at, select_layout
from monthbook.operators.history import union_all
from monthbook.periods import PERIOD
from monthbook.plans import (
    campaigns,
    content,
    ecommerce,
    extracts,
    placements,
    registry,
)
from monthbook.plans.model import Report
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


def _create_publication(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Publication:
    return Publication(report, Inputs(spark, data_dir), Outputs(spark, output_dir))


def _publish_dashboard(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Refresh and publish a report's dashboard history, and return the dashboard view."""
    dashboard = report.dashboard
    stored_history = _create_publication(report, spark, data_dir, output_dir).run_only(
        dashboard.history
    )
    layout = dashboard.layout or stored_history.layout
    return select_layout(
        dashboard.view(stored_history.read(), stored_history.inputs),
        [PERIOD, *layout.names],
    )


def report_ecommerce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cart activity for named external partners with partner type, country, region, price and revenue."""
    return (
        _create_publication(ecommerce.ECOMMERCE, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_ecommerce_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the e-commerce dashboard history: legacy rows and all new months, with calendar year and month."""
    return _publish_dashboard(ecommerce.ECOMMERCE, spark, data_dir, output_dir)


def report_ecommerce_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the e-commerce report from text files. Rules apply to monthly extracts, not the legacy master file."""
    return (
        _create_publication(ecommerce.ECOMMERCE_FROM_FILES, spark, data_dir, output_dir)
        .run()
        .listing()
    )


def report_device_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cross-sell funnel for recommended devices with account type and product category."""
    return (
        _create_publication(
            placements.DEVICE_RECOMMENDATIONS, spark, data_dir, output_dir
        )
        .run()
        .stages()
    )


def report_console(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the console logo funnel with product model and fiscal month."""
    return (
        _create_publication(placements.CONSOLE, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_os_campaign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish OS campaign engagement for named partners with account type and product category."""
    return (
        _create_publication(placements.OS_CAMPAIGN, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_os_campaign_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the OS campaign dashboard table: the campaign history without the product category."""
    return _publish_dashboard(placements.OS_CAMPAIGN, spark, data_dir, output_dir)


def report_campaign_assets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish campaign asset downloads with campaign, topic, asset type and code."""
    return (
        _create_publication(campaigns.CAMPAIGN_ASSETS, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_campaign_assets_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the asset dashboard history: legacy rows and all new months with plain label, month and sponsor."""
    return _publish_dashboard(campaigns.CAMPAIGN_ASSETS, spark, data_dir, output_dir)


def report_campaign_assets_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the asset download master history: legacy rows and all new months, each label padded and guarded once."""
    report = campaigns.CAMPAIGN_ASSETS
    return (
        _create_publication(report, spark, data_dir, output_dir)
        .run_only(report.history)
        .listing()
    )


def report_campaign_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish named partners' campaign impressions and clicks with country, region, campaign name and partner type."""
    return (
        _create_publication(campaigns.CAMPAIGN_TREND, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_campaign_trend_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the campaign dashboard history, normalizing country names in both legacy rows and new months."""
    return _publish_dashboard(campaigns.CAMPAIGN_TREND, spark, data_dir, output_dir)


def report_gated_content(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish form-gated downloads by topic, with cleaned topic IDs."""
    return (
        _create_publication(campaigns.GATED_CONTENT, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_gated_content_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the gated content dashboard history: the report's rows with the dashboard's column headers."""
    return _publish_dashboard(campaigns.GATED_CONTENT, spark, data_dir, output_dir)


def report_inline_content(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish embedded product content engagement with account type, model, category and region."""
    return (
        _create_publication(content.INLINE_CONTENT, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_inline_content_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the inline dashboard history: the report's rows, including join fan-out, without lookup columns."""
    return _publish_dashboard(content.INLINE_CONTENT, spark, data_dir, output_dir)


def report_ar_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish augmented-reality interactions by product and region, excluding internal partners."""
    return (
        _create_publication(content.AR_INTERACTIONS, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_ar_interactions_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the augmented-reality dashboard history, with the month label and without lookup columns."""
    return _publish_dashboard(content.AR_INTERACTIONS, spark, data_dir, output_dir)


def report_injection_inline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish injected content by page for named external partners, with model and account type."""
    return (
        _create_publication(content.INJECTION_INLINE, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_injection_inline_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the injected content dashboard table from a master history without internal or unnamed partners."""
    return _publish_dashboard(content.INJECTION_INLINE, spark, data_dir, output_dir)


def report_quarterly_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish North American content engagement by calendar quarter with manufacturer catalog attributes."""
    return (
        _create_publication(content.QUARTERLY_REVIEW, spark, data_dir, output_dir)
        .run()
        .stages()
    )


def report_url_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first-seen page for each manufacturer and product number. The legacy registry takes precedence."""
    return (
        _create_publication(registry.URL_REGISTRY, spark, data_dir, output_dir)
        .run()
        .listing()
    )


def report_ar_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the log of pages with augmented-reality content, including duplicates."""
    return (
        _create_publication(extracts.AR_URLS, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_ar_urls_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the page log dashboard history: legacy rows, which may differ from the master's, and all new months."""
    return _publish_dashboard(extracts.AR_URLS, spark, data_dir, output_dir)


def report_publisher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish publisher traffic with the source folder's fiscal year and any extra columns delivered each month."""
    return (
        _create_publication(extracts.PUBLISHER, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_store_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all store review traffic columns with the folder's fiscal year and a standardized impressions header."""
    return (
        _create_publication(extracts.STORE_REVIEWS, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_shop_in_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish shop-in-shop visits as delivered, preserving each month's source columns."""
    return (
        _create_publication(extracts.SHOP_IN_SHOP, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_feature_icons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish feature icon engagement with every column except ``mobile``, which only legacy rows retain."""
    return (
        _create_publication(extracts.FEATURE_ICONS, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_product_finder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish product finder steps and conversions."""
    return (
        _create_publication(extracts.PRODUCT_FINDER, spark, data_dir, output_dir)
        .run()
        .listing(with_origin=True)
    )


def report_banner_injections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish banner injections with the source folder's fiscal year, writing separate outputs for each sponsor."""
    return _publish_per_sponsor(
        Publication.run, Inputs(spark, data_dir), Outputs(spark, output_dir)
    )


def report_banner_injections_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each sponsor's banner dashboard history: legacy rows and all new months with their month label."""

    def publish_dashboard_history(publication: Publication) -> StoredHistory:
        return publication.run_only(publication.report.dashboard.history)

    return _publish_per_sponsor(
        publish_dashboard_history, Inputs(spark, data_dir), Outputs(spark, output_dir)
    )


def _publish_per_sponsor(
    publish: Callable[[Publication], StoredHistory], inputs: Inputs, outputs: Outputs
) -> DataFrame:
    def publish_for_sponsor(sponsor: str) -> DataFrame:
        stored_history = publish(
            Publication(extracts.BANNER_INJECTIONS[sponsor], inputs, outputs)
        )
        return insert_at(
            stored_history.listing(with_origin=True), 0, "sponsor", lit(sponsor)
        )

    return union_all(
        run_concurrently(
            inputs.spark,
            [
                partial(publish_for_sponsor, sponsor)
                for sponsor in extracts.BANNER_INJECTIONS
            ],
        )
    )
