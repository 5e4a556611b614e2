"""Catalog of all reports and those included in the monthly run. To add a feed, define a report and register it here."""

from __future__ import annotations

from collections.abc import Iterable

from monthbook.plans import (
    campaigns,
    content,
    ecommerce,
    extracts,
    migration,
    placements,
    registry,
)
from monthbook.plans.model import Report
from monthbook.sources.feeds import FileFeed, TableFeed

# Keyed by the route name shown in run summaries. The sponsors' banner reports share one route.
REPORTS_BY_ROUTE: dict[str, list[Report]] = {
    "ecommerce": [ecommerce.ECOMMERCE],
    "ecommerce_from_files": [ecommerce.ECOMMERCE_FROM_FILES],
    "inline_content": [content.INLINE_CONTENT],
    "ar_interactions": [content.AR_INTERACTIONS],
    "injection_inline": [content.INJECTION_INLINE],
    "campaign_trend": [campaigns.CAMPAIGN_TREND],
    "campaign_assets": [campaigns.CAMPAIGN_ASSETS],
    "gated_content": [campaigns.GATED_CONTENT],
    "device_recommendations": [placements.DEVICE_RECOMMENDATIONS],
    "console": [placements.CONSOLE],
    "os_campaign": [placements.OS_CAMPAIGN],
    "url_registry": [registry.URL_REGISTRY],
    "banner_injections": list(extracts.BANNER_INJECTIONS.values()),
    "ar_urls": [extracts.AR_URLS],
    "publisher": [extracts.PUBLISHER],
    "store_reviews": [extracts.STORE_REVIEWS],
    "shop_in_shop": [extracts.SHOP_IN_SHOP],
    "feature_icons": [extracts.FEATURE_ICONS],
}

ROUTED_REPORTS = [report for reports in REPORTS_BY_ROUTE.values() for report in reports]

# Run on demand only.
INACTIVE_REPORTS = [extracts.PRODUCT_FINDER, content.QUARTERLY_REVIEW]

# The migrated e-commerce report also runs on demand, in place of the two routed e-commerce reports.
REPORTS = {
    report.name: report
    for report in [*ROUTED_REPORTS, *INACTIVE_REPORTS, migration.ECOMMERCE_MIGRATED]
}

# Table-backed feeds. The intake step loads their extracts into the source tables.
TABLE_FEEDS = [
    report.feed for report in REPORTS.values() if isinstance(report.feed, TableFeed)
]

# Extracts that are delivered but not used by any report.
FILES_WITHOUT_JOB = ["campaign_partner.tsv"]


def filter_file_based_reports(reports: Iterable[Report]) -> list[Report]:
    """Return the reports that read text extracts directly from the landing area."""
    return [report for report in reports if isinstance(report.feed, FileFeed)]


def get_landing_file_names(reports: Iterable[Report]) -> list[str]:
    """Return the file names that the reports expect in the landing area."""
    return [report.feed.extract.name for report in filter_file_based_reports(reports)]
