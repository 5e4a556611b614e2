"""Analyst-maintained lookup tables, stored as one CSV file per lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monthbook.operators.columns import rename_columns, require_columns, select_layout
from monthbook.sources.delimited import read_lookup
from monthbook.sources.layout import Layout, text

CODE_MAPS_TABLE = "code_maps"


@dataclass(frozen=True)
class LookupFile:
    """A source file for a lookup ``table``, or for the subset of its rows with the given ``map_name``."""

    table: str
    layout: Layout
    map_name: str | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the file, matching columns by source header or table column name. Other columns are ignored."""
        df = rename_columns(
            read_lookup(spark, path), dict(zip(self.layout.headers, self.layout.names))
        )
        return select_layout(
            require_columns(df, self.layout.names, path), self.layout.names
        )


def _layout(**headers: str) -> Layout:
    return Layout.fixed(*(text(name, header) for name, header in headers.items()))


# Lookup definitions keyed by file name. Each layout maps table column names to CSV headers.
LOOKUP_FILES = {
    "partner_map.csv": LookupFile(
        "partner_map",
        _layout(
            partner="Partner (Pre-aggregated)",
            partner_rollup="Partner Name (Aggregated)",
            partner_type="Partner Type",
            account_type="Account Type",
        ),
    ),
    "product_map.csv": LookupFile(
        "product_map", _layout(pn="PN", product="Product", model="Model")
    ),
    "geo_map.csv": LookupFile(
        "geo_map", _layout(country_name="Country Name", sales_region="MS Region")
    ),
    "campaign_topic_map.csv": LookupFile(
        "campaign_topic_map",
        _layout(
            asset="Asset",
            campaign_name="Campaign Name",
            campaign_topic="Campaign Topic",
            true_name="True Name",
        ),
    ),
    "lcid_map.csv": LookupFile(
        CODE_MAPS_TABLE, _layout(map_key="Lcid", country_name="CountryName"), "lcid"
    ),
    "price_map.csv": LookupFile(
        CODE_MAPS_TABLE, _layout(map_key="concat", price="price"), "price"
    ),
    "asset_map.csv": LookupFile(
        CODE_MAPS_TABLE,
        _layout(map_key="Concat", asset_type="downloadtype", asset_code="code"),
        "asset",
    ),
    "catalog_map.csv": LookupFile(
        CODE_MAPS_TABLE,
        _layout(
            map_key="MPN",
            business_unit="Business unit",
            model_no="Model #",
            category="Category",
        ),
        "catalog",
    ),
}
