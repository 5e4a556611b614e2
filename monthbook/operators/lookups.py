"""Enrich rows by joining the manually maintained lookup tables.

These joins do not use broadcast hints. Spark compares a lookup's size on disk with the broadcast threshold, so small
lookups are broadcast without shuffling the feed. A lookup that exceeds the threshold falls back to a shuffle join,
where adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from monthbook.functions.measures import parse_currency
from monthbook.operators.columns import require_columns
from monthbook.operators.joins import join_matching_nulls


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, lookup_key: str, *columns: str
) -> DataFrame:
    """Left join the given columns from a lookup table.

    The join uses exact, null-safe equality, and unmatched rows get nulls. Lookups are never implicitly deduplicated:
    a duplicate lookup key produces one output row per match, which also duplicates the row's measures.
    """
    require_columns(lookup_df, [lookup_key, *columns], "the lookup")
    conflicting_columns = [name for name in columns if name in rows.columns]
    if conflicting_columns:
        raise ValueError(
            f"the rows already have the columns {', '.join(conflicting_columns)}"
        )
    return join_matching_nulls(
        rows,
        lookup_df.selectExpr(f"{lookup_key} AS {join_key}", *columns),
        [join_key],
        "left",
    )


def get_code_map(code_maps: DataFrame, map_name: str) -> DataFrame:
    """Return the named lookup from the shared ``code_maps`` table, keyed by ``map_key``."""
    return code_maps.filter(col("map_name") == map_name)


def enrich_partner(rows: DataFrame, partner_map: DataFrame, *columns: str) -> DataFrame:
    """Add any of ``partner_rollup``, ``partner_type`` and ``account_type`` by partner name."""
    return lookup_join(rows, partner_map, "partner", "partner", *columns)


def enrich_product(rows: DataFrame, product_map: DataFrame, *columns: str) -> DataFrame:
    """Add any of ``product`` and ``model`` by product number."""
    return lookup_join(rows, product_map, "pn", "pn", *columns)


def enrich_geo(rows: DataFrame, geo_map: DataFrame, country: str) -> DataFrame:
    """Add ``sales_region`` by joining on the given country column."""
    return lookup_join(rows, geo_map, country, "country_name", "sales_region")


def enrich_locale(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Add ``country_name`` by locale code."""
    return lookup_join(
        rows, get_code_map(code_maps, "lcid"), "lcid", "map_key", "country_name"
    )


def enrich_price(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Add the ``price`` string and numeric ``price_amount`` by ``concat_key``, parsing each price before the join."""
    prices_df = get_code_map(code_maps, "price").withColumn(
        "price_amount", parse_currency("price")
    )
    return lookup_join(
        rows, prices_df, "concat_key", "map_key", "price", "price_amount"
    )


def enrich_campaign_by_asset(
    rows: DataFrame, campaign_topic_map: DataFrame
) -> DataFrame:
    """Add ``campaign_topic`` and ``campaign_name`` by asset."""
    return lookup_join(
        rows, campaign_topic_map, "asset", "asset", "campaign_topic", "campaign_name"
    )


def enrich_campaign_by_name(
    rows: DataFrame, campaign_topic_map: DataFrame
) -> DataFrame:
    """Add ``campaign_topic`` and ``true_name`` by campaign name, fanning out to one row per mapped asset."""
    return lookup_join(
        rows,
        campaign_topic_map,
        "campaign_name",
        "campaign_name",
        "campaign_topic",
        "true_name",
    )


def enrich_asset_code(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Add ``asset_type`` and ``asset_code`` by ``asset_key``."""
    return lookup_join(
        rows,
        get_code_map(code_maps, "asset"),
        "asset_key",
        "map_key",
        "asset_type",
        "asset_code",
    )


def enrich_catalog(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Add ``model_no``, ``category`` and ``business_unit`` from the manufacturer's catalog by product number."""
    return lookup_join(
        rows,
        get_code_map(code_maps, "catalog"),
        "pn",
        "map_key",
        "model_no",
        "category",
        "business_unit",
    )


def get_unambiguous_partner_types(
    partner_map: DataFrame, output_column: str
) -> DataFrame:
    """Return one row per non-null partner with exactly one distinct non-null type, aliased as ``output_column``."""
    return (
        partner_map.groupBy("partner")
        .agg(
            F.min("partner_type").alias(output_column),
            F.max("partner_type").alias("_greatest"),
        )
        .filter(isnotnull("partner") & (col(output_column) == col("_greatest")))
        .drop("_greatest")
    )
