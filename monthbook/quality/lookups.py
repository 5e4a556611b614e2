"""Checks on the manually maintained lookups: duplicate or missing keys, stale values and invalid prices.

Each check aggregates the feeds to one row per key before joining to a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    ltrim,
    trim,
    when,
)

from monthbook.functions.cells import cast_cell_sql
from monthbook.functions.keys import ascii_lower
from monthbook.functions.measures import is_price, total
from monthbook.operators.history import union_all
from monthbook.operators.joins import join_matching_nulls, without_keys
from monthbook.operators.lookups import get_code_map
from monthbook.operators.ranking import number_rows
from monthbook.operators.values import fill_default
from monthbook.periods import PERIOD
from monthbook.plans import ecommerce
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.plans.content import INLINE_CONTENT
from monthbook.rules import UNMAPPED
from monthbook.sources.feeds import with_period
from monthbook.sources.inputs import Inputs

KEY = ["lookup", "lookup_key"]

# Join keys for each lookup, as (feed column, lookup column).
CONTENT_LOOKUPS = {
    "partner_map": ("partner", "partner"),
    "product_map": ("pn", "pn"),
    "geo_map": ("access_country_name", "country_name"),
}
CAMPAIGN_LOOKUPS = {"campaign_topic_map": ("campaign_name", "campaign_name")}


def _extract_lookup_keys(
    feed: DataFrame, lookups: dict[str, tuple[str, str]], traffic_column: str
) -> DataFrame:
    """Unpivot the join keys into one row per feed row and lookup, in a single pass over the feed."""
    stack_args = ", ".join(
        f"'{lookup}', {column}" for lookup, (column, _) in lookups.items()
    )
    return feed.selectExpr(
        f"stack({len(lookups)}, {stack_args}) AS (lookup, lookup_key)",
        f"{traffic_column} AS traffic",
        PERIOD,
    )


def audit_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and impressions that each duplicate lookup key adds to the inline and campaign reports."""
    inputs = Inputs(spark, data_dir)
    inputs.open("inline_fact", "campaign_fact", *CONTENT_LOOKUPS, *CAMPAIGN_LOOKUPS)
    entries = union_all(
        inputs[lookup].selectExpr(
            f"'{lookup}' AS lookup", f"{key} AS lookup_key", "array(*) AS entry"
        )
        for lookup, (_, key) in (CONTENT_LOOKUPS | CAMPAIGN_LOOKUPS).items()
    )
    duplicate_keys = (
        entries.groupBy(*KEY)
        .agg(
            count("*").alias("map_rows"),
            count_distinct("entry").alias("distinct_map_rows"),
        )
        .filter("map_rows > 1")
    )
    feed_key_counts = (
        _extract_lookup_keys(
            INLINE_CONTENT.feed.rows(inputs), CONTENT_LOOKUPS, "impressions"
        )
        .union(
            _extract_lookup_keys(
                CAMPAIGN_TREND.feed.rows(inputs),
                CAMPAIGN_LOOKUPS,
                "campaign_impressions",
            )
        )
        .groupBy(*KEY)
        .agg(count("*").alias("feed_rows"), total("traffic").alias("traffic"))
    )
    return join_matching_nulls(feed_key_counts, duplicate_keys, KEY).selectExpr(
        *duplicate_keys.columns,
        "feed_rows",
        "feed_rows * (map_rows - 1) AS added_rows",
        "traffic * (map_rows - 1) AS added_impressions",
    )


def _find_unmapped_content_keys(
    inputs: Inputs, lookups: dict[str, tuple[str, str]]
) -> DataFrame:
    inline_fact, logo_fact, *lookup_tables = inputs.open(
        "inline_fact", "logo_fact", *lookups
    )
    mapped_keys = union_all(
        table.selectExpr(f"'{lookup}' AS lookup", f"{key} AS lookup_key")
        for table, (lookup, (_, key)) in zip(lookup_tables, lookups.items())
    )
    return (
        _extract_lookup_keys(with_period(inline_fact), lookups, "impressions")
        .union(_extract_lookup_keys(with_period(logo_fact), lookups, "impression"))
        .filter("lookup_key IS NOT NULL")
        .groupBy(*KEY)
        .agg(
            count("*").alias("feed_rows"),
            total("traffic").alias("traffic"),
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
        )
        .transform(without_keys, mapped_keys, KEY)
    )


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped partners, products and countries in the content feeds, ranked by descending traffic per lookup."""
    unmapped = _find_unmapped_content_keys(Inputs(spark, data_dir), CONTENT_LOOKUPS)
    return number_rows(
        unmapped, ["lookup"], [desc("traffic"), asc("lookup_key")], "priority"
    )


def suggest_product_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unmapped product numbers to mapped ones, ignoring ASCII case, surrounding spaces and leading zeros.

    If there are several ``candidates``, the smallest is suggested.
    """
    inputs = Inputs(spark, data_dir)
    normalized_pn = ltrim(ascii_lower(trim("pn")), lit("0")).alias("form")
    unmapped = _find_unmapped_content_keys(
        inputs, {"product_map": CONTENT_LOOKUPS["product_map"]}
    )
    candidate_groups = (
        inputs["product_map"]
        .select("pn", normalized_pn)
        .filter("form != ''")
        .groupBy("form")
    )
    return (
        unmapped.withColumnRenamed("lookup_key", "pn")
        .select("pn", "feed_rows", "traffic", normalized_pn)
        .join(
            candidate_groups.agg(
                F.min("pn").alias("suggestion"),
                count_distinct("pn").alias("candidates"),
            ),
            "form",
        )
        .drop("form")
    )


def stale_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale lookup values in the legacy e-commerce master, with their row counts and revenue.

    A value is stale if its key exists in the lookup but no entry for that key has the value. Entries are normalized as
    if read back from a report file: the report's default is applied and null tokens become null. If a key has several
    current values, the smallest is reported.
    """
    inputs = Inputs(spark, data_dir)
    partners, code_maps, countries = inputs.open("partner_map", "code_maps", "geo_map")
    partners = fill_default(partners, partner_type=UNMAPPED)
    # Maps each enriched column to (master join key, lookup table, lookup join key).
    lookup_specs = {
        **dict.fromkeys(
            ["partner_rollup", "partner_type", "account_type"],
            ("partner", partners, "partner"),
        ),
        "country_name": ("lcid", get_code_map(code_maps, "lcid"), "map_key"),
        "sales_region": ("country_name", countries, "country_name"),
    }
    current_values = (
        union_all(
            lookup.selectExpr(
                f"'{name}' column_name",
                f"{cast_cell_sql(key)} lookup_key",
                f"{cast_cell_sql(name)} value",
            )
            for name, (_, lookup, key) in lookup_specs.items()
        )
        .groupBy("column_name", "lookup_key")
        .agg(
            collect_set("value").alias("present_values"),
            bool_or(isnull("value")).alias("gives_null"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {key}, {name}" for name, (key, _, _) in lookup_specs.items()
    )
    stored_values = (
        inputs.old_histories.read(ecommerce.LEGACY_MASTER_FILE, ecommerce.LAYOUT)
        .rows.selectExpr(
            f"stack({len(lookup_specs)}, {stack_args}) (column_name, lookup_key, stored_value)",
            "total_revenue",
        )
        .groupBy("column_name", "lookup_key", "stored_value")
        .agg(count("*").alias("row_count"), total("total_revenue").alias("revenue"))
    )
    return (
        join_matching_nulls(
            stored_values, current_values, ["column_name", "lookup_key"]
        )
        .filter(
            "NOT IF(stored_value IS NULL, gives_null, array_contains(present_values, stored_value))"
        )
        .select(
            *stored_values.columns, array_min("present_values").alias("present_value")
        )
    )


def audit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product added to a cart for a missing, duplicate or unparseable price, and for key collisions."""
    inputs = Inputs(spark, data_dir)
    ecomm_fact, code_maps = inputs.open("ecomm_fact", "code_maps")
    products = (
        ecommerce.filter_reportable_rows(ecomm_fact, inputs)
        .filter("add_to_cart_qty > 0")
        .groupBy("level_1", "level_2", "concat_key")
        .agg(count("*").alias("cart_rows"), F.sum("add_to_cart_qty").alias("cart_qty"))
    )
    prices = (
        get_code_map(code_maps, "price")
        .groupBy(col("map_key").alias("concat_key"))
        .agg(
            count("*").alias("price_rows"), bool_or(is_price("price")).alias("readable")
        )
    )
    finding = (
        when(isnull("price_rows"), "missing")
        .when(col("price_rows") > 1, "repeated")
        .when(col("readable"), "ok")
        .otherwise("unreadable")
    )
    # Window partitions stay small: a concatenated key has at most one product per possible split position.
    products_per_key = count("*").over(Window.partitionBy("concat_key"))
    return products.join(prices, "concat_key", "left").select(
        *products.columns,
        coalesce("price_rows", lit(0)).alias("price_rows"),
        finding.alias("finding"),
        (products_per_key > 1).alias("key_collision"),
    )
