"""Partner map maintenance: fuzzy name matching, entity resolution and roll-up hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, trim

from monthbook.functions.keys import ascii_lower
from monthbook.functions.measures import total
from monthbook.operators.graphs import connected_components, resolve_roots
from monthbook.operators.history import union_all
from monthbook.operators.joins import (
    join_matching_nulls,
    with_group_aggregates,
    without_keys,
)
from monthbook.operators.spelling import find_closest_match
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs


def _union_partner_rows(tables: list[DataFrame], *columns: str) -> DataFrame:
    return union_all(table.select("partner", *columns) for table in tables).filter(
        "partner IS NOT NULL"
    )


def suggest_partner_mappings(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest mapped name for each unmapped partner, ignoring surrounding spaces and ASCII case."""
    partner_map, *feeds = Inputs(spark, data_dir).open(
        "partner_map", "inline_fact", "ecomm_fact"
    )
    normalized_name = ascii_lower(trim("partner")).alias("form")
    mapped_df = _union_partner_rows([partner_map])
    partner_counts = (
        _union_partner_rows(feeds).groupBy("partner").agg(count("*").alias("feed_rows"))
    )
    unmapped_df = without_keys(partner_counts, mapped_df, ["partner"])
    candidates_df = mapped_df.distinct().select(
        col("partner").alias("suggestion"), normalized_name
    )
    return find_closest_match(
        unmapped_df.select("*", normalized_name), candidates_df, max_distance
    ).drop("form")


def partner_rollup_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each content partner to the root of its roll-up hierarchy and sum impressions per root.

    If a partner has multiple parents, the smallest name is used. The root of a cycle is its smallest name.
    """
    partner_map, content_df = Inputs(spark, data_dir).open("partner_map", "inline_fact")
    child_partners = partner_map.filter("partner != partner_rollup")
    edges = child_partners.groupBy(col("partner").alias("node")).agg(
        F.min("partner_rollup").alias("parent")
    )
    partner_totals = materialize(
        _union_partner_rows([content_df], "impressions")
        .groupBy("partner")
        .agg(total("impressions").alias("impressions"))
        .join(
            resolve_roots(edges).withColumnRenamed("node", "partner"), "partner", "left"
        )
        .selectExpr(
            "partner",
            "coalesce(root, partner) AS root_partner",
            "int(coalesce(hops, 0)) AS hops",
            "coalesce(circular, false) AS circular",
            "impressions",
        )
    )
    return with_group_aggregates(
        partner_totals, ["root_partner"], F.sum("impressions").alias("root_impressions")
    )


def partner_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partner names connected by shared subscriber IDs and label each group with its most frequent name."""
    pair_counts = materialize(
        _union_partner_rows(
            Inputs(spark, data_dir).open("ecomm_fact", "campaign_fact"), "subscriber_id"
        )
        .groupBy("partner", "subscriber_id")
        .agg(count("*").alias("feed_rows"))
    )
    # Link each of a subscriber's names to the smallest one to connect them without generating all pairwise edges.
    subscribers = (
        pair_counts.filter("subscriber_id IS NOT NULL")
        .groupBy("subscriber_id")
        .agg(F.min("partner").alias("b"))
    )
    edges = join_matching_nulls(pair_counts, subscribers, ["subscriber_id"]).selectExpr(
        "partner AS a", "b"
    )
    partner_components = materialize(
        pair_counts.selectExpr("partner", "feed_rows", "0 AS subscribers")
        .union(subscribers.selectExpr("b", "0", "1"))
        .groupBy("partner")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("subscribers").alias("subscribers"),
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "partner"),
            "partner",
            "left",
        )
        .withColumn("root", coalesce("root", "partner"))
    )
    return with_group_aggregates(
        partner_components,
        ["root"],
        min_by("partner", struct(-col("feed_rows"), "partner")).alias("group_name"),
        count("*").alias("group_names"),
        F.sum("subscribers").alias("group_subscribers"),
    ).drop("root", "subscribers")
