"""Revenue and cart funnel metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    count_distinct,
    expr,
    grouping_id,
)

from monthbook.functions.measures import safe_divide, total
from monthbook.jobs.report_rows import ReportRows
from monthbook.operators.columns import stamp_period
from monthbook.operators.joins import with_group_aggregates
from monthbook.periods import PERIOD
from monthbook.plans.ecommerce import ECOMMERCE
from monthbook.plans.placements import CONSOLE, DEVICE_RECOMMENDATIONS
from monthbook.session import materialize


def partner_region_revenue(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute cart revenue, regional revenue share and unpriced quantity by partner, month and region."""
    unpriced_qty = expr(
        "IF(add_to_cart_qty > 0 AND total_revenue IS NULL, add_to_cart_qty, 0)"
    )
    partner_totals = materialize(
        ReportRows(spark, data_dir, published_dir)[ECOMMERCE]
        .groupBy(
            PERIOD,
            coalesce("partner_rollup", "partner").alias("partner_name"),
            "sales_region",
        )
        .agg(
            total("logos_served").alias("logos_served"),
            total("add_to_cart_qty").alias("cart_qty"),
            total("total_revenue").alias("revenue"),
            total(unpriced_qty).alias("unpriced_qty"),
        )
    )
    joined_df = with_group_aggregates(
        partner_totals,
        [PERIOD, "sales_region"],
        F.sum("revenue").alias("region_revenue"),
    )
    return joined_df.withColumn(
        "region_share", safe_divide("revenue", "region_revenue")
    ).drop("region_revenue")


def revenue_fiscal_rollup(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Roll up revenue and active partner counts with subtotals. ``depth`` is a row's number of grouping levels."""
    levels = ["fiscal_year", "fiscal_quarter", "sales_region", "partner_type"]
    return (
        ReportRows(spark, data_dir, published_dir)[ECOMMERCE]
        .transform(stamp_period, "fiscal_year", "fiscal_quarter")
        .groupBy(*levels, "partner")
        .agg(count("*").alias("rows"), F.sum("total_revenue").alias("revenue"))
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("rows").alias("row_count"),
            total("revenue").alias("revenue"),
            count_distinct("partner").alias("partners"),
        )
        .select("depth", *levels, "row_count", "revenue", "partners")
    )


def cart_funnel_by_program(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute impression-to-details-to-cart rates, as ratios of sums, by commerce report, program and fiscal year."""
    metrics = {
        ECOMMERCE: "logos_served",
        DEVICE_RECOMMENDATIONS: "impression",
        CONSOLE: "impression",
    }
    columns = {
        report: [
            "program",
            f"{metrics[report]} AS shown",
            "view_details",
            "add_to_cart",
        ]
        for report in metrics
    }
    return (
        ReportRows(spark, data_dir, published_dir)
        .stacked(columns)
        .transform(stamp_period, "fiscal_year")
        .groupBy("report", "fiscal_year", "program")
        .agg(
            total("shown").alias("shown"),
            total("view_details").alias("details"),
            total("add_to_cart").alias("carts"),
        )
        .withColumns(
            {
                "detail_rate": safe_divide("details", "shown"),
                "cart_rate": safe_divide("carts", "details"),
            }
        )
    )
