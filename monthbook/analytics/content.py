"""Product content engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from monthbook.functions.fiscal import month_index
from monthbook.functions.measures import safe_divide, total
from monthbook.jobs.report_rows import ReportRows
from monthbook.operators.columns import stamp_period
from monthbook.periods import PERIOD
from monthbook.plans.content import (
    AR_INTERACTIONS,
    INLINE_CONTENT,
    QUARTERLY_REVIEW,
    WIDGETS,
)
from monthbook.rules import UNMAPPED


def inline_year_over_year(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute inline engagement and year-over-year impression growth by month, region and product category."""
    yoy_window = (
        Window.partitionBy("sales_region", "category")
        .orderBy(month_index(PERIOD))
        .rangeBetween(-12, -12)
    )
    return (
        ReportRows(spark, data_dir, published_dir)[INLINE_CONTENT]
        .groupBy(PERIOD, "sales_region", "category")
        .agg(
            total("impressions").alias("impressions"),
            total("interacted").alias("interacted"),
        )
        .withColumn("engagement_rate", safe_divide("interacted", "impressions"))
        .withColumn("last_year_impressions", F.sum("impressions").over(yoy_window))
        .withColumn(
            "growth",
            safe_divide(
                expr("impressions - last_year_impressions"), "last_year_impressions"
            ),
        )
    )


def top_models_by_region(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None = None,
    places: int = 10,
) -> DataFrame:
    """Return the top mapped product models by augmented-reality interactions for each region and fiscal year.

    A model's share is relative to all interactions in the region, including those of unmapped products.
    """
    # Models come from the product lookup table, which bounds the partition size.
    region_window = Window.partitionBy("fiscal_year", "sales_region")
    return (
        ReportRows(spark, data_dir, published_dir)[AR_INTERACTIONS]
        .groupBy("fiscal_year", "sales_region", "product")
        .agg(total("interactions").alias("interactions"))
        .withColumn(
            "region_share",
            safe_divide("interactions", F.sum("interactions").over(region_window)),
        )
        .filter(col("product") != UNMAPPED)
        .withColumn(
            "place",
            row_number().over(region_window.orderBy(desc("interactions"), "product")),
        )
        .filter(col("place") <= places)
        .select(
            "fiscal_year",
            "sales_region",
            "place",
            "product",
            "interactions",
            "region_share",
        )
    )


def quarterly_review_widget_mix(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute usage of each content widget by calendar quarter and business unit."""
    group_columns = ["calendar_year", "calendar_quarter", "business_unit"]
    return (
        ReportRows(spark, data_dir, published_dir)[QUARTERLY_REVIEW]
        .transform(stamp_period, "calendar_year")
        .groupBy(*group_columns)
        .agg(*(total(metric).alias(metric) for metric in ("impressions", *WIDGETS)))
        .withColumn("all_uses", expr(" + ".join(WIDGETS)))
        .unpivot(
            [*group_columns, "impressions", "all_uses"], list(WIDGETS), "widget", "uses"
        )
        .select(
            *group_columns,
            "widget",
            "uses",
            "impressions",
            safe_divide(col("uses") * 1000.0, "impressions").alias("uses_per_thousand"),
            safe_divide("uses", "all_uses").alias("widget_share"),
        )
    )
