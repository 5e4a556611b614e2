"""Partner metrics across reports and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, when

from monthbook.functions.fiscal import month_index, date_to_period
from monthbook.jobs.report_rows import ReportRows
from monthbook.periods import PERIOD
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.plans.content import INLINE_CONTENT
from monthbook.plans.ecommerce import ECOMMERCE
from monthbook.plans.placements import OS_CAMPAIGN
from monthbook.sources.feeds import with_period
from monthbook.sources.inputs import Inputs

# Maps each scorecard metric to its source report and the column to sum.
SCORECARD_METRICS = {
    "revenue": (ECOMMERCE, "total_revenue"),
    "click_throughs": (CAMPAIGN_TREND, "click_through"),
    "inline_impressions": (INLINE_CONTENT, "impressions"),
    "os_clicks": (OS_CAMPAIGN, "click"),
}


def partner_scorecard(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Combine metrics from four reports into one row per non-null partner and month.

    A metric is null if the partner is absent from its report. The reports are unioned and aggregated once to avoid
    join fan-out.
    """
    columns = {
        report: ["partner", f"coalesce({column}, 0) AS {metric}"]
        for metric, (report, column) in SCORECARD_METRICS.items()
    }
    return (
        ReportRows(spark, data_dir, published_dir)
        .stacked(columns)
        .filter("partner IS NOT NULL")
        .groupBy(PERIOD, "partner")
        .agg(*(F.sum(metric).alias(metric) for metric in SCORECARD_METRICS))
        .withColumn(
            "reports",
            expr(
                " + ".join(f"int({metric} IS NOT NULL)" for metric in SCORECARD_METRICS)
            ),
        )
    )


def partner_live_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partner's spans of consecutive months with content impressions, labeled live, resumed or stopped."""
    content_df = Inputs(spark, data_dir)["inline_fact"]
    latest_period = content_df.select(date_to_period(F.max("report_month"))).scalar()
    partner_window = Window.partitionBy("partner")
    outcome = (
        when(col("last_period") == latest_period, "live")
        .when(col("last_period") < F.max("last_period").over(partner_window), "resumed")
        .otherwise("stopped")
    )
    return (
        with_period(content_df.filter("partner IS NOT NULL AND impressions > 0"))
        .groupBy("partner", PERIOD)
        .agg(F.sum("impressions").alias("impressions"))
        # Gaps and islands: month index minus row number is constant across consecutive months.
        .withColumn(
            "run",
            month_index(PERIOD) - row_number().over(partner_window.orderBy(PERIOD)),
        )
        .groupBy("partner", "run")
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            count("*").cast("int").alias("live_months"),
            F.sum("impressions").alias("impressions"),
        )
        .withColumn("outcome", outcome)
        .drop("run")
    )
