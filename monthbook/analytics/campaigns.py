"""Campaign trends and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from monthbook.functions.fiscal import MONTH_LABELS, fiscal_year, month_index
from monthbook.functions.measures import safe_divide, total
from monthbook.jobs.report_rows import ReportRows
from monthbook.operators.columns import stamp_period
from monthbook.periods import PERIOD
from monthbook.plans.campaigns import CAMPAIGN_ASSETS, CAMPAIGN_TREND, GATED_CONTENT

# m01_jul to m12_jun
MONTH_COLUMNS = ["m" + label.lower().replace("-", "_") for label in MONTH_LABELS]


def campaign_monthly_trend(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute monthly impressions, click rate and leads per campaign, with prior-month and year-to-date impressions."""
    prior_month_window = (
        Window.partitionBy("campaign_name")
        .orderBy(month_index(PERIOD))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("campaign_name", fiscal_year(PERIOD)).orderBy(
        PERIOD
    )
    return (
        ReportRows(spark, data_dir, published_dir)[CAMPAIGN_TREND]
        .groupBy("campaign_name", PERIOD)
        .agg(
            total("campaign_impressions").alias("impressions"),
            total("click_through").alias("click_throughs"),
            (total("contact_us") + total("buy_now")).alias("leads"),
        )
        .withColumn("click_rate", safe_divide("click_throughs", "impressions"))
        .withColumn(
            "previous_impressions", F.sum("impressions").over(prior_month_window)
        )
        .withColumn("ytd_impressions", F.sum("impressions").over(ytd_window))
    )


def downloads_by_fiscal_month(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Sum asset and gated downloads by topic and fiscal year, pivoted to one column per month from July to June."""
    columns_by_report = {
        CAMPAIGN_ASSETS: [
            "'asset' AS channel",
            "campaign_topic AS topic",
            "event_count AS downloads",
        ],
        GATED_CONTENT: [
            "'gated' AS channel",
            "topic_name AS topic",
            "download AS downloads",
        ],
    }
    month_exprs = [
        f"sum(IF(fiscal_month = {month}, downloads, 0)) AS {name}"
        for month, name in enumerate(MONTH_COLUMNS, 1)
    ]
    return (
        ReportRows(spark, data_dir, published_dir)
        .stacked(columns_by_report)
        .groupBy("channel", PERIOD, "topic")
        .agg(total("downloads").alias("downloads"))
        .transform(stamp_period, "fiscal_year", "fiscal_month")
        .groupBy("channel", "fiscal_year", "topic")
        .agg(*map(expr, month_exprs), F.sum("downloads").alias("year_total"))
    )
