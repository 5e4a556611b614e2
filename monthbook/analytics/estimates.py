"""Approximate metrics from bounded-size sketches, used where exact results would require shuffling entire feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from monthbook.functions.fiscal import fiscal_year
from monthbook.operators.history import union_all
from monthbook.periods import PERIOD
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.plans.ecommerce import ECOMMERCE
from monthbook.plans.placements import OS_CAMPAIGN
from monthbook.sources.feeds import with_period
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import PeriodTable

# 2^15 registers: at most 32 kB per sketch, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# Dimensions for distinct counts, mapped to their key columns.
REACH_DIMENSIONS = {
    "partners": ("partner",),
    "products": ("pn",),
    "placements": ("partner", "pn"),
}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Reports with a missing-partner audit, paired with the audited metric.
AUDITED_TRAFFIC_METRICS = (
    (ECOMMERCE, "logos_served"),
    (CAMPAIGN_TREND, "campaign_impressions"),
    (OS_CAMPAIGN, "impression"),
)


def store_reach_sketches(content_df: DataFrame, outputs: Outputs) -> PeriodTable:
    """Write HyperLogLog sketches for each feed and month in the input, leaving other months unchanged."""
    # Hash the values first: a sketch accepts only one column and would ignore empty strings.
    sketch_aggs = [
        hll_sketch_agg(
            when(
                expr(" AND ".join(f"{column} IS NOT NULL" for column in columns)),
                xxhash64(*columns),
            ),
            HLL_LG_CONFIG_K,
        ).alias(name)
        for name, columns in REACH_DIMENSIONS.items()
    ]
    sketches_df = (
        with_period(content_df)
        .groupBy("feed", PERIOD)
        .agg(count("*").alias("row_count"), *sketch_aggs)
    )
    return outputs.save_months(sketches_df, None, "summaries", "content_reach")


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts at month, fiscal-year and all-time grain."""
    grain_expr = (
        f"stack(3, 'month', {PERIOD}, 'year', fiscal_year, 'all', 0) AS (grain, span)"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in REACH_DIMENSIONS
    ]
    return (
        sketches_df.withColumn("fiscal_year", fiscal_year(PERIOD))
        .selectExpr("*", grain_expr)
        .groupBy("feed", "grain", "span")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_content_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each content feed's distinct partners, products and placements from stored monthly sketches."""
    sketch_table = store_reach_sketches(
        Inputs(spark, data_dir)["inline_fact"], Outputs(spark, output_dir)
    )
    return estimate_reach(sketch_table.read())


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-row traffic percentiles for null and non-null partners, to evaluate the audit threshold."""
    inputs = Inputs(spark, data_dir)
    inputs.open(*(report.feed.table for report, _ in AUDITED_TRAFFIC_METRICS))
    traffic_df = union_all(
        report.feed.rows(inputs).selectExpr(
            f"'{report.name}' AS report", PERIOD, "partner", f"{metric} AS traffic"
        )
        for report, metric in AUDITED_TRAFFIC_METRICS
    )
    return (
        traffic_df.filter("traffic IS NOT NULL")
        .groupBy(
            "report",
            fiscal_year(PERIOD).alias("fiscal_year"),
            isnotnull("partner").alias("is_named"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("traffic") > inputs.rules.audit_threshold).alias(
                "over_threshold"
            ),
            percentile_approx(
                "traffic", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
