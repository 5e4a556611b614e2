"""Predict click-through rate by campaign and banner size as a baseline for recent months.

The prediction starts at the overall rate and is adjusted in turn for banner size, campaign and their interaction, each
time by the ratio of observed clicks to currently expected clicks. Values unseen in training get no adjustment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from monthbook.functions.fiscal import month_index
from monthbook.functions.measures import safe_divide, total
from monthbook.operators.joins import with_group_aggregates
from monthbook.periods import PERIOD
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs

TEST_MONTHS = 3

# Pseudo-counts added to the numerator and denominator of each adjustment, so small samples have little effect. Pairs
# need a much stronger prior, because banner size and campaign already explain nearly all of a pair's rate.
PRIOR_CLICKS = 5
PAIR_PRIOR_CLICKS = 500

PAIR_KEYS = ("campaign_name", "banner_size")


def _smoothed_ratio(observed: Column, expected: Column, prior_clicks: int) -> Column:
    return (observed + prior_clicks) / (expected + prior_clicks)


def fit_rates(pairs: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to each campaign/size pair, fitted on ``train_impressions`` and ``train_clicks``."""
    rate = col("predicted_rate")
    observed = col("train_clicks")
    expected = rate * col("train_impressions")
    overall_rate = pairs.select(
        safe_divide(F.sum(observed), F.sum("train_impressions"))
    ).first()[0]
    pairs = pairs.withColumn("predicted_rate", lit(overall_rate).cast("double"))
    for factor in ("banner_size", "campaign_name"):
        correction = _smoothed_ratio(
            F.sum(observed), F.sum(expected), PRIOR_CLICKS
        ).alias("correction")
        pairs = with_group_aggregates(pairs, [factor], correction)
        pairs = pairs.withColumn("predicted_rate", rate * col("correction")).drop(
            "correction"
        )
    final_rate = rate * _smoothed_ratio(observed, expected, PAIR_PRIOR_CLICKS)
    return pairs.withColumn(
        "predicted_rate", when(final_rate > 1, 1.0).otherwise(final_rate)
    )


def predict_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click-through rate of each campaign and banner size in the latest three months from earlier ones."""
    df = (
        CAMPAIGN_TREND.feed.rows(Inputs(spark, data_dir))
        .filter(
            "campaign_impressions > 0 AND click_through BETWEEN 0 AND campaign_impressions"
        )
        .withColumn("month", month_index(PERIOD))
    )
    is_test = col("month") > df.select(F.max("month") - TEST_MONTHS).first()[0]
    pairs = df.groupBy(*PAIR_KEYS).agg(
        total(when(~is_test, col("campaign_impressions"))).alias("train_impressions"),
        total(when(~is_test, col("click_through"))).alias("train_clicks"),
        total(when(is_test, col("campaign_impressions"))).alias("impressions"),
        total(when(is_test, col("click_through"))).alias("click_throughs"),
    )
    return (
        fit_rates(materialize(pairs))
        .filter("impressions > 0")
        .drop("train_impressions", "train_clicks")
    )
