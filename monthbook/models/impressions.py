"""Forecast inline impressions by country to help detect incomplete or inflated extracts.

Countries share the same seasonality but are individually noisy, so the forecast is top-down: the total for the same
month a year earlier, times recent year-over-year growth in the total, times the country's recent share of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from monthbook.functions.fiscal import month_index, index_to_period
from monthbook.functions.measures import total
from monthbook.periods import PERIOD
from monthbook.plans.content import INLINE_CONTENT
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs

TEST_MONTHS = 6
GROWTH_MONTHS = 4
HALF_LIFE_MONTHS = 6


def _recency_weight(months_ago: int | Column) -> float | Column:
    return 0.5 ** (months_ago / HALF_LIFE_MONTHS)


def compute_seasonal_factors(totals: dict[int, int], test_start: int) -> list[float]:
    """Return each test month's expected total as a multiple of the recency-weighted sum of the training totals.

    ``totals`` maps each training month's index to its total. A month with no prior-year traffic falls back to the
    recency-weighted mean.
    """
    weights = {month: _recency_weight(test_start - month) for month in totals}
    weighted_sum = sum(weights[month] * totals[month] for month in totals)
    if weighted_sum <= 0:
        return [0.0] * TEST_MONTHS
    weighted_mean = weighted_sum / sum(weights.values())
    comparable_months = [month for month in sorted(totals) if totals.get(month - 12)][
        -GROWTH_MONTHS:
    ]
    current_sum, prior_year_sum = (
        sum(totals[month - lag] for month in comparable_months) for lag in (0, 12)
    )
    growth = current_sum / prior_year_sum if comparable_months else 1.0
    prior_year_totals = [
        totals.get(test_start + offset - 12) for offset in range(TEST_MONTHS)
    ]
    return [
        (prior_total * growth if prior_total else weighted_mean) / weighted_sum
        for prior_total in prior_year_totals
    ]


def forecast_country_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's inline impressions for the latest six months from the months before them."""
    monthly = materialize(
        INLINE_CONTENT.feed.rows(Inputs(spark, data_dir))
        .filter("access_country_name IS NOT NULL")
        .groupBy("access_country_name", month_index(PERIOD).alias("month"))
        .agg(total("impressions").alias("impressions"))
        .withColumn("traffic", greatest("impressions", lit(0)))
    )
    totals = dict(monthly.groupBy("month").agg(F.sum("traffic")).collect())
    test_start = max(totals, default=0) - TEST_MONTHS + 1
    factors = compute_seasonal_factors(
        {month: totals[month] for month in sorted(totals) if month < test_start},
        test_start,
    )

    months_ago = test_start - col("month")
    return (
        monthly.groupBy("access_country_name")
        .agg(
            F.sum(
                when(months_ago > 0, col("traffic") * _recency_weight(months_ago))
            ).alias("recent_traffic"),
            map_from_entries(collect_list(struct("month", "impressions"))).alias(
                "by_month"
            ),
        )
        .filter("recent_traffic IS NOT NULL")
        .select("*", posexplode(lit(factors)).alias("ahead", "factor"))
        .withColumn("month", col("ahead") + test_start)
        .withColumn(PERIOD, index_to_period("month"))
        .selectExpr(
            "access_country_name",
            PERIOD,
            "coalesce(try_element_at(by_month, month), 0) AS actual",
            "coalesce(try_element_at(by_month, month - 12), 0) AS last_year",
            "recent_traffic * factor AS forecast",
        )
    )
