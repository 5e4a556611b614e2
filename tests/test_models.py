"""Check that the models outperform naive baselines on held-out data, avoid data leakage and handle small datasets."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from monthbook.models.click_through import predict_click_through
from monthbook.models.impressions import forecast_country_impressions
from monthbook.models.partner_type import predict_partner_type
from monthbook.statements import render_statement
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_feed_row,
    sample_data_dir,
    values,
)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "facts", "prediction", "greatest"),
    [
        (predict_click_through, "recent_clicks", "predicted_rate", 1),
        (
            forecast_country_impressions,
            "recent_country_impressions",
            "forecast",
            math.inf,
        ),
        (predict_partner_type, "labelled_partners", "confidence", 1),
    ],
)
def test_actuals_match_reference_and_predictions_are_in_range(
    request, spark, data, job, facts, prediction, greatest
):
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    conn = connect_duckdb(data_dir)
    expected = conn.sql(render_statement(facts))
    common_columns = [name for name in expected.columns if name in result_df.columns]
    assert to_multiset(result_df, *common_columns) == to_multiset(
        expected.select(*common_columns).fetchall()
    )
    assert all(
        math.isfinite(value) and 0 <= value <= greatest
        for value in values(result_df, prediction)
    )


def test_click_rate_error_is_at_most_one_third_of_baseline(spark):
    data_dir = sample_data_dir("0.1")
    overall_rate = (
        connect_duckdb(data_dir)
        .sql(render_statement("recent_clicks"))
        .fetchall()[0][-1]
    )
    rows = values(
        predict_click_through(spark, data_dir),
        "impressions",
        "click_throughs",
        "predicted_rate",
    )
    error = sum(
        impressions * (rate - clicks / impressions) ** 2
        for impressions, clicks, rate in rows
    )
    assert (
        error
        <= sum(
            impressions * (overall_rate - clicks / impressions) ** 2
            for impressions, clicks, _ in rows
        )
        / 3
    )


def test_forecast_outperforms_prior_year_baseline(spark):
    rows = forecast_country_impressions(spark, sample_data_dir("0.1")).collect()
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error <= 0.95 * sum(abs(row.last_year - row.actual) for row in rows)


def test_partner_type_model_outperforms_majority_class_baseline(spark, outputs):
    partners = predict_partner_type(
        spark, sample_data_dir("0.1"), outputs.folder
    ).collect()
    [(majority_class, _)] = Counter(
        row.known_type for row in partners if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in partners if row.split == "test" and row.feed_rows >= 10]
    gain = sum(
        (row.known_type == row.predicted_type) - (row.known_type == majority_class)
        for row in test_rows
    )
    assert len(test_rows) >= 50 and gain / len(test_rows) >= 0.2
    proposals_df = spark.read.parquet(outputs.path("proposals", "partner_types"))
    assert to_multiset(proposals_df, "partner") == to_multiset(
        row.partner for row in partners if row.split == "unlabelled"
    )


def test_held_out_clicks_do_not_affect_predicted_rate(spark, tables):
    def predict_rates(clicks_by_month: dict[str, int]) -> list:
        rows = [
            make_feed_row(m, "trend", campaign_impressions=100, click_through=clicks)
            for m, clicks in clicks_by_month.items()
        ]
        return values(
            predict_click_through(spark, tables(campaign_fact=rows)), "predicted_rate"
        )

    assert predict_rates({"2023-04": 10, "2023-05": 0, "2023-07": 0}) == pytest.approx(
        [0.1]
    )
    assert predict_rates(
        {"2023-04": 10, "2023-05": 90, "2023-07": 90}
    ) == pytest.approx([0.1])
    assert predict_rates({"2023-05": 10, "2023-07": 10}) == [None]


def test_held_out_impressions_do_not_affect_forecast(spark, tables):
    def run_forecast(recent_impressions: int) -> dict:
        impressions_by_month = {
            "2022-02": 50,
            "2022-12": 70,
            "2023-01": recent_impressions,
            "2023-06": recent_impressions,
        }
        rows = [
            make_feed_row(month, "inline", access_country_name="Peru", impressions=n)
            for month, n in impressions_by_month.items()
        ]
        return dict(
            values(
                forecast_country_impressions(spark, tables(inline_fact=rows)),
                "fiscal_period",
                "forecast",
            )
        )

    assert run_forecast(1) == run_forecast(1_000_000)


def test_held_out_labels_are_excluded_from_training(spark, tables):
    def predict_types(**labels: str) -> dict:
        programs = {"a": "Shops", "bb": "Trade", "tests": "Shops", "new": "Trade"}
        data_dir = tables(
            inline_fact=[
                make_feed_row("2022-07", "ar", partner=name, program=p)
                for name, p in programs.items()
            ]
            * 5,
            partner_map=[
                {"partner": name, "partner_type": label}
                for name, label in labels.items()
            ],
        )
        return dict(
            values(predict_partner_type(spark, data_dir), "partner", "predicted_type")
        )

    predictions = predict_types(a="Retailer", bb="Reseller", tests="Held out")
    assert predictions == {
        "a": "Retailer",
        "bb": "Reseller",
        "tests": "Retailer",
        "new": "Reseller",
    }
    assert set(predict_types(a="Retailer", tests="Held out").values()) == {"Retailer"}
    assert set(predict_types(tests="Held out").values()) == {None}
