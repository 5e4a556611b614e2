"""Tests for report business rules against hand-computed results, and for published output files."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from monthbook.jobs import reports
from monthbook.jobs.publication import Publication
from monthbook.operators.columns import MissingColumnsError
from monthbook.plans import campaigns, content, ecommerce, placements
from monthbook.rules import Rules
from monthbook.sources.inputs import Inputs
from tests.support import (
    to_multiset,
    make_feed_row,
    make_landing_lines,
    make_legacy_lines,
    values,
    written,
)


def make_cart_row(**overrides) -> dict:
    defaults = {
        "partner": "Acme",
        "program": "Core",
        "lcid": "0409",
        "level_1": "Suite",
        "add_to_cart_qty": 3,
    }
    return make_feed_row("2022-07", **defaults | overrides)


def test_ecommerce_report_publishes_all_outputs(spark, tables, tmp_path):
    data_dir = tables(
        ecomm_fact=[
            make_cart_row(),
            make_cart_row(
                partner=None, subscriber_id="f00d0001", logos_served=5000, level_1=None
            ),
            make_cart_row(partner=None, subscriber_id="unknown", logos_served=1001),
            make_cart_row(partner="1Way"),
            make_cart_row(partner="Dev Sandbox 2"),
            make_cart_row(program="X_PLEASE_CHECK"),
            make_cart_row(program=None),
        ],
        partner_map=[{"partner": "Acme", "partner_type": "Retailer"}],
        geo_map=[{"country_name": "United States", "sales_region": "Americas"}],
        code_maps=[
            {"map_name": "lcid", "map_key": "0409", "country_name": "United States"},
            {"map_name": "price", "map_key": "Suite", "price": "$1,299.99"},
            {"map_name": "price", "map_key": "nan", "price": "TBD"},
        ],
        master_lines=make_legacy_lines(
            1, "ecomm_bi.csv", "Program,Calander Year", "Old,2020.0"
        ),
    )
    output_dir = tmp_path / "output"
    history_df = reports.report_ecommerce(spark, data_dir, str(output_dir))

    assert to_multiset(
        history_df, "partner", "partner_type", "sales_region", "total_revenue"
    ) == to_multiset(
        [
            ("Acme", "Retailer", "Americas", Decimal("3899.97")),
            ("Patch One", "Unmapped", "Americas", None),
        ]
    )
    for records in (
        written(output_dir / "stage/ecommerce/1-2023", "\t"),
        written(output_dir / "export/ecommerce"),
    ):
        actual = [
            (record["Month"], record["Unit Price"], record["Total Revenue"])
            for record in records
        ]
        assert to_multiset(actual) == to_multiset(
            [('="01-Jul"', "$1,299.99", "3899.97"), ('="01-Jul"', "TBD", "")]
        )
    dashboard_rows = [
        (record["Calander Year"], record["Month_num"])
        for record in written(output_dir / "dashboard/ecommerce")
    ]
    assert to_multiset(dashboard_rows) == to_multiset(
        [("2020", ""), ("2022", "01"), ("2022", "01")]
    )
    assert values(
        spark.read.parquet(f"{output_dir}/audit/ecommerce/missing_partners"),
        "subscriber_id",
    ) == ["unknown"]
    assert values(
        spark.read.parquet(f"{output_dir}/audit/ecommerce/unreadable_prices"),
        "unit_price",
    ) == ["TBD"]


@pytest.mark.parametrize(
    ("table", "column"), [("ecomm_fact", "hover_rate"), ("partner_map", "account_type")]
)
def test_missing_column_fails_before_writing_output(
    spark, tables, tmp_path, table, column
):
    data_dir = tables(ecomm_fact=[make_cart_row()])
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnsError, match=column):
        reports.report_ecommerce(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_rules_are_loaded_from_json_in_data_dir(spark, tables):
    data_dir = tables(
        ecomm_fact=[
            make_cart_row(subscriber_id="s1"),
            make_cart_row(subscriber_id="f00d0001"),
        ]
    )
    Path(data_dir, "rules.json").write_text(
        json.dumps({"ecommerce_patches": {"s1": {"partner": "O'Brien"}}})
    )
    assert to_multiset(
        ecommerce.ECOMMERCE.rows(Inputs(spark, data_dir)), "partner"
    ) == to_multiset(["O'Brien", "Acme"])


def test_campaign_trend_resolves_country_name(inputs_of):
    cases = {
        (None, None, "Russia"): "Russian Federation",
        ("f00d0004", "Peru", None): "Taiwan",
        ("f00d0004", None, "USA"): "United States",
        (None, "USA", "Canada"): "USA",
        (None, "Korea, South", None): "Korea South",
    }
    columns = ("subscriber_id", "registered_country", "country")
    inputs = inputs_of(
        campaign_fact=[
            make_feed_row("2022-07", "trend", partner="", **dict(zip(columns, case)))
            for case in cases
        ]
    )
    assert values(campaigns.CAMPAIGN_TREND.rows(inputs), "country_name") == list(
        cases.values()
    )


def test_campaign_join_produces_one_row_per_asset(inputs_of):
    inputs = inputs_of(
        campaign_fact=[
            make_feed_row("2022-07", "trend", partner="Acme", campaign_name="c1")
        ],
        campaign_topic_map=[
            {"campaign_name": "c1", "true_name": name}
            for name in ("Spring", "xxx", None)
        ],
    )
    assert to_multiset(
        campaigns.CAMPAIGN_TREND.rows(inputs), "campaign_name"
    ) == to_multiset(["Spring", "c1", "c1"])


@pytest.mark.parametrize(
    ("report", "kept"),
    [
        (content.INLINE_CONTENT, [None, "1Way", "1Works", "Acme"]),
        (content.AR_INTERACTIONS, [None, "Acme"]),
        (content.INJECTION_INLINE, ["1Way", "Acme"]),
        (content.QUARTERLY_REVIEW, ["1Way", "Acme"]),
        (placements.OS_CAMPAIGN, ["1Way", "1Works", "Acme"]),
    ],
)
def test_each_report_applies_its_own_partner_filter(inputs_of, report, kept):
    partners = [None, "1Way", "1Works", "Acme"]
    rows = [
        make_feed_row(
            "2022-07", report.feed.name, partner=name, access_country_name="USA"
        )
        for name in partners
    ]
    assert to_multiset(
        report.rows(inputs_of(**{report.feed.table: rows})), "partner"
    ) == to_multiset(kept)


@pytest.mark.parametrize(
    ("legacy", "old_label", "month_name"),
    [(False, '="01-Jul"', "December"), (True, '="="01-Jul""', "")],
)
def test_asset_month_labels_are_repaired_in_history_only(
    inputs_of, outputs, legacy, old_label, month_name
):
    inputs = inputs_of(
        Rules(legacy=legacy),
        campaign_fact=[make_feed_row("2022-12", "asset")],
        master_lines=make_legacy_lines(1, "asset_raw.csv", "Month", '="01-Jul"'),
    )
    Publication(campaigns.CAMPAIGN_ASSETS, inputs, outputs).run()
    [stage_row], [dashboard_row] = written(outputs.path("stage"), "\t"), written(
        outputs.path("dashboard")
    )
    assert to_multiset(
        record["Month"] for record in written(outputs.path("export"))
    ) == to_multiset([old_label, '="06-Dec"'])
    assert (stage_row["Month"], stage_row["DisplayMonth"]) == ("06-Dec", month_name)
    assert (
        dashboard_row["month"],
        dashboard_row["Month_Num"],
        list(dashboard_row)[12],
    ) == ("06-Dec", "6", "Campaign Sponsor")


def test_purged_partners_are_neither_stored_nor_published(spark, tables, tmp_path):
    lines = make_legacy_lines(
        1,
        "injected_raw.csv",
        "partner,model,Account",
        "1Way,Book,Key",
        "1Works Lab,Book,Key",
        ",Book,",
    )
    output_dir = tmp_path / "output"
    reports.report_injection_inline_bi(
        spark, tables(master_lines=lines), str(output_dir)
    )
    [export_row], [dashboard_row] = written(output_dir / "export"), written(
        output_dir / "dashboard"
    )
    assert values(
        spark.read.parquet(f"{output_dir}/history/injection_inline"), "partner"
    ) == ["1Way"]
    assert (
        export_row["model"],
        export_row["Account"],
        dashboard_row["model"],
        dashboard_row.get("Account"),
    ) == ("Book", "Key", "", None)


def test_open_schema_history_exports_columns_from_all_months(spark, tables, tmp_path):
    data_dir = tables(
        master_lines=make_legacy_lines(
            1, "shop_in_shop_raw.csv", "visits,page,month,year,partner", "1,home"
        ),
        drop_lines=[
            *make_landing_lines(1, "10-2024/shop_in_shop.tsv", "later\tvisits", "x\t3"),
            *make_landing_lines(
                2, "9-2024/shop_in_shop.tsv", "Page\tvisits", "Home\t2"
            ),
        ],
    )
    reports.report_shop_in_shop(spark, data_dir, str(tmp_path / "output"))
    records = written(tmp_path / "output/export/shop_in_shop")
    assert {tuple(record) for record in records} == {
        ("visits", "page", "month", "year", "partner", "Page", "later")
    }
    assert sorted(",".join(record.values()) for record in records) == [
        "1,home,,,,,",
        "2,,,,,Home,",
        "3,,,,,,x",
    ]


def test_each_sponsor_has_dashboard_with_month_label_as_third_column(
    spark, tables, tmp_path
):
    lines = make_landing_lines(
        1, "1-2025/banner_b.tsv", "Month\tmfr_name\tInj\tYear", "7\tMaker\t5\t1999"
    )
    reports.report_banner_injections_bi(
        spark, tables(drop_lines=lines), str(tmp_path / "output")
    )
    [record] = written(tmp_path / "output/dashboard/banner_b")
    expected = [
        ("MonthNum", "7"),
        ("mfr_name", "Maker"),
        ("Month", "01-Jul"),
        ("inj", "5"),
        ("Year", "2025"),
    ]
    assert list(record.items())[:5] == expected
    assert written(tmp_path / "output/dashboard/banner_a") == []


def test_dashboard_rename_does_not_duplicate_existing_column(spark, tables, tmp_path):
    lines = make_landing_lines(
        1, "1-2025/banner_a.tsv", "Inj", "5"
    ) + make_landing_lines(2, "2-2025/banner_a.tsv", "inj", "7")
    reports.report_banner_injections_bi(
        spark, tables(drop_lines=lines), str(tmp_path / "output")
    )
    assert sorted(
        record["inj"] for record in written(tmp_path / "output/dashboard/banner_a")
    ) == ["5", "7"]


def test_registry_keeps_first_record_per_key_and_stage_keeps_all(
    spark, tables, tmp_path
):
    url_records = [
        ("2022-08", 1, None, "later month"),
        ("2022-07", 3, None, "later line"),
        ("2022-07", 2, None, None),
    ]
    url_records.append(("2022-07", 0, "p1", "new"))
    data_dir = tables(
        injection_url=[
            make_feed_row(month, line_id=line_id, pn=pn, url=url)
            for month, line_id, pn, url in url_records
        ],
        master_lines=make_legacy_lines(
            1, "injection_url_raw.csv", "ClearMfPn,Url", "p1,old", "p1,old again"
        ),
    )
    registry_df = reports.report_url_registry(spark, data_dir, str(tmp_path / "output"))
    assert to_multiset(registry_df, "fiscal_period", "pn", "url") == to_multiset(
        [(0, "p1", "old"), (202301, None, None)]
    )
    assert len(written(tmp_path / "output/stage", "\t")) == len(url_records)
