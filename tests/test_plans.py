"""Query plan tests for performance on large feeds: no shuffles, pruned scans, and broadcasts of small tables only."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import count

from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.history import dedup_keep_first
from monthbook.operators.joins import with_group_aggregates, without_keys
from monthbook.operators.lookups import lookup_join
from monthbook.periods import Months
from monthbook.plans import catalog
from monthbook.plans.content import INLINE_CONTENT
from monthbook.plans.extracts import PUBLISHER
from monthbook.quality.landing import quarantine_bad_lines
from monthbook.session import METHOD_LIMIT_SETTING, compilable_stages
from monthbook.sources import lines
from monthbook.sources.inputs import Inputs
from tests.support import to_multiset, list_data_files, get_physical_plan


@pytest.fixture(scope="module")
def inputs(spark, sample_dir) -> Inputs:
    return Inputs(spark, sample_dir)


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize("name", catalog.REPORTS)
def test_stage_plan_has_no_shuffle_python_udf_or_cross_join(inputs, name):
    plan = get_physical_plan(catalog.REPORTS[name].rows(inputs))
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


def test_feed_scan_pushes_down_filters_and_prunes_columns(inputs):
    plan = get_physical_plan(
        INLINE_CONTENT.read(inputs, Months.only(202312)).rows.select("impressions")
    )
    assert (
        "EqualTo(feed,inline)" in plan and "LessThan(report_month,2023-07-01)" in plan
    )
    assert "url:string" not in plan and "viewport:bigint" not in plan


def test_landing_scan_pushes_down_file_and_folder_filters(inputs):
    plan = get_physical_plan(PUBLISHER.read(inputs, Months.only(202501)).rows)
    assert (
        "EqualTo(file_name,publisher.tsv)" in plan and "EqualTo(folder,1-2025)" in plan
    )


def test_header_scan_pushes_down_file_and_folder_filters(inputs, monkeypatch):
    plans = []
    monkeypatch.setattr(
        lines, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    PUBLISHER.read(inputs, Months.only(202501))
    [plan] = plans
    assert all(
        f"EqualTo({predicate})" in plan
        for predicate in ("file_name,publisher.tsv", "folder,1-2025", "line_no,1")
    )


def test_rows_and_rejects_share_cached_parse(inputs):
    batch = PUBLISHER.read(inputs)
    with batch.parsed_once():
        for df in (batch.rows, batch.rejects):
            assert "InMemoryTableScan" in get_physical_plan(df.select("*"))
    assert "InMemoryTableScan" not in get_physical_plan(batch.rows.select("*"))


def test_history_load_limits_codegen_method_size_without_caching(
    spark, inputs, outputs, setting, monkeypatch
):
    def record_call(df, _):
        calls.append(
            (
                spark.conf.get(METHOD_LIMIT_SETTING),
                "InMemoryTableScan" in get_physical_plan(df.select("*")),
            )
        )

    setting(METHOD_LIMIT_SETTING, "9000")
    with compilable_stages(spark):
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "9000"
    spark.conf.unset(METHOD_LIMIT_SETTING)
    stored_history = StoredHistory(PUBLISHER.history, inputs, outputs)
    calls = []
    for table in (stored_history.table, stored_history.rejects):
        monkeypatch.setattr(table, "replace_months", record_call)
    stored_history.load(PUBLISHER.read(inputs))
    assert (
        calls == [("8000", False)] * 2
        and spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    )


def test_large_file_is_quarantined_by_multiple_tasks(spark, setting, outputs, tmp_path):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    file_exprs = (
        "1L AS file_id",
        "'1-2025' AS folder",
        "'publisher.tsv' AS file_name",
        "1 AS delivery",
    )
    headerless_df = spark.range(2, 400_002, numPartitions=8).selectExpr(
        *file_exprs, "id AS line_no", "string(id) AS line_text"
    )
    headerless_df.write.parquet(str(tmp_path / "drop_lines.parquet"))
    assert quarantine_bad_lines(spark, str(tmp_path), outputs.folder).count() == 400_000
    assert len(list_data_files(outputs.path("quarantine"))) > 1


def test_as_of_read_prunes_later_partitions(inputs, outputs):
    stored_history = StoredHistory(INLINE_CONTENT.history, inputs, outputs)
    stored_history.load(INLINE_CONTENT.read(inputs, Months.between(202311, 202402)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*< 202401",
        get_physical_plan(stored_history.table.as_of(202312)),
    )


@pytest.mark.parametrize("report", [INLINE_CONTENT, PUBLISHER])
def test_joins_respect_broadcast_threshold(inputs, setting, report):
    expected = to_multiset(report.rows(inputs), *report.history.layout.names)
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in get_physical_plan(report.rows(inputs))
    assert to_multiset(report.rows(inputs), *report.history.layout.names) == expected


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_aggregates(df, ["key"], count("*")),
        lambda df: lookup_join(
            df,
            df.selectExpr("string(id) AS name", "-id AS value"),
            "key",
            "name",
            "value",
        ),
    ],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, setting, join):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = join(
        spark.range(60_000, numPartitions=8).selectExpr(
            "id", "IF(id % 3 = 0, NULL, string(id)) AS key"
        )
    )
    assert len(joined_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
        joined_df
    )


def test_keys_are_aggregated_before_anti_join(inputs):
    plan = get_physical_plan(
        without_keys(
            inputs["inline_fact"].groupBy("pn").count(), inputs["product_map"], ["pn"]
        )
    )
    assert plan.index("Join") < plan.index("HashAggregate")


def test_dedup_reduces_rows_before_shuffle(inputs):
    plan = get_physical_plan(
        dedup_keep_first(inputs["injection_url"], ["pn"], ["line_id"])
    )
    assert "partial" in plan.partition("Exchange")[2].lower()
