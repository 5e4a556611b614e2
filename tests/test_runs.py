"""Tests for incremental jobs: rerunning, resuming and correcting earlier loads."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from monthbook.jobs import loads, patches, repairs
from monthbook.jobs.backfill import BackfillStopped, ReportBackfill, backfill
from monthbook.jobs.monthly import run_month
from monthbook.jobs.reports import report_publisher, report_url_registry
from monthbook.jobs.stored_history import StoredHistory
from monthbook.periods import LEGACY_PERIOD, Months
from monthbook.plans.campaigns import CAMPAIGN_TREND, GATED_CONTENT
from monthbook.plans.extracts import PUBLISHER
from monthbook.plans.model import History, Report
from monthbook.plans.registry import URL_REGISTRY
from monthbook.quality.audits import audit_ecommerce_partners
from monthbook.quality.landing import quarantine_bad_lines
from monthbook.rules import Rules
from monthbook.sources.archive import Archive
from monthbook.sources.outputs import Outputs
from tests.support import (
    to_multiset,
    list_data_files,
    make_feed_row,
    make_landing_lines,
    make_legacy_lines,
    values,
    written,
)

GATED = {"gated": [GATED_CONTENT]}


def downloads(**topics_by_month: str) -> list[dict]:
    months = {"may": "2023-05", "june": "2023-06", "july": "2023-07"}
    return [
        make_feed_row(months[name], "gated", topic_id=topic)
        for name, topic in topics_by_month.items()
    ]


def test_monthly_runs_add_one_month_each_across_fiscal_year_end(inputs_of, outputs):
    inputs = inputs_of(campaign_fact=downloads(may="a", june="b", july="c"))
    assert values(run_month(inputs, outputs, date(2023, 7, 5), GATED)) == [
        ("gated", 202312, 1, 2)
    ]
    files_before = list_data_files(outputs.path("history"))
    for _ in range(2):
        assert values(
            run_month(inputs, outputs, date(2023, 8, 5), GATED, export=True)
        ) == [("gated", 202401, 1, 3)]
    assert set(files_before) < set(list_data_files(outputs.path("history")))
    assert [record["topic_id"] for record in written(outputs.path("stage"), "\t")] == [
        "c"
    ]
    for area in ("export", "dashboard"):
        assert sorted(record["topic_id"] for record in written(outputs.path(area))) == [
            "a",
            "b",
            "c",
        ]


def test_dashboard_rewrites_only_changed_partitions(inputs_of, outputs):
    def run_and_check(month: int, reload: tuple = (), **topics: str) -> set:
        run_month(
            inputs_of(campaign_fact=downloads(**topics)),
            outputs,
            date(2023, month, 5),
            GATED,
            reload=reload,
        )
        assert sorted(
            record["topic_id"] for record in written(outputs.path("dashboard"))
        ) == sorted(topics.values())
        return {file.parent for file in list_data_files(outputs.path("dashboard"))}

    [header_only_dir] = run_and_check(5)
    [may_dir] = run_and_check(6, may="a")
    [june_dir] = run_and_check(7, may="a", june="b") - {may_dir}
    partition_dirs = run_and_check(8, (202311,), may="mended", june="b", july="c")
    assert len(partition_dirs) == 3 and partition_dirs & {
        header_only_dir,
        may_dir,
        june_dir,
    } == {june_dir}
    run_and_check(7, may="mended", june="b")
    with pytest.raises(ValueError, match="only months up to"):
        run_and_check(7, (202401,))


def test_new_column_is_added_to_dashboard_files_of_earlier_months(inputs_of, outputs):
    lines = make_landing_lines(
        1, "12-2023/publisher.tsv", "pn", "7"
    ) + make_landing_lines(2, "1-2024/publisher.tsv", "note", "x")
    for month in (7, 8):
        run_month(
            inputs_of(drop_lines=lines),
            outputs,
            date(2023, month, 5),
            {"publisher": [PUBLISHER]},
        )
    assert sorted(
        (row["pn"], row["note"]) for row in written(outputs.path("dashboard"))
    ) == [("", "x"), ("7", "")]


def test_archives_are_immutable_and_incremental(spark, inputs_of, outputs):
    run_month(
        inputs_of(campaign_fact=downloads(may="a", june="b")),
        outputs,
        date(2023, 7, 5),
        GATED,
    )
    corrected_inputs = inputs_of(
        campaign_fact=downloads(may="a", june="mended", july="c")
    )
    run_month(corrected_inputs, outputs, date(2023, 8, 5), GATED, reload=[202312])

    archive = Archive(outputs, GATED_CONTENT.name)
    assert to_multiset(archive.read(202312), "topic_id") == to_multiset(["a", "b"])
    assert to_multiset(archive.read(202401), "topic_id") == to_multiset(
        ["a", "mended", "c"]
    )
    copied_df = spark.read.parquet(
        outputs.path("archive", "1-2024", GATED_CONTENT.name, "*")
    )
    assert to_multiset(copied_df, "topic_id") == to_multiset(["mended", "c"])
    with pytest.raises(LookupError, match="no archive for 11-2023"):
        archive.read(202311)


def test_rule_change_applies_only_to_new_archives(inputs_of, outputs):
    history = CAMPAIGN_TREND.dashboard.history
    legacy_lines = make_legacy_lines(1, "trend_bi.csv", "Country Name", "Holland")
    stored_history = StoredHistory(
        history, inputs_of(master_lines=legacy_lines), outputs
    )
    stored_history.load(stored_history.read_old_file())
    stored_history.archive(202301)
    archive = StoredHistory(
        history, inputs_of(Rules(country_aliases={"Holland": "NL"})), outputs
    ).archive(202302)
    assert [
        values(archive.read(period), "country_name") for period in (202301, 202302)
    ] == [["Holland"], ["NL"]]


def test_failing_report_does_not_block_other_reports(inputs_of, outputs):
    def failing_stage(feed, inputs):
        raise RuntimeError("no stage")

    reports = {
        "failing": [
            Report(
                GATED_CONTENT.feed,
                failing_stage,
                History("failing", GATED_CONTENT.history.layout),
            )
        ]
    } | GATED
    with pytest.raises(RuntimeError, match="no stage"):
        run_month(
            inputs_of(campaign_fact=downloads(june="b")),
            outputs,
            date(2023, 7, 5),
            reports,
        )
    assert len(written(outputs.path("dashboard"))) == 1


def test_snapshot_rejects_invalid_folder_name(spark, empty_dir):
    with pytest.raises(ValueError, match="02-2024"):
        loads.snapshot_as_of(spark, empty_dir, folder="02-2024")


@pytest.mark.parametrize(
    ("stop_period", "months_per_step"), [(LEGACY_PERIOD, 12), (202410, 12), (202501, 2)]
)
def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    inputs_of, outputs, stop_period, months_per_step
):
    # Each month's file ends with an intentionally malformed line.
    folders = ["9-2024", "10-2024", "1-2025"]
    periods = [LEGACY_PERIOD, 202409, 202410, 202501]
    landing_files = [
        make_landing_lines(n, f"{name}/publisher.tsv", "partner", "a", "a", '"')
        for n, name in enumerate(folders)
    ]
    legacy_lines = make_legacy_lines(1, "publisher_raw.csv", "partner", "a", "a", '"')
    inputs = inputs_of(
        drop_lines=[line for file_lines in landing_files for line in file_lines],
        master_lines=legacy_lines,
    )
    reports = {"publisher": [PUBLISHER]}
    job = ReportBackfill(PUBLISHER, inputs, outputs)

    def interrupt_backfill(report, period):
        if period == stop_period:
            raise BackfillStopped

    with pytest.raises(BackfillStopped):
        backfill(inputs, outputs, reports, months_per_step, interrupt_backfill)
    completed_versions = {
        period: job.history.table.version(period)
        for period in periods
        if period < stop_period
    }
    assert (
        stop_period in job.history.table.periods()
        and stop_period not in job.history.rejects.periods()
    )
    assert set(values(job.complete_rows(), "fiscal_period")) == set(completed_versions)

    expected = to_multiset(("publisher", period, 2, 1) for period in periods)
    assert to_multiset(backfill(inputs, outputs, reports)) == expected
    assert completed_versions == {
        period: job.history.table.version(period) for period in completed_versions
    }
    assert to_multiset(job.history.rejects.read(), "fiscal_period") == to_multiset(
        periods
    )
    files_before = list_data_files(outputs.folder)
    assert (
        to_multiset(backfill(inputs, outputs, reports)) == expected
        and list_data_files(outputs.folder) == files_before
    )


def test_redeliveries_overwrite_or_clear_their_partitions(spark, tables, outputs):
    data_dir = tables(
        drop_lines=[
            *make_landing_lines(1, "1-2025/publisher.tsv", "impressions", "1", "1"),
            *make_landing_lines(
                2, "1-2025/publisher.tsv", "impressions", "5", delivery=3
            ),
            *make_landing_lines(3, "2-2025/publisher.tsv", "impressions", "1"),
            *make_landing_lines(4, "2-2025/publisher.tsv", "impressions", delivery=2),
        ]
    )
    for _ in range(2):
        summary_df = loads.reload_redelivered_periods(spark, data_dir, outputs.folder)
        assert to_multiset(summary_df) == to_multiset(
            [(202501, 3, 1, 5, 2), (202502, 2, 0, 0, 1)]
        )


def test_late_arriving_rows_are_loaded_into_their_report_month(spark, tables, outputs):
    def make_row(month: str, **overrides) -> dict:
        return make_feed_row(month, "inline", impressions=10, **overrides)

    late = {"landed_at": datetime(2023, 1, 1)}
    data_dir = tables(
        inline_fact=[
            make_row("2022-07"),
            make_row("2022-07", **late),
            make_row("2022-08"),
            make_row("2022-09", **late),
        ]
    )
    expected = [
        (202301, 1, 10, 2, 20, True),
        (202302, 1, 10, 1, 10, False),
        (202303, 0, 0, 1, 10, True),
    ]
    for _ in range(2):
        assert to_multiset(
            loads.load_late_rows(spark, data_dir, outputs.folder)
        ) == to_multiset(expected)


def test_monthly_merge_is_insert_only(inputs_of, outputs):
    def merge(period: int, *url_records: tuple[str, str, str]) -> StoredHistory:
        rows = [
            make_feed_row(month, line_id=line_id, pn=pn, url=url)
            for line_id, (month, pn, url) in enumerate(url_records)
        ]
        inputs = inputs_of(injection_url=rows)
        registry = StoredHistory(URL_REGISTRY.history, inputs, outputs)
        registry.merge(URL_REGISTRY.read(inputs, Months.only(period)))
        return registry

    merge(202301, ("2022-07", None, "first"), ("2022-07", None, "repeat"))
    merge(202302, ("2022-08", None, "known"), ("2022-08", "p2", "second"))
    registry = merge(202302, ("2022-08", "p2", "changed"), ("2022-08", "p3", "third"))
    expected = [(202301, "first"), (202302, "second"), (202302, "third")]
    assert to_multiset(registry.read(), "fiscal_period", "url") == to_multiset(expected)


def test_restatement_rewrites_only_changed_partitions(inputs_of, outputs):
    header = "Fiscal Year,Month,Partner (Pre-aggregated),Partner Type,Program"
    inputs = inputs_of(
        master_lines=make_legacy_lines(
            1,
            "ecomm_raw.csv",
            header,
            "FY22,1-Jul,Acme,Unmapped,a",
            "FY22,2-Aug,Acme,Reseller,b",
        ),
        partner_map=[
            {"partner": "Acme", "partner_type": partner_type}
            for partner_type in ("Retailer", "Retailer", None)
        ],
    )
    stored_history = loads.import_master(inputs, outputs)
    august_version = stored_history.table.version(202202)
    assert to_multiset(
        repairs.restate_partner_types(stored_history), "changed"
    ) == to_multiset([True, False])
    assert to_multiset(stored_history.read(), "partner_type", "program") == to_multiset(
        [("Retailer", "a"), ("Reseller", "b")]
    )
    assert stored_history.table.version(202202) == august_version
    assert values(repairs.restate_partner_types(stored_history), "changed") == [
        False,
        False,
    ]


def test_resolved_findings_are_cleared_on_rerun(spark, tables, outputs):
    for partner, visits, expected_count in [(None, "many", 1), ("Acme", "7", 0)]:
        data_dir = tables(
            ecomm_fact=[make_feed_row("2022-07", partner=partner, logos_served=1001)],
            drop_lines=make_landing_lines(
                1, "1-2025/shop_in_shop.tsv", "visits", visits
            ),
        )
        for job in (audit_ecommerce_partners, quarantine_bad_lines):
            assert job(spark, data_dir, outputs.folder).count() == expected_count


def test_monthly_run_detects_redeliveries_late_rows_and_late_legacy_file(
    spark, inputs_of, outputs
):
    reports = GATED | {"publisher": [PUBLISHER]}
    initial_lines = [
        line
        for n in (10, 11, 12)
        for line in make_landing_lines(
            n, f"{n}-2023/publisher.tsv", "partner", f"first {n}"
        )
    ]
    initial_inputs = inputs_of(
        campaign_fact=downloads(may="a", june="b"), drop_lines=initial_lines
    )
    run_month(initial_inputs, outputs, date(2023, 7, 5), reports)
    audit_path = Path(outputs.path("audit", "publisher", "absent_old_file"))
    assert values(spark.read.json(str(audit_path)), "file_name") == [
        "publisher_raw.csv"
    ]
    files_before = list_data_files(outputs.folder)

    inputs = inputs_of(
        campaign_fact=[*downloads(may="a", june="b", july="c"), *downloads(may="late")],
        drop_lines=[
            *initial_lines,
            *make_landing_lines(20, "11-2023/publisher.tsv", "partner", delivery=2),
            *make_landing_lines(
                21, "12-2023/publisher.tsv", "partner", "corrected", delivery=2
            ),
        ],
        master_lines=make_legacy_lines(1, "publisher_raw.csv", "partner", "old"),
    )
    fresh_outputs = Outputs(spark)
    for target in (outputs, outputs, fresh_outputs):
        counts = to_multiset(
            run_month(inputs, target, date(2023, 8, 5), reports),
            "report",
            "history_rows",
        )
        assert counts == to_multiset([("gated", 4), ("publisher", 3)])
    assert to_multiset(map(str, written(outputs.path("dashboard")))) == to_multiset(
        map(str, written(fresh_outputs.path("dashboard")))
    )
    replaced_partitions = {
        (file.parts[-3], file.parent.name.partition("=")[2][:6])
        for file in files_before
        if not file.exists()
    }
    expected_partitions = {
        (name, "202311") for name in ("gated_content", "gated_content_bi", "publisher")
    }
    expected_partitions.add(("publisher", "202312"))
    assert {
        partition for partition in replaced_partitions if partition[1]
    } == expected_partitions and not audit_path.exists()


def test_corrections_are_reloaded_and_rows_of_removed_legacy_file_are_retained(
    inputs_of, outputs
):
    def publish_topics(may_topic: str, *legacy_topics: str) -> list[str]:
        legacy_lines = (
            make_legacy_lines(1, "gated_bi.csv", "topic_id", *legacy_topics)
            if legacy_topics
            else []
        )
        run_month(
            inputs_of(
                campaign_fact=downloads(may=may_topic), master_lines=legacy_lines
            ),
            outputs,
            date(2023, 8, 5),
            GATED,
        )
        return sorted(
            record["topic_id"] for record in written(outputs.path("dashboard"))
        )

    assert [
        publish_topics("a", "x"),
        publish_topics("b", "y"),
        publish_topics("b"),
    ] == [["a", "x"], ["b", "y"], ["b", "y"]]


def test_missing_legacy_table_produces_audit_finding(spark, tables, outputs):
    data_dir = tables()
    Path(data_dir, "master_lines.parquet").unlink()
    report_publisher(spark, data_dir, outputs.folder)
    assert Path(outputs.path("audit", "publisher", "absent_old_file")).exists()


def test_registry_is_independent_of_arrival_order(spark, inputs_of, tables, outputs):
    def make_url_rows(**products: str) -> list[dict]:
        months = {"july": "2022-07", "august": "2022-08", "september": "2022-09"}
        return [
            make_feed_row(months[name], line_id=len(name), pn=pn)
            for name, pn in products.items()
        ]

    def run(**products: str) -> StoredHistory:
        inputs = inputs_of(injection_url=make_url_rows(**products))
        run_month(inputs, outputs, date(2022, 11, 5), {"registry": [URL_REGISTRY]})
        return StoredHistory(URL_REGISTRY.history, inputs, outputs)

    september_version = run(august="p", september="q").table.version(202303)
    assert (
        dict(
            values(
                run(july="p", august="p", september="q").read(), "pn", "fiscal_period"
            )
        )["p"]
        == 202301
    )
    corrected_registry = run(july="other", august="p", september="q")
    assert dict(values(corrected_registry.read(), "pn", "fiscal_period")) == {
        "other": 202301,
        "p": 202302,
        "q": 202303,
    }
    assert corrected_registry.table.version(202303) == september_version
    rerun_df = report_url_registry(
        spark, tables(injection_url=make_url_rows(july="q")), outputs.folder
    )
    assert dict(values(rerun_df, "pn", "fiscal_period")) == {"q": 202301, "p": 202302}


def test_corrected_month_label_moves_record_to_new_period(spark, tables, outputs):
    for label, period in [("02-Aug", 202202), ("01-Jul", 202201)]:
        data_dir = tables(
            master_lines=make_legacy_lines(
                1, "ecomm_raw.csv", "Fiscal Year,Month", f"FY22,{label}"
            )
        )
        assert values(
            loads.import_master_history(spark, data_dir, outputs.folder),
            "fiscal_period",
        ) == [period]


def test_archive_retains_rows_overwritten_by_reload(spark, tables):
    data_dir = tables(
        drop_lines=[
            *make_landing_lines(
                1, "12-2024/publisher.tsv", "partner", "first", delivery=2
            ),
            *make_landing_lines(
                2, "12-2024/publisher.tsv", "partner", "corrected", delivery=3
            ),
            *make_landing_lines(3, "1-2025/publisher.tsv", "partner", "next"),
            *make_landing_lines(4, "2-2025/publisher.tsv", "partner", "too late"),
        ]
    )
    archived_rows = to_multiset(
        loads.archive_after_reload(spark, data_dir), "archive_folder", "partner"
    )
    assert archived_rows == to_multiset(
        [("12-2024", "first"), ("1-2025", "corrected"), ("1-2025", "next")]
    )


def test_migration_publishes_repaired_data_and_audit_log(spark, tables, outputs):
    duplicated_lines = ["FY22,1-Jul,Acme,Unmapped"] * 2 + [
        "FY22,1-Jul,Bolt,Reseller"
    ] * 5
    august_lines = ["FY22,2-Aug,Bolt,"] * 2 + ["FY22,2-Aug"]
    csv_lines = (
        "Fiscal Year,Month,Partner (Pre-aggregated),Partner Type",
        *duplicated_lines,
        *august_lines,
    )
    data_dir = tables(
        master_lines=[
            *make_legacy_lines(1, "ecomm_raw.csv", *csv_lines),
            *make_legacy_lines(
                2,
                "ecomm_bi.csv",
                "Fiscal Year,Month_num,Calander Year",
                "FY22,01,2020",
                "FY22,07,2022",
            ),
        ],
        partner_map=[{"partner": "Acme", "partner_type": "Retailer"}],
    )
    repairs.migrate_ecommerce_report(spark, data_dir, outputs.folder)
    assert to_multiset(
        row["Partner Type"] for row in written(outputs.path("export"))
    ) == {"Retailer": 1, "Reseller": 3, "": 3}
    assert sorted(
        row["Calander Year"] for row in written(outputs.path("dashboard"))
    ) == ["2021", "2022"]
    audit_df = spark.read.parquet(
        outputs.path("audit", "ecommerce_migrated", "repairs")
    )
    assert to_multiset(audit_df, "line_no", "copies", "kept_copies") == to_multiset(
        [(2, 2, 1), (4, 5, 3)]
    )


def test_partner_patches_restore_dropped_rows(spark, tables):
    def make_cart_row(
        month: str, subscriber_id: str, partner: str | None, logos_served: int
    ) -> dict:
        return make_feed_row(
            month,
            subscriber_id=subscriber_id,
            partner=partner,
            program="Core",
            logos_served=logos_served,
        )

    july_rows = [
        make_cart_row("2022-07", "s", "Acme", 1),
        make_cart_row("2022-07", "t", "1W Test", 1),
    ]
    august_rows = [
        make_cart_row("2022-08", subscriber_id, None, 2000) for subscriber_id in "stu"
    ]
    actual = to_multiset(
        patches.apply_partner_patches(spark, tables(ecomm_fact=july_rows + august_rows))
    )
    expected = [(202301, 0, 1, 1, 1, 1, 0, 0, 0), (202302, 2, 0, 1, 0, 2000, 0, 0, 1)]
    assert actual == to_multiset(("ecommerce", *row) for row in expected)
