"""End-to-end CLI tests, from ingesting text files to publishing reports."""

from __future__ import annotations

import csv
import io
import json
import os
import random
import shutil
from pathlib import Path

import pytest

from monthbook.cli import main
from monthbook.functions.cells import split_cells
from monthbook.sources.inputs import Inputs
from monthbook.statements import render_statement
from monthbook.streaming.growth import TableRewrittenError
from monthbook.streaming.watch import FEED_JOBS, read_live_table
from tests.support import (
    TABLES,
    to_multiset,
    list_data_files,
    connect_duckdb,
    make_feed_row,
    make_landing_lines,
    values,
    written,
)

# Synthetic test files; the line containing only a quote character is intentionally malformed.
GATED_HEADER = "TopicId\tTopicName\tcountry\tLanguageName\tpartner_name\tdownload\n"
INLINE_HEADER = (
    "partner\tpn\tinline_content_impressions\tmfr_name\tprogram\taccess_country_name\trequested_language"
    "\tinline_content_viewport\tinline_content_interactions\timpression_w_interaction_all\r\n"
)
PARTNER_HEADER = (
    "Partner (Pre-aggregated),Partner Name (Aggregated),Partner Type,Account Type\n"
)
WORKING_FOLDER = {
    "extracts/12-2023/content.tsv": INLINE_HEADER + "Acme\t007\t5\r\n",
    "extracts/1-2024/content.tsv": INLINE_HEADER + 'Acme\t7\t365.0\r\n"\r\n',
    "extracts/1-2024/publisher.tsv": "partner\tnote\nAcme\tnew\n",
    "lookups/partner_map.csv": PARTNER_HEADER + "Acme,,,Key",
    "lookups/product_map.csv": '\N{BYTE ORDER MARK}PN,Product,Model,Notes\n007,Laptop,"Book, 13""",x\n',
    "lookups/geo_map.csv": "country_name,sales_region\n",
    "masters/publisher_raw.csv": "\N{BYTE ORDER MARK}partner,year\nBolt,2022\n",
    "masters/content history.csv": "\N{BYTE ORDER MARK}partner,Impressions\nBolt,1\n",
    "tables/rules.json": json.dumps(
        {
            "file_names": {"content.tsv": "inline.tsv"},
            "old_files": {"inline_content": "content history.csv"},
        }
    ),
}


def write_files(root: Path, files: dict[str, str], mtime: int = 1_700_000_000) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
        os.utime(root / name, (mtime, mtime))


@pytest.fixture
def run(spark, tmp_path):
    path_args = [
        "--tables",
        str(tmp_path / "tables"),
        "--output",
        str(tmp_path / "output"),
    ]
    return lambda command: main(
        [arg.format(root=tmp_path) for arg in command.split()] + path_args
    )


def test_export_round_trips_through_intake(spark, run, tables, tmp_path):
    tables(
        campaign_fact=[
            make_feed_row(
                "2023-06",
                "gated",
                partner='Acme\r\n\n"Ltd", x',
                topic_name="a\tb",
                download=3,
            )
        ]
    )
    run("run --run-date 2023-07-05 --export --reports gated_content")
    exported = written(tmp_path / "output/export")
    shutil.copytree(
        tmp_path / "output/export/gated_content", tmp_path / "masters/gated_raw.csv"
    )
    write_files(tmp_path, {"masters/stray.csv": "a\n1\n"})

    path_args = [
        "--tables",
        str(tmp_path / "new tables"),
        "--output",
        str(tmp_path / "new output"),
    ]
    main(["intake", "--old-histories", str(tmp_path / "masters"), *path_args])
    shutil.copy(Path(tables(), "campaign_fact.parquet"), tmp_path / "new tables")
    main(
        [
            "run",
            "--run-date",
            "2023-08-05",
            "--export",
            "--reports",
            "gated_content",
            *path_args,
        ]
    )
    assert written(tmp_path / "new output/export") == exported
    statuses = dict(
        values(
            spark.read.parquet(f"{tmp_path}/new output/audit/old_files"),
            "file_name",
            "file_status",
        )
    )
    assert (
        statuses.items()
        >= {
            "gated_raw.csv": "present",
            "gated_bi.csv": "absent",
            "stray.csv": "unclaimed",
        }.items()
    )


def test_redelivered_month_is_not_double_counted(spark, run, tmp_path):
    def ingest_and_publish(records: str, mtime: int) -> None:
        write_files(
            tmp_path, {"extracts/12-2023/inline.tsv": INLINE_HEADER + records}, mtime
        )
        run("intake --extracts {root}/extracts --lookups {root}/lookups")
        run("run --run-date 2023-08-05 --reports inline_content")

    write_files(
        tmp_path,
        {
            name: content
            for name, content in WORKING_FOLDER.items()
            if name.startswith("lookups")
        },
    )
    ingest_and_publish("Acme\t7\t10\n", 1000)
    assert values(spark.read.parquet(f"{tmp_path}/output/results/intake")) == [
        ("inline.tsv", 202312, 1, 0)
    ]
    run("watch inline_totals")
    ingest_and_publish("", 2000)
    assert written(tmp_path / "output/dashboard") == []
    with pytest.raises(TableRewrittenError):
        run("watch inline_totals")


def test_publishes_reports_from_source_files(run, tmp_path):
    write_files(tmp_path, WORKING_FOLDER)
    run(
        "intake --extracts {root}/extracts --lookups {root}/lookups --old-histories {root}/masters"
    )
    run("run --run-date 2023-08-05 --export --reports inline_content publisher console")

    exported = written(tmp_path / "output/export/inline_content")
    inline_rows = sorted(
        (row["nnmmm"], row["Impressions"], row["Account Type"], row["Model"])
        for row in exported
    )
    assert inline_rows == [
        ("", "1", "", ""),
        ("01-Jul", "365", "Key", ""),
        ("12-Jun", "5", "Key", 'Book, 13"'),
    ]
    exported = written(tmp_path / "output/export/publisher")
    publisher_rows = sorted(
        (row["partner"], row["year"], row["note"]) for row in exported
    )
    assert publisher_rows == [("Acme", "2024", "new"), ("Bolt", "2022", "")]
    assert written(tmp_path / "output/export/console") == []


def test_reingests_only_changed_extracts(spark, run, tmp_path):
    def ingest(topics: str, mtime: int) -> tuple:
        write_files(
            tmp_path, {"extracts/1-2024/gated.tsv": GATED_HEADER + topics}, mtime
        )
        run("intake --extracts {root}/extracts --months 1-2024")
        landing_df, feed_df = (
            spark.read.parquet(f"{tmp_path}/tables/{n}.parquet")
            for n in ("drop_lines", "campaign_fact")
        )
        return set(values(landing_df, "file_id", "delivery")), sorted(
            values(feed_df, "topic_id")
        )

    assert ingest("a\nb\n", 2000) == ({(1, 1)}, ["a", "b"])
    files = list_data_files(tmp_path / "tables")
    assert (
        ingest("a\nb\n", 2000) == ({(1, 1)}, ["a", "b"])
        and list_data_files(tmp_path / "tables") == files
    )
    assert ingest("", 1000) == ({(1, 1), (2, 2)}, [])


def test_watch_reflects_latest_ingested_delivery(spark, run, tmp_path):
    for mtime, partner in enumerate(["first", "corrected"], start=1):
        write_files(
            tmp_path, {"extracts/1-2024/publisher.tsv": f"partner\n{partner}\n"}, mtime
        )
        run("intake --extracts {root}/extracts")
        run("watch publisher")
        assert values(
            spark.read.parquet(f"{tmp_path}/output/live/publisher"), "partner"
        ) == [partner]


def test_streaming_feed_jobs_match_batch_results(
    spark, run, sample_dir, outputs, tmp_path
):
    for table in TABLES:
        (tmp_path / f"tables/{table}.parquet").mkdir(parents=True)
        shutil.copy(
            f"{sample_dir}/{table}.parquet", tmp_path / f"tables/{table}.parquet"
        )
    run(f"watch {' '.join(FEED_JOBS)}")
    inputs = Inputs(spark, tmp_path / "tables")
    conn = connect_duckdb(sample_dir)
    for name in FEED_JOBS:
        expected = conn.sql(
            render_statement(
                "report_ecommerce" if name == "ecommerce" else f"stream_{name}"
            )
        )
        assert to_multiset(read_live_table(name, inputs, outputs)) == to_multiset(
            expected.fetchall()
        )


def test_commands_read_outputs_of_earlier_commands(spark, run, tables, tmp_path):
    cart_row = make_feed_row("2024-07", partner="Acme", program="Core")
    tables(
        ecomm_fact=[cart_row],
        drop_lines=make_landing_lines(1, "1-2025/publisher.tsv", "partner", "Acme"),
    )
    run("backfill")
    run("run --run-date 2024-08-05 --reports ecommerce publisher")
    tables()
    run("job partner_region_revenue --published")
    assert [
        record["partner"] for record in written(tmp_path / "output/dashboard/publisher")
    ] == ["Acme"]
    assert values(
        spark.read.parquet(f"{tmp_path}/output/results/partner_region_revenue"),
        "partner_name",
    ) == ["Acme"]
    with pytest.raises(SystemExit, match="does not read published reports"):
        run("job missing_feeds --published")


def test_job_applies_and_validates_parameters(spark, sample_dir, tmp_path):
    command = [
        "job",
        "top_models_by_region",
        "--tables",
        sample_dir,
        "--output",
        str(tmp_path),
        "--set",
    ]
    main([*command, "places=2"])
    assert set(
        values(spark.read.parquet(f"{tmp_path}/results/top_models_by_region"), "place")
    ) == {1, 2}
    with pytest.raises(SystemExit, match="no parameter spark"):
        main([*command, "spark=other"])


def test_lists_and_runs_jobs_by_name(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    main(["job", "missing_feeds", "--tables", sample_dir, "--output", str(tmp_path)])
    assert "missing_feeds: The months in which" in capsys.readouterr().out
    assert "problem" in spark.read.parquet(f"{tmp_path}/results/missing_feeds").columns
