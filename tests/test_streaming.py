from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from monthbook.plans.extracts import PUBLISHER
from monthbook.streaming import feeds
from monthbook.streaming.deliveries import DeliveryLoader, stream_drop_deliveries
from monthbook.streaming.growth import TableRewrittenError
from monthbook.streaming.replay import STATE_STORE, run_available_now
from monthbook.streaming.sinks import UpsertSink
from tests.support import (
    to_multiset,
    make_feed_row,
    make_landing_lines,
    read_table_schema,
    values,
)


class FileStreamFixture:
    """A file stream source for one input table that tests can append Parquet files to."""

    def __init__(self, spark, folder: Path, table_name: str):
        self._folder = folder / table_name
        self._schema = read_table_schema(table_name)
        self._folder.mkdir()
        schema = from_arrow_schema(self._schema, prefer_timestamp_ntz=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def add(self, *rows: dict) -> None:
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, self._schema), self._folder / filename
        )


def delete_last_commit(outputs) -> None:
    """Delete each job's last checkpoint commit to simulate a crash after the write and force a batch replay."""
    for commits_dir in Path(outputs.path("progress")).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        for file in commits_dir.iterdir():
            if (
                file.name.lstrip(".").partition(".")[0]
                == last_commit.name.partition(".")[0]
            ):
                file.unlink()


def test_replayed_batch_does_not_duplicate_ecommerce_rows(
    spark, inputs_of, outputs, tmp_path
):
    source = FileStreamFixture(spark, tmp_path, "ecomm_fact")
    history, audit = feeds.ecommerce_job(source.stream, inputs_of(), outputs)
    for month in ("2022-08", "2022-07"):
        source.add(
            *[make_feed_row(month, partner="Acme", program="Core")] * 2,
            make_feed_row(month, logos_served=1001),
        )
        run_available_now(spark, [history.writer, audit.writer])
    delete_last_commit(outputs)
    run_available_now(spark, [history.writer, audit.writer])
    assert to_multiset(history.read(), "fiscal_period") == to_multiset(
        [202301, 202302] * 2
    )
    assert to_multiset(audit.read(), "fiscal_period") == to_multiset([202301, 202302])


def test_late_arriving_earlier_month_replaces_registry_entry(spark, outputs, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "injection_url")
    registry = feeds.url_registry_job(source.stream, outputs)
    for line_id, (month, earliest_month) in enumerate(
        [("2022-08", "2022-08"), ("2022-07", "2022-07"), ("2022-09", "2022-07")]
    ):
        source.add(make_feed_row(month, line_id=line_id, url=month))
        run_available_now(spark, [registry.writer])
        assert values(registry.read(), "url", "sightings") == [
            (earliest_month, line_id + 1)
        ]


def test_compaction_and_replay_preserve_totals(spark, outputs, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "inline_fact")
    totals = UpsertSink(
        source.stream.groupBy("partner").count(),
        ["partner"],
        outputs,
        "totals",
        compact_every=2,
    )
    for partners in (["a", None], ["a"], ["b"]):
        source.add(*(make_feed_row("2022-07", partner=name) for name in partners))
        run_available_now(spark, [totals.writer])
    delete_last_commit(outputs)
    source.add(make_feed_row("2022-07", partner="b"))
    run_available_now(spark, [totals.writer])
    assert dict(values(totals.read())) == {None: 1, "a": 2, "b": 2}
    assert {Path(file).parent.name for file in totals.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_alerts_are_deduplicated_per_subscriber_and_month(
    spark, inputs_of, outputs, tmp_path
):
    ecomm_source = FileStreamFixture(spark, tmp_path, "ecomm_fact")
    campaign_source = FileStreamFixture(spark, tmp_path, "campaign_fact")
    alerts = feeds.partner_alerts_job(
        ecomm_source.stream, campaign_source.stream, inputs_of(), outputs
    )
    ecomm_source.add(
        make_feed_row("2022-07", logos_served=1001),
        make_feed_row("2022-07", logos_served=1001, subscriber_id="f00d0001"),
    )
    run_available_now(spark, [alerts.writer])
    assert values(alerts.read()) == [("ecommerce", 202301, None)]
    ecomm_source.add(
        make_feed_row("2022-07", logos_served=2000, landed_at=datetime(2030, 1, 1))
    )
    campaign_source.add(
        make_feed_row(
            "2022-07", "trend", campaign_impressions=1001, subscriber_id="f00d0001"
        )
    )
    run_available_now(spark, [alerts.writer])
    assert to_multiset(alerts.read()) == to_multiset(
        [("ecommerce", 202301, None), ("campaign_trend", 202301, "f00d0001")]
    )


def test_loader_handles_out_of_order_deliveries(spark, inputs_of, outputs, tmp_path):
    source = FileStreamFixture(spark, tmp_path, "drop_lines")
    loader = DeliveryLoader(source.stream, PUBLISHER, inputs_of(), outputs)
    # The unclosed quote is an intentionally malformed line.
    steps = [
        (2, ["second", '"'], ["second"], 1),
        (1, ["first"], ["second"], 1),
        (2, ["second too"], ["second", "second too"], 1),
        (3, [], [], 0),
    ]
    for file_id, (delivery, lines, expected, reject_count) in enumerate(steps):
        source.add(
            *make_landing_lines(
                file_id, "1-2025/publisher.tsv", "partner", *lines, delivery=delivery
            )
        )
        run_available_now(spark, [loader.writer])
        delete_last_commit(outputs)
        run_available_now(spark, [loader.writer])
        assert (
            to_multiset(loader.history.read(), "partner"),
            loader.rejects.read().count(),
        ) == (to_multiset(expected), reject_count)


def test_replaying_table_to_same_output_is_idempotent(spark, tables, outputs):
    data_dir = tables(
        inline_fact=[make_feed_row(f"2022-0{month}", "ar") for month in range(1, 10)]
    )
    first_result = to_multiset(
        feeds.stream_inline_totals(spark, data_dir, outputs.folder)
    )
    assert (
        to_multiset(feeds.stream_inline_totals(spark, data_dir, outputs.folder))
        == first_result
        and first_result.total() == 9
    )
    assert len(list(Path(outputs.path("live", "inline_totals")).glob("batch=*"))) == 3


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_ecommerce_report,
        feeds.stream_inline_totals,
        feeds.stream_url_registry,
        feeds.stream_partner_alerts,
        stream_drop_deliveries,
    ],
)
def test_replay_ingests_new_rows_and_rejects_rewritten_table(
    spark, tables, outputs, job
):
    def run_and_count(*month_numbers: int) -> int:
        months = [f"2023-0{number}" for number in month_numbers]
        ecomm_overrides = [{"partner": "A", "program": "P"}, {"logos_served": 1001}]
        data_dir = tables(
            ecomm_fact=[
                make_feed_row(month, **overrides)
                for month in months
                for overrides in ecomm_overrides
            ],
            inline_fact=[make_feed_row(month, "ar") for month in months],
            injection_url=[
                make_feed_row(month, line_id=number, pn=month)
                for number, month in zip(month_numbers, months)
            ],
            drop_lines=[
                line
                for n in month_numbers
                for line in make_landing_lines(
                    n, f"{n}-2025/publisher.tsv", "partner", "A"
                )
            ],
        )
        return job(spark, data_dir, outputs.folder).count()

    assert [run_and_count(2), run_and_count(1, 2)] == [1, 2]
    with pytest.raises(TableRewrittenError):
        run_and_count(1)


@pytest.mark.parametrize(("first_files", "copied"), [(2, True), (3, False)])
def test_new_files_are_streamed_with_rocksdb_state_store(
    spark, outputs, tmp_path, first_files, copied
):
    table_dir = tmp_path / "inline_fact.parquet"
    arrow_table = pa.Table.from_pylist(
        [make_feed_row("2022-07")], read_table_schema("inline_fact")
    )
    table_dir.mkdir()
    for file_count in range(1, first_files + 2):
        pq.write_table(arrow_table, table_dir / f"{file_count}.parquet")
        if file_count >= first_files:
            assert values(
                feeds.stream_inline_totals(spark, str(tmp_path), outputs.folder),
                "row_count",
            ) == [file_count]
    assert Path(outputs.path("replay")).exists() == copied
    assert (
        "RocksDB"
        in Path(outputs.path("progress", "inline_totals", "offsets", "1")).read_text()
    )
    assert spark.conf.get(STATE_STORE, None) is None
