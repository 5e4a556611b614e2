"""Streaming ingestion from the landing area: load report files on arrival and overwrite corrected months."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from monthbook.concurrency import run_concurrently
from monthbook.operators.columns import select_layout
from monthbook.plans.extracts import PUBLISHER
from monthbook.plans.model import Report
from monthbook.sources.filesystem import Journal
from monthbook.sources.inputs import LANDING_TABLE, Inputs
from monthbook.sources.layout import serialize_other_columns
from monthbook.sources.lines import LINEAGE_COLUMNS, REJECT_COLUMNS, LandingArea
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import PeriodTable
from monthbook.streaming.replay import ReplaySource, run_replay


class DeliveryLoader:
    """Loads a file-based report from a stream of lines. File parts may arrive in any order, but each must be complete.

    A higher delivery number overwrites its month, another part of the same delivery is appended, and a lower number is
    ignored. Writes are idempotent: rows are partitioned by batch ID and each micro-batch uses only the journal entries
    of earlier batches, so a retry after a failure makes the same decisions and overwrites only its own output.
    """

    def __init__(
        self, stream: DataFrame, report: Report, inputs: Inputs, outputs: Outputs
    ):
        self._report = report
        self._inputs = inputs
        self._notes = Journal(
            inputs.spark, outputs.path("notes", report.name, "deliveries")
        )
        column_types = (
            dict.fromkeys(LINEAGE_COLUMNS, "bigint")
            | report.history.layout.column_types
        )
        path = outputs.path("live", report.name)
        self.history = PeriodTable(inputs.spark, path, column_types)
        self.rejects = PeriodTable(
            inputs.spark, f"{path}_rejects", REJECT_COLUMNS, sparse=True
        )
        self.writer: DataStreamWriter = stream.writeStream.foreachBatch(
            self.load_batch
        ).option("checkpointLocation", outputs.path("progress", report.name))

    def load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        landing = LandingArea(lines_df)
        extract = self._report.feed.extract
        committed = dict(
            pair
            for entry in self._notes.entries()
            if entry["batch"] < batch_id
            for pair in entry["deliveries"]
        )
        incoming = landing.latest_deliveries(extract.name)
        accepted = {
            period: delivery
            for period, delivery in incoming.items()
            if delivery >= committed.get(period, delivery)
        }
        if not accepted:
            return

        def write_partitions(table: PeriodTable, df: DataFrame) -> None:
            staging_table = table.draft(select_layout(df, table.column_types))
            for period, delivery in accepted.items():
                if delivery > committed.get(period, delivery):
                    table.clear_month(period)
                table.take_month(staging_table, period, part=f"batch={batch_id}")

        batch = landing.read_deliveries(extract, accepted)
        stage_df = self._report.stage(batch.rows, self._inputs)
        tasks = [
            partial(write_partitions, self.history, stage_df),
            partial(write_partitions, self.rejects, batch.rejects),
        ]
        with batch.parsed_once():
            run_concurrently(lines_df.sparkSession, tasks)
        self._notes.append({"batch": batch_id, "deliveries": list(accepted.items())})

    def read(self) -> DataFrame:
        return self.history.read()


def stream_drop_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the landing area file by file through a :class:`DeliveryLoader` and return the publisher history."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def filter_publisher_lines(lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(col("file_name") == PUBLISHER.feed.extract.name)

    source = ReplaySource(
        PUBLISHER.name,
        LANDING_TABLE,
        filter_publisher_lines,
        col("file_id"),
        inputs,
        outputs,
    )
    loader = DeliveryLoader(source.stream, PUBLISHER, inputs, outputs)
    run_replay([loader.writer], source)
    return serialize_other_columns(loader.read())
