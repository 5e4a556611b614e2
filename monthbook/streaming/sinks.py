"""Idempotent streaming sinks. Replaying a micro-batch after a failure gives the same result as running it once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from monthbook.operators.history import dedup_keep_first
from monthbook.periods import PERIOD
from monthbook.sources.filesystem import Folder
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import PeriodTable, create_empty_df


class MonthlyAppendSink:
    """Append-only sink partitioned by month. Spark's file sink exposes only committed batches to readers."""

    def __init__(self, stream_df: DataFrame, outputs: Outputs, name: str):
        self._table = PeriodTable.like(stream_df, outputs.path("live", name))
        self.writer: DataStreamWriter = (
            stream_df.writeStream.format("parquet")
            .partitionBy(PERIOD)
            .options(
                path=self._table.path, checkpointLocation=outputs.path("progress", name)
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


class UpsertSink:
    """Sink that upserts a streaming aggregate into a keyed, merge-on-read table.

    Each batch writes its changed rows to its own directory, so write cost scales with the changes rather than the table
    size. Reads return the latest row per key. Every ``compact_every`` batches a full snapshot is written instead, so a
    reader merges at most that many directories.
    """

    def __init__(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        outputs: Outputs,
        name: str,
        compact_every: int = 16,
    ):
        self._spark = agg_df.sparkSession
        self._column_types = dict(agg_df.dtypes) | {"batch": "bigint"}
        self._keys = keys
        self._compact_every = compact_every
        self._folder = Folder(self._spark, outputs.path("live", name))
        self.writer: DataStreamWriter = (
            agg_df.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", outputs.path("progress", name))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self._compact_every == 0:
            previous_df = self._changes(batch_df.sparkSession, batch_id - 1)
            batch_df = self._latest(
                previous_df.unionByName(batch_df.withColumn("batch", lit(batch_id)))
            )
        writer = batch_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        (self._folder / f"batch={batch_id}").replace(writer.parquet)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        batch_ids = [
            int(name.partition("=")[2])
            for name in self._folder.names()
            if name.startswith("batch=")
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if (self._folder / f"batch={batch_id}/_SUCCESS").exists():
                return self._latest(self._changes(self._spark, batch_id))
        return create_empty_df(self._spark, self._column_types).drop("batch")

    def _changes(self, spark: SparkSession, last_id: int) -> DataFrame:
        """Read all batches from the most recent full snapshot through ``last_id``, inclusive."""
        paths = [
            f"{self._folder.path}/batch={batch}"
            for batch in range(last_id - last_id % self._compact_every, last_id + 1)
        ]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self._column_types.items()
        )
        return (
            spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return dedup_keep_first(
            changes_df.withColumn("age", -col("batch")), self._keys, ["age"]
        ).drop("batch", "age")
