"""Run streaming jobs and replay stored tables through them."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_date
from pyspark.sql.streaming import DataStreamWriter

from monthbook.operators.columns import select_layout
from monthbook.sources.filesystem import Folder
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.streaming.growth import (
    FileTracker,
    TableRewrittenError,
    get_file_tracker,
)

WAVES = 3

# Small row groups let Spark split a file across tasks, so a replay batch with few files still runs in parallel.
ROWS_PER_ROW_GROUP = 50_000

# Input bytes per state partition in a replay. At least one partition per core is always used.
BYTES_PER_PARTITION = 1 << 30

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_CONFIG = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def run_available_now(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    partitions: int | None = None,
) -> None:
    """Resume each query from its checkpoint, process all available data, and stop.

    State never expires, so it is stored in RocksDB rather than on the heap, with the given number of ``partitions``.
    A state store provider or shuffle partition count set explicitly on the session takes precedence.
    """
    with ExitStack() as stack:
        queries = []
        with _stream_settings(spark, partitions):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Apply streaming defaults only while queries start, since each query copies the session config at startup."""
    with _start_lock:
        defaults = (
            dict(ROCKSDB_CONFIG) if spark.conf.get(STATE_STORE, None) is None else {}
        )
        if partitions:
            defaults["spark.sql.shuffle.partitions"] = str(partitions)
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class ReplaySource:
    """Stages the data a ``job`` needs from an input table as replay batches (waves) that are released in sequence.

    Rows are range-partitioned on the numeric ``order`` column into batches of roughly equal size, and rows with the
    same value share a batch. A replay resumes where it stopped, staging newly appended rows as additional batches.
    Raises :class:`TableRewrittenError` if previously replayed rows are missing from the table.
    """

    def __init__(
        self,
        job: str,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        order: Column,
        inputs: Inputs,
        outputs: Outputs,
    ):
        self.spark = inputs.spark
        replay_dir = Folder(inputs.spark, outputs.path("replay", job, table))
        self._waiting = replay_dir / "waiting"
        self._landed = replay_dir / "landed"
        source_dir = inputs.location(table)
        source_df = transform(inputs[table])
        self._landed.create()
        self._waiting.create()
        tracker = FileTracker(self.spark, source_dir, (replay_dir / "files").path)
        self.table_bytes = tracker.total_bytes
        # This marker remains if a job stops after staging new rows but before recording their source files.
        staging_marker = replay_dir / "laying_out"
        if tracker.rewritten or staging_marker.exists():
            paths = self._waiting.path, self._landed.path
            replayed_df = (
                self.spark.read.schema(source_df.schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
            if not replayed_df.exceptAll(source_df).isEmpty():
                raise TableRewrittenError(source_dir)
            new_df = source_df.exceptAll(replayed_df)
        elif tracker.added and self._waiting.names():
            reader = self.spark.read.schema(inputs[table].schema).option(
                "basePath", source_dir.path
            )
            new_df = transform(reader.parquet(*tracker.added))
        else:
            new_df = source_df if tracker.added else None
        if new_df is not None:
            staging_marker.create()
            self._lay_out(new_df, order)
            tracker.note()
            staging_marker.set_aside()
        reader = self.spark.readStream.schema(source_df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._landed.path)

    def land(self, batch_index: int) -> None:
        for staging_id in self._waiting.names():
            batch_dir = self._waiting / f"{staging_id}/wave={batch_index}"
            if batch_dir.exists():
                batch_dir.move_to(self._landed / f"{staging_id}-{batch_index}")

    def _lay_out(self, df: DataFrame, order: Column) -> None:
        quantiles = [index / WAVES for index in range(1, WAVES)]
        bounds = df.select(percentile_approx(order, quantiles, 100)).first()[0] or []
        batch_col = sum(((order > bound).cast("int") for bound in bounds), lit(0))
        staging_dir = self._waiting.spare()
        writer = df.withColumn("wave", batch_col).write.option(
            "parquet.block.row.count.limit", ROWS_PER_ROW_GROUP
        )
        writer.partitionBy("wave").parquet(staging_dir.path)
        staging_dir.move_to(self._waiting / str(len(self._waiting.names())))


@dataclass(frozen=True)
class InPlaceSource:
    """A table streamed directly from its source location, with a limited number of files per micro-batch."""

    spark: SparkSession
    stream: DataFrame
    table_bytes: int

    def land(self, batch_index: int) -> None:
        """Do nothing, since all files are already in place."""


def build_feed_source(
    job: str, table: str, columns: Sequence[str], inputs: Inputs, outputs: Outputs
) -> ReplaySource | InPlaceSource:
    """Build a stream of selected feed columns. The table is copied only if it has too few files to split into batches."""
    select_columns = partial(
        select_layout, names=["report_month", "landed_at", *columns]
    )
    tracker = get_file_tracker(job, table, inputs, outputs)
    if (
        len(tracker) < WAVES
        or Folder(inputs.spark, outputs.path("replay", job, table)).exists()
    ):
        return ReplaySource(
            job,
            table,
            select_columns,
            unix_date(col("landed_at").cast("date")),
            inputs,
            outputs,
        )
    tracker.note()
    stream = inputs.stream(table, maxFilesPerTrigger=math.ceil(len(tracker) / WAVES))
    return InPlaceSource(inputs.spark, select_columns(stream), tracker.total_bytes)


def run_replay(
    writers: Sequence[DataStreamWriter], *sources: ReplaySource | InPlaceSource
) -> None:
    """Release the replay batches one at a time, starting and stopping the job for each as a scheduler would."""
    spark = sources[0].spark
    total_bytes = sum(source.table_bytes for source in sources)
    for batch_index in range(WAVES):
        for source in sources:
            source.land(batch_index)
        run_available_now(
            spark,
            writers,
            max(
                spark.sparkContext.defaultParallelism,
                total_bytes // BYTES_PER_PARTITION,
            ),
        )
