"""Check that source tables are append-only, since streams process each file only once."""

from __future__ import annotations

from pyspark.sql import SparkSession

from monthbook.sources.filesystem import Folder, Journal
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


class TableRewrittenError(RuntimeError):
    """Raised when already processed rows were modified or deleted, since the stream cannot retract them."""

    def __init__(self, table_dir: Folder):
        super().__init__(
            f"{table_dir.path} was changed, not just added to, since it was last streamed. Rebuild the live tables in a new"
            " output folder, or use the monthly run, which follows corrections"
        )


class FileTracker:
    """Compares a table's current files with those recorded in the journal at ``path``."""

    def __init__(self, spark: SparkSession, table_dir: Folder, path: str):
        self._notes = Journal(spark, path)
        self._present = table_dir.file_stamps()
        self._seen = {
            file: metadata
            for entry in self._notes.entries()
            for file, metadata in entry.items()
        }
        self.total_bytes = sum(size for size, _ in self._present.values())
        self.added = [file for file in self._present if not self._seen.get(file)]
        self.rewritten = any(
            metadata and metadata != self._present.get(file)
            for file, metadata in self._seen.items()
        )

    def __len__(self) -> int:
        return len(self._present)

    def note(self) -> None:
        """Record added, modified and deleted files in the journal."""
        file_metadata = dict.fromkeys(self._seen) | self._present
        if changes := {
            file: metadata
            for file, metadata in file_metadata.items()
            if metadata != self._seen.get(file)
        }:
            self._notes.append(changes)


def get_file_tracker(
    job: str, table: str, inputs: Inputs, outputs: Outputs
) -> FileTracker:
    """Return a job's tracker for a table streamed in place. Raise if a tracked file was modified or deleted."""
    tracker = FileTracker(
        inputs.spark,
        inputs.location(table),
        outputs.path("notes", job, "watched", table),
    )
    if tracker.rewritten:
        raise TableRewrittenError(inputs.location(table))
    return tracker
