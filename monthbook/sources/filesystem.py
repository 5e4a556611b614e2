"""Directory operations that Spark's readers and writers lack, for any file system that Spark supports.

This module never deletes data. Spark's overwrite mode removes the existing output before writing, so a failed job
would leave a dashboard without data. Replacements are instead written to a staging path and swapped in once complete.
Each swap is recorded in a write-ahead log, so the next job can finish it if this one is killed partway through.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import SparkSession

from monthbook.concurrency import run_concurrently

# Sibling directory of an output that holds staged and replaced data. Leftovers are never read again.
TRASH_FOLDER = "_attic"


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_location(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path}/{name}")

    def __iter__(self) -> Iterator[str]:
        """Iterate over entry names in arbitrary order, fetching them one at a time."""
        return (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        return sorted(self) if self.exists() else []

    def file_stamps(self) -> dict[str, list[int]]:
        """Return the size and modification time of each data file at or under this path, keyed by full path."""
        file_stats = {}
        pending = [self._system.getFileStatus(self._location)]
        while pending:
            status = pending.pop()
            if status.isDirectory():
                entries = self._system.listStatus(status.getPath())
                pending += [
                    entry
                    for entry in entries
                    if not entry.getPath().getName().startswith(("_", "."))
                ]
            else:
                file_stats[status.getPath().toString()] = [
                    status.getLen(),
                    status.getModificationTime(),
                ]
        return file_stats

    def spare(self) -> Folder:
        """Return a unique path in the sibling trash directory."""
        return (
            self._parent()
            / f"{TRASH_FOLDER}/{self._location.getName()}-{uuid.uuid4().hex}"
        )

    def move_to(self, target: Folder) -> None:
        """Move this path to ``target``, which must not exist."""
        target._parent().create()
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def set_aside(self) -> None:
        self.move_to(self.spare())

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Replace this directory with the output of ``write_fn``. Existing data is untouched if the write fails."""
        self.recover()
        if not self.exists():
            write_fn(self.path)
            return
        staged = self.spare()
        write_fn(staged.path)
        self.swap([(self, staged)])

    def swap(self, changes: Iterable[tuple[Folder, Folder]]) -> None:
        """Swap staged data into targets at or under this path, all or none. A missing staged path clears its target."""
        plan = [
            (target.path, staged.path if staged.exists() else None, self.spare().path)
            for target, staged in changes
        ]
        if not plan:
            return
        trash_dir, log_name = self._pending_swap()
        trash_dir.create_text(log_name, json.dumps(plan))
        try:
            self._for_each(self._swap_in, plan)
        except Exception:
            self._for_each(self._swap_back, plan)
            (trash_dir / log_name).move_to(self.spare())
            raise
        (trash_dir / log_name).move_to(self.spare())

    def recover(self) -> None:
        """Complete an interrupted :meth:`swap` by replaying its write-ahead log."""
        trash_dir, log_name = self._pending_swap()
        if (trash_dir / log_name).exists():
            self._for_each(self._swap_in, json.loads(trash_dir.read_text(log_name)))
            (trash_dir / log_name).move_to(self.spare())

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        self.create_file(name, content.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _pending_swap(self) -> tuple[Folder, str]:
        return self._parent() / TRASH_FOLDER, f"{self._location.getName()}.pending"

    def _for_each(self, step: Callable[..., None], plan: list) -> None:
        """Run ``step`` on all plan entries concurrently, since object stores implement renames as copies."""
        run_concurrently(
            self._spark,
            [
                partial(step, *(path and self._at(path) for path in paths))
                for paths in plan
            ],
        )

    @staticmethod
    def _swap_in(target: Folder, staged: Folder | None, backup: Folder) -> None:
        if staged is None or staged.exists():
            if target.exists():
                target.move_to(backup)
            if staged is not None:
                staged.move_to(target)

    @staticmethod
    def _swap_back(target: Folder, staged: Folder | None, backup: Folder) -> None:
        if staged is not None and not staged.exists():
            target.move_to(staged)
        if backup.exists():
            backup.move_to(target)

    def _parent(self) -> Folder:
        return self._at(
            self._system.makeQualified(self._location).getParent().toString()
        )

    def _at(self, path: str) -> Folder:
        folder = copy.copy(self)
        folder.path, folder._location = path.rstrip("/"), self._to_location(path)
        return folder


class Journal:
    """A durable, append-only log of table metadata, such as completed months, stored as numbered JSON files."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def entries(self) -> list:
        return [json.loads(self._folder.read_text(name)) for name in self._files()]

    def append(self, entry: object) -> None:
        self._folder.create_text(f"{len(self._files()):08d}.json", json.dumps(entry))

    def _files(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]
