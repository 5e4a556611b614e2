"""Parquet tables partitioned by fiscal period, so each month can be read or overwritten independently."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthbook.concurrency import run_concurrently
from monthbook.periods import ALL_MONTHS, PERIOD, Months
from monthbook.sources.filesystem import Folder

# Callback returning the periods that received a delivery. It may need a scan, so it is only called on overwrite.
Delivered = Callable[[], Collection[int]]

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def periods_in(rows: DataFrame) -> list[int]:
    """Return the sorted distinct periods in ``rows``. Collecting is safe because there is only one per month."""
    return sorted(row[0] for row in rows.select(PERIOD).distinct().collect())


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )


class PeriodTable:
    """A Parquet table with ``fiscal_period`` and the given columns. It reads as empty before the first write.

    Writes do not shuffle by default, so each month is written by as many tasks as read it. For a ``sparse`` table, such
    as audit findings, that would produce many small files, so its rows are rebalanced before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        sparse: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.column_types = (
            dict(column_types)
            if PERIOD in column_types
            else {PERIOD: "int", **column_types}
        )
        self._sparse = sparse
        self._folder = Folder(spark, path)
        self._folder.recover()

    @classmethod
    def like(cls, rows: DataFrame, path: str, sparse: bool = False) -> PeriodTable:
        """Define a table with the schema of ``rows``."""
        return cls(rows.sparkSession, path, dict(rows.dtypes), sparse)

    def exists(self) -> bool:
        """Return whether the table was written. A leftover ``_temporary`` folder means the initial commit failed."""
        return self._folder.exists() and not (self._folder / "_temporary").exists()

    def periods(self) -> list[int]:
        """List the periods that have rows, using only the partition folder names."""
        names = self._folder.names() if self.exists() else []
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{PERIOD}=")
        )

    def version(self, period: int) -> str:
        """Return a partition's write ID, which changes whenever the partition is overwritten."""
        return next(filter(None, map(_WRITE_ID.search, self._month(period))))[0]

    def read(self, months: Months = ALL_MONTHS) -> DataFrame:
        """Read the given months, listing files only in their partitions."""
        if months == ALL_MONTHS:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                self._month(period).path
                for period in self.periods()
                if period in months
            ]
        if not paths:
            return create_empty_df(self.spark, self.column_types)
        reader = self.spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in self.column_types.items())
        )
        df = (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*self.column_types)
        )
        return df if months == ALL_MONTHS else df.filter(months.holds_period())

    def as_of(self, period: int) -> DataFrame:
        """Read all months up to and including ``period``."""
        return self.read(Months.between(None, period))

    def replace_months(
        self, rows: DataFrame, delivered: Delivered | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, making monthly loads idempotent.

        A month that was ``delivered`` but no longer has rows is cleared. ``rows`` may be derived from this table.
        """
        if not self.exists():
            self._create(rows)
            return
        staging_table, periods = run_concurrently(
            self.spark, [partial(self.draft, rows), delivered or set]
        )
        self.take_months(staging_table, {*staging_table.periods(), *periods})

    def draft(self, rows: DataFrame) -> PeriodTable:
        """Write ``rows`` to a staging table whose partitions can be committed with :meth:`take_month`."""
        if self._folder.exists() and not self.exists():
            self._folder.set_aside()
        staging_table = PeriodTable(
            self.spark, self._folder.spare().path, self.column_types, self._sparse
        )
        staging_table._create(rows)
        return staging_table

    def take_month(
        self, staging_table: PeriodTable, period: int, part: str | None = None
    ) -> None:
        """Replace a partition, or only its ``part`` subfolder, with the staged data. Clear it if none is staged."""
        target_dir = self._month(period) / part if part else self._month(period)
        self._folder.swap([(target_dir, staging_table._month(period))])

    def take_months(self, staging_table: PeriodTable, periods: Collection[int]) -> None:
        """Replace multiple partitions with their staged versions in one all-or-nothing commit."""
        self._folder.swap(
            (self._month(period), staging_table._month(period))
            for period in sorted(periods)
        )

    def clear_month(self, period: int) -> None:
        if self._month(period).exists():
            self._month(period).move_to(self._folder.spare())

    def _month(self, period: int) -> Folder:
        return self._folder / f"{PERIOD}={period}"

    def _create(self, rows: DataFrame) -> None:
        rows = rows.hint("rebalance", PERIOD) if self._sparse else rows
        self._folder.replace(rows.write.partitionBy(PERIOD).parquet)
