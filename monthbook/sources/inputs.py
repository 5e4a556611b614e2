"""Inputs for a run: the feed tables, line tables and lookups in one directory, plus the business rules to apply."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from monthbook.concurrency import run_concurrently, once
from monthbook.rules import Rules
from monthbook.sources.filesystem import Folder
from monthbook.sources.lines import LandingArea, LegacyHistories

LANDING_TABLE = "drop_lines"
LEGACY_HISTORIES_TABLE = "master_lines"
PATCH_TABLE = "partner_patches"
RULES_FILE = "rules.json"


class Inputs:
    """A directory with one ``<name>.parquet`` file or subdirectory per table. Tables are opened lazily and memoized."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._given = dict(tables or {})
        self._folder = Folder(spark, folder)
        if rules is None and (self._folder / RULES_FILE).exists():
            rules = Rules.from_json(self._folder.read_text(RULES_FILE))
        self.rules = rules or Rules()

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._folder.path, self.rules, self._given | tables)

    def with_rules(self, **overrides: object) -> Inputs:
        return Inputs(
            self.spark, self._folder.path, replace(self.rules, **overrides), self._given
        )

    def location(self, table: str) -> Folder:
        return self._folder / f"{table}.parquet"

    @once
    def __getitem__(self, table: str) -> DataFrame:
        return (
            self._given[table]
            if table in self._given
            else self.spark.read.parquet(self.location(table).path)
        )

    def open(self, *tables: str) -> list[DataFrame]:
        """Open tables concurrently, since each requires a file listing and a small schema inference job."""
        return run_concurrently(
            self.spark, [partial(self.__getitem__, table) for table in tables]
        )

    def stream(self, table: str, **options: object) -> DataFrame:
        """Read an append-only table directory as a file stream."""
        return (
            self.spark.readStream.schema(self[table].schema)
            .options(**options)
            .parquet(self.location(table).path)
        )

    def __contains__(self, table: str) -> bool:
        return table in self._given or self.location(table).exists()

    @property
    @once
    def landing(self) -> LandingArea:
        return LandingArea(self[LANDING_TABLE])

    @property
    @once
    def old_histories(self) -> LegacyHistories:
        return LegacyHistories(self[LEGACY_HISTORIES_TABLE])
