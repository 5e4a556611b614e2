"""Parse delimited files stored as tables with one row per line: the monthly extracts and the legacy history files.

A file arrives in one or more parts, each with its own ``file_id`` and header. Each header is resolved once and joined
to the lines of its part, so lines are never grouped by file and a large part is parsed in parallel by many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    broadcast,
    col,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from monthbook.concurrency import once
from monthbook.functions import string_array_literal
from monthbook.functions.cells import (
    BYTE_ORDER_MARK,
    has_unclosed_quote,
    cast_cell_sql,
    split_cells,
)
from monthbook.functions.fiscal import is_valid_folder, folder_to_period
from monthbook.operators.columns import require_columns
from monthbook.periods import ALL_MONTHS, LEGACY_PERIOD, PERIOD, Months, folder_name
from monthbook.session import materialize
from monthbook.sources.batch import Batch
from monthbook.sources.layout import OTHER_COLUMNS, Layout

# Columns that trace a record back to its source file and line.
LINEAGE_COLUMNS = ("file_id", "line_no")
LINE_CONTENT = (*LINEAGE_COLUMNS, "line_text")

# Schema of a rejected line, excluding the period column.
REJECT_COLUMNS = dict.fromkeys(LINEAGE_COLUMNS, "bigint") | dict.fromkeys(
    ("file_name", "reason", "line_text"), "string"
)

IS_HEADER = "line_no = 1"
IS_DATA_LINE = "line_no != 1 AND line_text != ''"


@dataclass(frozen=True)
class TextFile:
    """Parsing configuration for files with a given name.

    A file part is rejected if its header lacks a ``required`` column. A ``renamed`` column replaces any column that
    already has the new name, and ``dropped`` columns are excluded from an open layout.
    """

    name: str
    layout: Layout
    required: Sequence[str] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()

    @classmethod
    def strict(cls, name: str, layout: Layout) -> TextFile:
        """Create a configuration that requires every column in the layout."""
        return cls(name, layout, required=layout.headers)


class LineTable:
    """Raw lines with at least ``file_id``, ``line_no``, ``file_name``, ``line_text`` and ``fiscal_period``."""

    def __init__(self, lines_df: DataFrame, separator: str):
        self.lines = require_columns(
            lines_df, [*LINEAGE_COLUMNS, "file_name", "line_text"], "the line table"
        )
        self._separator = separator

    def headers(self, condition: Column | str = "true") -> DataFrame:
        """Parse the matching header lines into ``names`` and ``width``, both null if a quote is unclosed.

        The result is materialized so the planner can use its actual size to decide whether to broadcast it.
        """
        return materialize(
            self.lines.filter(condition)
            .filter(IS_HEADER)
            .withColumn(
                "line_text", regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
            )
            .withColumn("names", self._cells())
            .withColumn("names", when(~has_unclosed_quote("names"), col("names")))
            .withColumn("width", array_size("names"))
            .drop("line_text")
        )

    def split(self, lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Split data lines into ``cells``, join their header metadata, and add a reject ``reason`` to invalid lines.

        ``headers_df`` must contain ``file_id``, ``width`` and ``refused``.
        """
        reason_expr = """CASE WHEN width IS NULL THEN 'no_header'
                         WHEN cell_count IS NULL THEN 'bad_quote'
                         WHEN cell_count > width THEN 'too_many_cells'
                         WHEN refused THEN 'refused_piece' END AS reason"""
        return (
            lines_df.filter(IS_DATA_LINE)
            .withColumn("cells", self._cells())
            .withColumn(
                "cell_count", when(~has_unclosed_quote("cells"), array_size("cells"))
            )
            .join(headers_df, "file_id", "left")
            .selectExpr("*", reason_expr)
        )

    def parse(
        self,
        file: TextFile,
        condition: Column,
        periods: Collection[int],
        extra_columns: Sequence[str] = (),
    ) -> Batch:
        """Parse a file's matching lines into typed records, resolving columns by name from each part's header.

        ``periods`` lists the periods of the matching lines. ``extra_columns`` are passed through to the records.
        """
        condition = (col("file_name") == file.name) & condition
        headers_df = self.headers(condition)
        parsed_df = self.split(
            self.lines.filter(condition), _locate_columns(headers_df, file)
        ).selectExpr(
            PERIOD,
            *LINEAGE_COLUMNS,
            *extra_columns,
            *_build_field_exprs(file.layout),
            "IF(reason IS NULL, NULL, struct(file_name, reason, line_text)) AS rejected",
        )
        return Batch(
            rows=parsed_df.filter("rejected IS NULL").drop("rejected"),
            delivered=lambda: periods,
            rejects=parsed_df.filter("rejected IS NOT NULL").select(
                PERIOD, *LINEAGE_COLUMNS, "rejected.*"
            ),
            columns=(
                _explode_header_columns(headers_df, file)
                if file.layout.is_open
                else None
            ),
            parsed=(parsed_df,),
        )

    @once
    def _cells(self) -> Column:
        return split_cells("line_text", self._separator)


class LegacyHistories(LineTable):
    """Cumulative CSV files from earlier runs. All of their rows are assigned to the legacy period."""

    def __init__(self, lines_df: DataFrame):
        super().__init__(lines_df.withColumn(PERIOD, lit(LEGACY_PERIOD)), ",")

    def lines_of(self, file_name: str) -> DataFrame:
        return self.lines.filter(col("file_name") == file_name)

    def read(self, file_name: str, layout: Layout) -> Batch:
        return self.parse(TextFile(file_name, layout), lit(True), [LEGACY_PERIOD])


class LandingArea(LineTable):
    """Tab-separated extracts, with one ``folder`` per month. A higher ``delivery`` number supersedes a lower one.

    Lines get a null period if their folder name is not a valid month.
    """

    def __init__(self, lines_df: DataFrame):
        require_columns(lines_df, ["folder", "delivery"], "the landing area")
        super().__init__(lines_df.withColumn(PERIOD, folder_to_period("folder")), "\t")

    def latest_deliveries(
        self, file_name: str, months: Months = ALL_MONTHS
    ) -> dict[int, int]:
        """Return a file's latest delivery number for each requested month in which it was delivered."""
        lines_df = self.lines.filter(col("file_name") == file_name)
        folders = months.folders()
        if folders is not None:
            lines_df = lines_df.filter(col("folder").isin(folders))
        # Validate the folder name in the aggregation so the check runs once per folder rather than once per line.
        latest_delivery = when(is_valid_folder("folder"), F.max("delivery")).alias(
            "delivery"
        )
        latest_df = (
            lines_df.groupBy("folder")
            .agg(latest_delivery)
            .dropna()
            .select(folder_to_period("folder"), "delivery")
        )
        return {
            period: delivery
            for period, delivery in latest_df.collect()
            if period in months
        }

    def read(self, file: TextFile, months: Months = ALL_MONTHS) -> Batch:
        """Read the records from a file's latest delivery for each requested month."""
        return self.read_deliveries(file, self.latest_deliveries(file.name, months))

    def read_deliveries(
        self,
        file: TextFile,
        deliveries: Mapping[int, int],
        extra_columns: Sequence[str] = (),
    ) -> Batch:
        """Read the records from the specified delivery for each period."""
        return self.parse(
            file, in_deliveries(deliveries), list(deliveries), extra_columns
        )

    def only_current(self, rows: DataFrame, *file_names: str) -> DataFrame:
        """Of lines or headers, those of the latest deliveries in valid folders: of the named files, or else of all."""
        lines_df = (
            self.lines.filter(col("file_name").isin(*file_names))
            if file_names
            else self.lines
        )
        latest_df = lines_df.groupBy("folder", "file_name").agg(
            F.max("delivery").alias("delivery")
        )
        latest_df = latest_df.filter(is_valid_folder("folder"))
        # One row per named file and month is safe to broadcast. Otherwise, materialize so the planner knows the size.
        return rows.join(
            broadcast(latest_df) if file_names else materialize(latest_df),
            latest_df.columns,
        )


def in_deliveries(deliveries: Mapping[int, int]) -> Column:
    """Build a predicate matching the specified delivery for each period. It uses literals so it can prune the scan."""
    folders_by_delivery = defaultdict(list)
    for period, delivery in deliveries.items():
        folders_by_delivery[delivery].append(f"'{folder_name(period)}'")
    filters = [
        f"delivery = {number} AND folder IN ({', '.join(names)})"
        for number, names in folders_by_delivery.items()
    ]
    return expr(" OR ".join(filters) or "false")


def _resolve_header_names(file: TextFile) -> Column:
    """Apply column renames to the header names, setting dropped or replaced columns to null."""
    names = col("names")

    def resolve_name(name: Column) -> Column:
        result = when(array_contains(string_array_literal(file.dropped), name), None)
        for old_name, new_name in file.renamed.items():
            result = result.when(name == old_name, new_name).when(
                (name == new_name) & array_contains(names, old_name), None
            )
        return result.otherwise(name)

    return transform(names, resolve_name) if file.renamed or file.dropped else names


def _locate_columns(headers_df: DataFrame, file: TextFile) -> DataFrame:
    """Return each file part's ``refused`` flag, layout field ``positions`` and undeclared columns (``others``).

    A missing field has position -1. Duplicate column names resolve to the first occurrence.
    """
    return headers_df.withColumns(
        {
            "refused": array_size(
                array_except(string_array_literal(file.required), "names")
            )
            > 0,
            "names": _resolve_header_names(file),
            "wanted": string_array_literal(file.layout.headers),
        }
    ).selectExpr(
        "file_id",
        "width",
        "refused",
        "transform(wanted, name -> int(array_position(names, name)) - 1) AS positions",
        "transform(array_except(array_compact(names), wanted),"
        " name -> struct(name, int(array_position(names, name)) - 1 AS position)) AS others",
    )


def _build_field_exprs(layout: Layout) -> list[str]:
    """Build SQL expressions that extract and cast the layout's columns from a line's cells by header position."""
    exprs = [
        f"{cast_cell_sql(f'get(cells, positions[{index}])', column.data_type)} AS {column.name}"
        for index, column in enumerate(layout.fields)
    ]
    if layout.is_open:
        entries_sql = f"transform(others, other -> struct(other.name, {cast_cell_sql('get(cells, other.position)')} AS value))"
        exprs.append(
            f"map_from_entries(filter({entries_sql}, other -> other.value IS NOT NULL)) AS {OTHER_COLUMNS}"
        )
    return exprs


def _explode_header_columns(headers_df: DataFrame, file: TextFile) -> DataFrame:
    """Explode each header into one row per column, using the field name for columns declared in the layout."""
    header_to_field = map_from_arrays(
        string_array_literal(file.layout.headers),
        string_array_literal(file.layout.names),
    )
    return (
        headers_df.select(
            PERIOD,
            "file_id",
            posexplode_outer(_resolve_header_names(file)).alias("position", "header"),
        )
        .filter("header IS NOT NULL")
        .withColumn("field", try_element_at(header_to_field, "header"))
        .selectExpr(
            PERIOD,
            "file_id",
            "position",
            "coalesce(field, header) AS name",
            "isnotnull(field) AS declared",
        )
    )
