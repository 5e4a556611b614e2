"""Helpers for building small test inputs and inspecting outputs."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FEED_TABLES = (
    "inline_fact",
    "ecomm_fact",
    "logo_fact",
    "campaign_fact",
    "injection_url",
)
LOOKUP_TABLES = (
    "partner_map",
    "product_map",
    "geo_map",
    "campaign_topic_map",
    "code_maps",
)
TABLES = (*FEED_TABLES, "drop_lines", "master_lines", *LOOKUP_TABLES)


def sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale}"


def read_table_schema(table: str) -> pa.Schema:
    return pq.read_schema(
        f"{sample_data_dir('0.001')}/{table}.parquet"
    ).remove_metadata()


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty, and missing columns default to null."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            pa.Table.from_pylist(rows.pop(table, []), read_table_schema(table)),
            folder / f"{table}.parquet",
        )
    assert not rows, f"no such tables: {list(rows)}"
    return str(folder)


def make_feed_row(month: str, feed: str | None = None, **values) -> dict:
    """Build a feed row for a month such as ``2022-07``. ``landed_at`` defaults to an on-time arrival."""
    month_start = date.fromisoformat(f"{month}-01")
    return {
        "report_month": month_start,
        "landed_at": datetime(month_start.year, month_start.month, 28),
        "feed": feed,
    } | values


def make_legacy_lines(file_id: int, file_name: str, *lines: str) -> list[dict]:
    """Build the ``master_lines`` rows for one file chunk."""
    file_metadata = {"file_id": file_id, "file_name": file_name}
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_landing_lines(
    file_id: int, path: str, *lines: str, delivery: int = 1
) -> list[dict]:
    """Build the ``drop_lines`` rows for one chunk of the file at ``<folder>/<file name>``."""
    folder, _, file_name = path.partition("/")
    delivery_metadata = {
        "folder": folder,
        "delivery": delivery,
        "landed_at": datetime(2024, 1, delivery),
    }
    return [
        line | delivery_metadata
        for line in make_legacy_lines(file_id, file_name, *lines)
    ]


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def values(rows: DataFrame, *columns: Column | str) -> list:
    """Collect rows as tuples, or as scalars if there is only one column."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in collected]


def to_multiset(rows: DataFrame | Iterable, *columns: Column | str) -> Counter:
    """Return rows as a multiset. Round doubles to 11 significant digits, since summation order affects the rest."""

    def round_floats(value):
        if isinstance(value, tuple):
            return tuple(map(round_floats, value))
        return f"{value + 0.0:.11g}" if isinstance(value, float) else value

    return Counter(
        map(
            round_floats,
            values(rows, *columns) if isinstance(rows, DataFrame) else rows,
        )
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect(config={"temp_directory": ""})
    for table in TABLES:
        conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return conn


def list_data_files(folder: str | Path) -> list[Path]:
    """List the part files visible to readers, skipping underscore-prefixed directories."""
    files = sorted(Path(folder).rglob("part-*"))
    return [
        file
        for file in files
        if not any(part.startswith("_") for part in file.relative_to(folder).parts)
    ]


def written(folder: str | Path, delimiter: str = ",") -> list[dict]:
    """Read the records of all delimited files under ``folder`` as an external consumer would."""
    records = []
    for file in list_data_files(folder):
        with file.open(encoding="utf-8-sig", newline="") as stream:
            records += csv.DictReader(stream, delimiter=delimiter)
    return records


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
