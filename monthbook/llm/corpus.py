"""Shared helpers for corpus operators: input cleaning, materializing intermediate tables and running Python tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from monthbook.session import materialize, new_scratch_path
from monthbook.sources.filesystem import Folder

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODE_ARCHIVE = "monthbook-tasks.zip"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    Spark would otherwise keep those files until its next garbage collection, even though they are no longer needed.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and deduplicate by key, keeping the row whose JSON representation sorts last.

    Only the keys and duplicate rows are aggregated, so a table with unique keys never has its full rows shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys_df = stored(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        # Skip the joins below, which would be planned, broadcast and retained again on every use of the result.
        return rows
    join_condition = rows[key] == duplicate_keys_df[key]
    duplicates_df = rows.join(duplicate_keys_df, join_condition, "left_semi").select(
        key, struct("*").alias("row")
    )
    deduped_df = (
        duplicates_df.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return rows.join(duplicate_keys_df, join_condition, "left_anti").union(deduped_df)


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and a non-null, valid UTF-8 ``text``."""
    texts_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    return deduplicate_by_key(texts_df, "doc_id")


def materialize_without_broadcast(rows: DataFrame) -> DataFrame:
    """Materialize results for a sort-merge join to the documents. They grow with the corpus, so avoid a broadcast."""
    return stored(rows).hint("merge")


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the smallest key hashes. Nearly all others are filtered out before the sort."""
    key_hash = xxhash64(key)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(rows.count(), 1))
        .orderBy(key_hash)
        .limit(size)
    )


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this package to the executors, then apply one of its functions with ``mapInArrow``."""
    distribute_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if any(path.endswith(_CODE_ARCHIVE) for path in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        entries = [("monthbook", resources.files("monthbook"))]
        while entries:
            path, entry = entries.pop()
            if entry.is_dir():
                entries += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    scratch_dir = Folder(spark, new_scratch_path(spark, "code"))
    scratch_dir.create_file(_CODE_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile((scratch_dir / _CODE_ARCHIVE).path)
