"""Write and read WARC 1.1 web archives through an index.

Each record is a separate gzip member, indexed on write by file, offset, length, URL and payload digest. External
archives are indexed the same way in a single scan. Readers select records from the index. The selected byte ranges are
sorted, and nearby ranges are coalesced into one read.

Each task attempt writes uniquely named files, and the index that Spark commits is the source of truth, so orphaned
files from a lost executor are never read. The folder must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import gzip
import math
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    octet_length,
    sha2,
    struct,
    substring_index,
    unhex,
)

from monthbook.llm.corpus import Batches, map_batches, deduplicate_by_key, stored
from monthbook.llm.warc_records import format_record, gzip_members, parse_record
from monthbook.operators.joins import join_matching_nulls

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_RECORD_METADATA_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string"
)
_INDEX_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, file string, offset long, length long"
_RECORD_SCHEMA = (
    f"{_RECORD_METADATA_SCHEMA}, payload_bytes long, refers_to long, payload binary"
)
_ROW_BATCH_SIZE = 256
_READ_BYTES = 4 << 20
_TASK_BYTES = 128 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = EPOCH,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC files in a new folder and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records without a payload. Files roll over on reaching ``file_bytes``.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL becomes ``about:blank``,
    and invalid URL characters are percent-encoded. Rows with a null id are dropped, the rest are deduplicated by id,
    and extra columns are ignored. Empty input produces an empty index and no archive files.
    """
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS html"
    )
    payloads = deduplicate_by_key(normalized, "page_id").selectExpr(
        "page_id", "url", "binary(html) AS payload"
    )
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), "page_id", "left"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _store_index(
        records,
        partial(_write_files, folder=folder, date=date, file_bytes=file_bytes),
        folder,
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the index for ``archives/*.warc.gz`` in an unindexed folder, such as crawler output.

    All record types are indexed. The payload is the raw body for HTTP messages and the whole record block otherwise.
    Each file is streamed by one task. A file that is corrupt, truncated or not compressed per record raises an error
    that includes its name. If there are no files, the index is empty.
    """
    files = spark.read.format("binaryFile").load(
        f"{folder}/archives", pathGlobFilter="*.warc.gz"
    )
    file_names = files.select(substring_index("path", "/", -1).alias("file"))
    return _store_index(file_names, partial(_scan_files, folder=folder), folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``file``, ``offset`` and ``length``.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(index_df: DataFrame, folder: str, max_gap: int = 64 << 10) -> DataFrame:
    """Read the records for the given index rows, coalescing ranges up to ``max_gap`` bytes apart.

    ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` and ``payload`` all come
    from the archive. A revisit record has the size and digest of the original payload, and a null payload. Records
    written by other tools have no page ids. A corrupt record raises an error.
    """
    ranges = index_df.select("file", "offset", "length")
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    sorted_ranges = ranges.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return map_batches(
        sorted_ranges,
        partial(_read_files, folder=folder, max_gap=max_gap),
        _RECORD_SCHEMA,
    )


def coalesce_ranges(
    spans: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, stop) spans into reads. Only a single-span read can exceed ``max_bytes``."""
    group: list[tuple[int, int]] = []
    for start, stop in spans:
        if group and (start - group[-1][1] > max_gap or stop - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``, using SHA-256 to avoid SHA-1 collision attacks."""
    candidates = payloads.filter(octet_length("payload") >= min_bytes)
    digests = stored(
        candidates.select("page_id", "url", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = join_matching_nulls(digests, groups.filter("n > 1"), ["digest"])
    return stored(
        duplicates.filter("page_id != original.page_id").select("page_id", "original")
    )


def _store_index(
    df: DataFrame,
    build_entries: Callable[[Iterator[dict]], Iterator[dict]],
    folder: str,
) -> DataFrame:
    def build_index_batches(batches: Batches) -> Batches:
        for entries in batched(build_entries(_iter_rows(batches)), _ROW_BATCH_SIZE):
            yield _to_record_batch(entries, _INDEX_SCHEMA)

    map_batches(df, build_index_batches, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(df.sparkSession, folder)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    filesystem, path = _resolve_archive_path(folder)
    for first_page in pages:
        filesystem.create_dir(path)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                entry, record = format_record(page, date)
                length = stream.write(gzip.compress(record, compresslevel=3, mtime=0))
                yield entry | {"file": name, "offset": offset, "length": length}
                offset += length
                if offset >= file_bytes:
                    break


def _scan_files(files: Iterator[dict], folder: str) -> Iterator[dict]:
    filesystem, path = _resolve_archive_path(folder)
    for name in map(itemgetter("file"), files):
        with filesystem.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=_READ_BYTES
        ) as archive:
            try:
                for offset, length, record in gzip_members(archive):
                    yield parse_record(record) | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
            except (EOFError, ValueError, zlib.error) as error:
                raise ValueError(f"{name} cannot be indexed: {error}") from error


def _read_files(batches: Batches, folder: str, max_gap: int) -> Batches:
    filesystem, path = _resolve_archive_path(folder)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        spans = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with filesystem.open_input_file(f"{path}/{name}") as archive:
            for group in coalesce_ranges(spans, max_gap, _READ_BYTES):
                base_offset = group[0][0]
                data = archive.read_at(group[-1][1] - base_offset, base_offset)
                members = (
                    data[start - base_offset : stop - base_offset]
                    for start, stop in group
                )
                yield _to_record_batch(
                    (parse_record(gzip.decompress(member)) for member in members),
                    _RECORD_SCHEMA,
                )


def _resolve_archive_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for the archives, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    location = f"{folder}/archives".replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(
        location if urlsplit(location).scheme else os.path.abspath(location)
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _to_record_batch(rows: Iterable[dict], schema_ddl: str) -> pa.RecordBatch:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    return pa.RecordBatch.from_pylist(list(rows), schema)
