"""Pack documents into training sequences by concatenating all tokens and splitting them into fixed-length windows.

The first pass tokenises each partition and records each document's offset within it. Prefix sums over the partition
totals then give each document its global offset, and the second pass splits documents at the sequence boundaries.
Tokens are never shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, spark_partition_id

from monthbook.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
    get_string_buffers,
)
from monthbook.llm.corpus import Batches, map_batches, stored, prepare_texts
from monthbook.llm.tokens import ID_BYTES, encoder_for

_SLICE_BYTES = 4 << 20


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    The columns are ``doc_id``; ``start``, the segment's token offset within the document; ``length``; ``ids``, as
    little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``; and ``offset`` within that sequence.

    Every document ends with ``eos_id``, so a null or empty text yields one token. Long texts span multiple sequences.
    Documents are packed in input order, and identical texts are not deduplicated. See :mod:`monthbook.llm` for how null
    ids, duplicate ids, extra columns and empty inputs are handled.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    tokens = stored(
        _tokenise(prepare_texts(docs), tokenizer_file, eos_id).withColumn(
            "part", spark_partition_id()
        )
    )
    partition_totals = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias(
            "part_start"
        ),
    )
    # The broadcast table has only one row per first-pass partition.
    with_offsets = tokens.join(broadcast(partition_offsets), "part").selectExpr(
        "doc_id",
        "ids",
        "part_start + local_start AS first",
        f"octet_length(ids) DIV {ID_BYTES} AS doc_tokens",
    )
    sequence_ids = expr(
        f"sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length})"
    )
    return (
        with_offsets.withColumn("sequence_id", explode(sequence_ids))
        .withColumn("start", expr(f"greatest(sequence_id * {length} - first, 0)"))
        .withColumn(
            "length",
            expr(f"least((sequence_id + 1) * {length} - first, doc_tokens) - start"),
        )
        .withColumn(
            "ids", expr(f"substring(ids, {ID_BYTES} * start + 1, {ID_BYTES} * length)")
        )
        .withColumn("offset", expr(f"(first + start) % {length}"))
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def build_sequences(
    segments: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from :func:`pack` into rows of ``sequence_id``, segment ``boundaries`` and ``input_ids``.

    The last sequence is padded to ``length``, unless its own length is a power of two.
    """

    def decode_ids(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = get_string_buffers(batch["ids"])
            yield batch.drop_columns("ids").append_column(
                "ids", to_list_array(data.view("<i4"), offsets // ID_BYTES)
            )

    schema = "sequence_id long, offset long, doc_id long, start long, length long, ids array<int>"
    decoded = map_batches(
        segments.select("sequence_id", "offset", "doc_id", "start", "length", "ids"),
        decode_ids,
        schema,
    )
    sorted_segments = expr(
        "sort_array(collect_list(struct(struct(offset, doc_id, start, length) AS boundary, ids)))"
    )
    sequences = decoded.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("used")
    )
    padding = (
        f"array_repeat({pad_id}, int(IF(bit_count(used) = 1, 0, {length} - used)))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "pieces.boundary AS boundaries",
        f"concat(flatten(pieces.ids), {padding}) AS input_ids",
    )


def _tokenise(texts: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Batches) -> Batches:
        total_tokens = 0
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = encoder_for(tokenizer_broadcast.value).encode(batch["text"], eos_id)
            sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            offsets = total_tokens + sizes_to_offsets(sizes)
            total_tokens = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "local_start": offsets[:-1],
                    "size": sizes,
                    "ids": ids,
                }
            )

    return map_batches(
        texts, tokenise_batches, "doc_id long, local_start long, size long, ids binary"
    )
