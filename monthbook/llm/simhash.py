"""Near-duplicate document clustering using SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthbook.llm.arrays import slice_text_batches
from monthbook.llm.components import with_component
from monthbook.llm.corpus import Batches, map_batches, stored, prepare_texts
from monthbook.llm.gray_index import find_hamming_edges
from monthbook.operators.joins import join_matching_nulls

SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of documents whose fingerprints are within Hamming distance ``max_distance``.
    Each distinct fingerprint is indexed once, regardless of how many documents share it.

    Null, empty and blank texts have fingerprint 0 and so form one cluster. Long texts are not truncated. See
    :mod:`monthbook.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.array(hashes, np.uint64).view(np.int64),
                }
            )

    fingerprints = stored(
        map_batches(
            prepare_texts(docs), fingerprint_batches, "doc_id long, fingerprint long"
        )
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = with_component(
        distinct_fingerprints,
        "id",
        find_hamming_edges(distinct_fingerprints, max_distance, page_size),
    )
    return join_matching_nulls(
        fingerprints,
        components.selectExpr("fingerprint", "component AS component_id"),
        ["fingerprint"],
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2))
