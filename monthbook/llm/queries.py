"""Jobs for the corpus operators. Each reads full tables from a directory and runs one operator with its defaults."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from monthbook.llm import (
    decontamination,
    line_dedup,
    neighbours,
    packing,
    paragraph_dedup,
    pii,
    quality,
    simhash,
    suffix_dedup,
    warc,
)
from monthbook.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Hold out the labels of a quarter of the documents to evaluate the quality model.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 = 2"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the packing tokenizer's path. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the holdout set."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter(f"quality = 1 AND NOT ({HOLDOUT_CONDITION})")
        .select("doc_id")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its rule matches, and all spans as ``kind:start:end``."""
    detections = pii.find_personal_data(read_table(spark, sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.DETECTION_RULES
        ),
        sha2(format_spans(filter_spans(*pii.DETECTION_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(pii.DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, excluding self-matches, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out of training."""
    scores = quality.score_quality(
        read_table(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir)
    )
    return scores.select(
        "doc_id", expr(HOLDOUT_CONDITION).alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    records = warc.read_warc(
        warc.write_warc(read_table(spark, sf_dir, "pages"), warc_dir), warc_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of what remains."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines from each document and report what was removed."""
    return line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen paragraphs and long passages from each document and report what was removed."""
    return paragraph_dedup.remove_repeated_paragraphs(
        read_table(spark, sf_dir, "documents")
    )
