"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct

from monthbook.llm.corpus import (
    deduplicate_by_key,
    materialize_without_broadcast,
    stored,
)
from monthbook.llm.decontamination import find_contamination
from monthbook.llm.line_dedup import remove_repeated_lines
from monthbook.llm.packing import pack
from monthbook.llm.quality import score_quality
from monthbook.llm.queries import read_table, tokenizer_file, trusted_documents
from monthbook.llm.simhash import near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or empty text."""
    docs = deduplicate_by_key(docs, "doc_id")
    return _exclude_documents(
        docs,
        score_quality(docs, trusted_documents(spark, sf_dir)).filter("predicted = 0"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``. Drop documents with no lines left."""
    docs = deduplicate_by_key(docs, "doc_id")
    changes = materialize_without_broadcast(
        remove_repeated_lines(docs).filter("n_removed > 0")
    )
    updates = {"text": changes["text"], "n_chars": length(changes["text"])}
    joined_df = docs.select("doc_id", struct("*").alias("row")).join(
        changes, "doc_id", "left"
    )
    columns = [
        coalesce(
            updates.get(field.name, lit(None)).cast(field.dataType),
            col("row")[field.name],
        )
        for field in docs.schema
    ]
    return (
        joined_df.filter("(n_removed = n_lines) IS NOT TRUE")
        .select(columns)
        .toDF(*docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest ID in each near-duplicate cluster."""
    docs = deduplicate_by_key(docs, "doc_id")
    return _exclude_documents(
        docs, near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    docs = deduplicate_by_key(docs, "doc_id")
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 1024-token sequences."""
    return pack(docs, tokenizer_file()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    ids = materialize_without_broadcast(excluded_docs.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
