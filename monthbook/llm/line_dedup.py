"""Deduplicate runs of lines using a suffix array over the lines of all documents.

Each line is hashed to an id. A unique line cannot be part of a duplicate, so only the *segments* between unique lines
are indexed. Their suffixes are sorted by prefix doubling. Suffixes starting with the same run then form a longest
common prefix (LCP) interval of the array, in which all but the first occurrence are duplicates.

Only built-in Spark functions are used. No window spans more than one document or one partition of the sorted suffixes,
so even a line that appears in a third of all documents does not cause skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from monthbook.llm.corpus import materialize_without_broadcast, stored, prepare_texts
from monthbook.operators.joins import join_matching_nulls, with_group_aggregates

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove runs of at least ``min_lines`` lines that also start earlier, ordering by document id and then line.

    Adjacent duplicate lines form a block. Blocks shorter than ``min_chars`` characters are kept, since a few blank or
    very short lines can match by chance. Lines are split on line feeds and matched exactly, using a 64-bit hash.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the ``removed`` blocks. Each block has
    the line numbers ``start`` (zero-based) and ``stop`` (exclusive), and the ``source_doc_id`` in which its leading run
    first occurred.

    Duplicates within a document are also removed. Among identical texts, the one with the smallest id is kept and the
    rest become empty. A null or empty text counts as one empty line, and long texts are not truncated. See
    :mod:`monthbook.llm` for the handling of null ids, duplicate ids, extra columns and empty tables.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    texts = prepare_texts(docs)
    duplicates = _find_duplicate_runs(line_suffix_array(texts, min_lines), min_lines)
    return _remove_blocks(
        texts.join(
            materialize_without_broadcast(_merge_runs_into_blocks(duplicates)),
            "doc_id",
            "left",
        ),
        min_chars,
    )


def line_suffix_array(texts: DataFrame, min_lines: int = 1) -> DataFrame:
    """Build the suffix array of segments with at least ``min_lines`` repeated lines, keyed by ``doc_id`` and ``line``.

    ``slot`` increases in suffix order, and ``shared`` is the LCP length, in lines, with the preceding suffix.
    """
    lines = _find_repeated_line_runs(texts, min_lines)
    ranked = _rank_prefixes(lines).orderBy("ranks", "doc_id", "line")
    return stored(
        _compute_lcp_lengths(
            stored(ranked.withColumn("slot", monotonically_increasing_id())), lines
        )
    )


def _find_repeated_line_runs(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return repeated lines with their ``line_id``, ``previous_id`` and segment range ``[first, stop)``."""
    exploded = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    lines = stored(
        exploded.select("doc_id", "line", xxhash64("content").alias("line_id"))
    )
    repeated_ids = (
        lines.groupBy("line_id").count().filter("count > 1").select("line_id")
    )
    segment_window = Window.partitionBy("doc_id", "skipped")
    return stored(
        join_matching_nulls(lines, repeated_ids, ["line_id"])
        .withColumn("skipped", col("line") - row_number().over(_document_line_window()))
        .select(
            "doc_id",
            "line",
            "line_id",
            lag("line_id").over(segment_window.orderBy("line")).alias("previous_id"),
            F.min("line").over(segment_window).alias("first"),
            (F.max("line").over(segment_window) + 1).alias("stop"),
        )
        .filter(col("stop") - col("first") >= min_lines)
    )


def _rank_prefixes(lines: DataFrame) -> DataFrame:
    """Add the ``ranks`` of each suffix's first 1, 2, 4, ... lines, which together form the suffix sort key.

    A segment leaves the loop once it is fully ranked, so later iterations process only the few long segments.
    """
    segment_length = col("stop") - col("first")
    max_length = lines.agg(F.max(segment_length)).first()[0] or 0
    active = lines.withColumn("ranks", array("line_id")).drop("line_id")
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        finished.append(active.filter(segment_length <= prefix_length))
        rank_pairs = active.filter(segment_length > prefix_length).withColumn(
            "head", element_at("ranks", -1)
        )
        tail_rank = lead("head", prefix_length).over(_document_line_window())
        rank_pairs = rank_pairs.withColumn(
            "tail", when(col("line") + prefix_length < col("stop"), tail_rank)
        )
        distinct_pairs = (
            rank_pairs.select("head", "tail").distinct().orderBy("head", "tail")
        )
        ranked = join_matching_nulls(
            rank_pairs,
            distinct_pairs.withColumn("rank", monotonically_increasing_id()),
            ["head", "tail"],
        )
        active = stored(
            ranked.withColumn("ranks", array_append("ranks", col("rank"))).select(
                active.columns
            )
        )
        prefix_length *= 2
    return reduce(DataFrame.union, finished, active)


def _compute_lcp_lengths(suffixes: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the LCP length, in lines, between each suffix and its predecessor in the array.

    If both are preceded by the same line, the length is one less than for the suffix starting a line earlier. Only the
    remaining pairs are compared, and only up to the bound implied by their ranks, which keeps the cost near linear.
    """
    is_partition_start = col("slot") % (1 << _ROW_BITS) == 0
    with_predecessor = _with_preceding_partition_max(suffixes, col("slot"), "carried")
    with_predecessor = with_predecessor.withColumn(
        "other_slot",
        when(is_partition_start, col("carried")).otherwise(col("slot") - 1),
    )
    pairs = with_predecessor.join(
        suffixes.toDF(*(f"other_{name}" for name in suffixes.columns)),
        "other_slot",
        "left",
    )
    num_equal_ranks = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), equal -> equal))"
    )
    to_compare = pairs.filter(
        "ranks[0] = other_ranks[0] AND (previous_id = other_previous_id) IS NOT TRUE"
    ).withColumn(
        "limit",
        expr(
            f"least(shiftleft(1, {num_equal_ranks}), stop - line, other_stop - other_line)"
        ),
    )

    line_ids = lines.groupBy("doc_id", "first").agg(
        expr("sort_array(collect_list(struct(line, line_id))).line_id AS ids")
    )
    match_ends = (
        to_compare.join(
            line_ids.toDF("other_doc_id", "other_first", "other_ids"),
            ["other_doc_id", "other_first"],
        )
        .withColumn(
            "theirs", expr("slice(other_ids, other_line - other_first + 1, limit)")
        )
        .select("doc_id", "first", "line", "limit", "theirs")
        .join(line_ids, ["doc_id", "first"])
        .withColumn(
            "equal",
            expr(
                "zip_with(slice(ids, line - first + 1, limit), theirs, (a, b) -> a = b)"
            ),
        )
        .selectExpr(
            "doc_id",
            "line",
            "line + int(array_position(array_append(equal, false), false)) - 1 AS reach",
        )
    )
    lcp = greatest(F.max("reach").over(_document_line_window()) - col("line"), lit(0))
    return suffixes.join(match_ends, ["doc_id", "line"], "left").select(
        "slot", "doc_id", "line", lcp.alias("shared")
    )


def _find_duplicate_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return all but the first occurrence in each interval with LCP >= ``min_lines``, with that LCP as ``size``."""
    interval_start = when(col("shared") < min_lines, col("slot"))
    latest_start = F.max(interval_start).over(
        Window.partitionBy("part").orderBy("slot")
    )
    members = _with_preceding_partition_max(suffixes, interval_start, "carried")
    members = members.withColumn("interval", coalesce(latest_start, "carried"))
    source = F.min(struct("doc_id", "line")).alias("source")
    run_length = F.min(when(interval_start.isNull(), col("shared"))).alias("size")
    return with_group_aggregates(members, ["interval"], source, run_length).filter(
        "struct(doc_id, line) != source"
    )


def _merge_runs_into_blocks(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into sorted ``blocks``."""
    runs = duplicates.selectExpr(
        "doc_id", "line", "line + size AS stop", "source.doc_id AS source_doc_id"
    )
    previous_max_stop = F.max("stop").over(
        _document_line_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "opens",
            when(coalesce(previous_max_stop < col("line"), lit(True)), col("line")),
        )
        .withColumn("start", F.max("opens").over(_document_line_window()))
        .groupBy("doc_id", "start")
        .agg(
            F.max("stop").alias("stop"),
            min_by("source_doc_id", "line").alias("source_doc_id"),
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "stop", "source_doc_id"))).alias(
                "blocks"
            )
        )
    )


def _remove_blocks(texts: DataFrame, min_chars: int) -> DataFrame:
    char_count = "length(array_join(slice(lines, block.start + 1, block.stop - block.start), ''))"
    retained_slices = """zip_with(array_prepend(removed.stop, 0), array_append(removed.start, size(lines)),
                                 (start, stop) -> slice(lines, start + 1, stop - start))"""
    return (
        texts.withColumn("lines", split("text", "\n"))
        .withColumn(
            "removed",
            expr(
                f"filter(coalesce(blocks, array()), block -> {char_count} >= {min_chars})"
            ),
        )
        .select(
            "doc_id",
            array_join(flatten(expr(retained_slices)), "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            expr(
                "aggregate(removed, 0L, (total, block) -> total + block.stop - block.start)"
            ).alias("n_removed"),
            "removed",
        )
    )


def _with_preceding_partition_max(
    suffixes: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add each suffix's partition id as ``part``, and the maximum ``value`` over all preceding partitions."""
    with_partition_id = suffixes.withColumn("part", shiftright("slot", _ROW_BITS))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    maxima = (
        with_partition_id.groupBy("part")
        .agg(F.max(value).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(preceding_window))
    )
    # Safe to broadcast: there is only one row per shuffle partition.
    return with_partition_id.join(broadcast(maxima), "part")


def _document_line_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("line")
