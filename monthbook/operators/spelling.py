"""Finding the closest known spelling of a name without comparing it with every known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    levenshtein,
    row_number,
    struct,
    when,
)

from monthbook.operators.joins import with_group_aggregates
from monthbook.session import materialize

CHUNK_LENGTH = 3


def find_closest_match(
    names: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Add to distinct names the ``suggestion`` whose form is at the least edit ``distance``, if within the limit.

    Both sides have the text to compare in ``form``; ``known`` also has the ``suggestion``, and the smallest wins a tie.

    Each known form is cut into chunks. An edit spoils at most one chunk, so of any ``max_distance + 1`` chunks one
    survives in a close form, moved by at most ``max_distance`` places. Joining on those chunks therefore misses no
    match, and choosing the rarest ones keeps endings that many names share from becoming keys.
    """
    needed = max_distance + 1
    # Forms are padded at the end, so that even the shortest has enough chunks. Equal padding changes no distance.
    last_start = f"greatest(length(form), {needed * CHUNK_LENGTH}) - 1"
    chunk = expr(f"rpad(substr(form, start + 1, {CHUNK_LENGTH}), {CHUNK_LENGTH})")

    chunks = known.withColumn(
        "start", expr(f"explode(sequence(0, {last_start}, {CHUNK_LENGTH}))")
    )
    rarest_first = Window.partitionBy("suggestion").orderBy("sharers", "start")
    # Stored, the index has a known size. While that is small, the far more numerous probes are not shuffled.
    index = materialize(
        with_group_aggregates(
            chunks.withColumn("chunk", chunk), ["chunk"], count("*").alias("sharers")
        )
        .withColumn("rarity", row_number().over(rarest_first))
        .filter(col("rarity") <= needed)
        .selectExpr(
            "chunk",
            f"explode(sequence(start - {max_distance}, start + {max_distance})) AS start",
            "form AS known_form",
            "suggestion",
        )
        .toDF("known_chunk", "known_start", "known_form", "suggestion")
    )

    probes = names.withColumn(
        "start", expr(f"explode(sequence(0, {last_start} + {max_distance}))")
    )
    distance = levenshtein("form", "known_form", max_distance)
    close = expr("chunk = known_chunk AND start = known_start") & (distance >= 0)
    candidate = when(
        isnotnull("suggestion"), struct(distance.alias("distance"), "suggestion")
    )
    return (
        probes.withColumn("chunk", chunk)
        .join(index, close, "left")
        .filter("suggestion IS NOT NULL OR start = 0")
        .groupBy(*names.columns)
        .agg(F.min(candidate).alias("best"))
        .select(*names.columns, "best.suggestion", "best.distance")
    )
