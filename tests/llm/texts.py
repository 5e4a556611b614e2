"""Test helpers for synthetic text and DataFrames with the edge cases every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sample_data_dir

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "né", "pra", "rin", "ßo", "ta", "vel", "zu"]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "count row start stop line value score fingerprint ids spans n_removed a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` pseudo-random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """The texts in several partitions, with clashing columns, a row without an id, and the first row twice."""
    schema = ", ".join(
        [
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
            "text string",
            "doc_id long",
        ]
    )
    pairs = [
        *texts.items(),
        *list(texts.items())[:1],
        *[(None, "a row without an id")] * bool(texts),
    ]
    return make_df(
        spark,
        schema,
        [(*[None] * len(CONFLICTING_COLUMNS), text, doc_id) for doc_id, text in pairs],
    ).repartition(3)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    collected = df.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}


def sample(table: str, key_col: str, value_col: str, scale: str = "0.001") -> dict:
    columns = pq.read_table(f"{sample_data_dir(scale)}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
