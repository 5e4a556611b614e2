"""Check that broadcast variables stay small. The benchmark items are synthetic."""

from __future__ import annotations

import pickle

from monthbook.llm.decontamination import find_contamination
from tests.llm.texts import generate_text


def test_benchmark_indexes_are_not_broadcast(spark, docs, frame, monkeypatch):
    def record_broadcast_size(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast_size)
    benchmark_df = frame(
        "item_id long, text string",
        *((size, generate_text(size, size)) for size in (8, 16, 24, 40)),
    )
    assert (
        find_contamination(docs({1: generate_text(40, 40)}), benchmark_df, rank=2)
        .first()
        .contaminated
    )
    assert max(sizes) < 2 << 20
