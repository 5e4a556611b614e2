from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from monthbook.llm.arrays import (
    sliding_argmin,
    spanning_forest_edges,
    slice_text_batches,
)
from monthbook.llm.corpus import (
    sample_by_hash,
    deduplicate_by_key,
    stored,
    prepare_texts,
)
from monthbook.llm.words import shingle_hashes, word_hashes
from tests.llm.texts import reference_components, split_words
from tests.support import to_multiset, get_physical_plan


@settings(deadline=None)
@given(st.lists(st.text("aAbé1 _.\n\x00“\N{NO-BREAK SPACE}", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_word_hashes_splits_ideographs_and_does_not_truncate_long_words():
    hashes, offsets = word_hashes(pa.array(["中文中。", f"{'x' * 99}a {'x' * 99}b"]))
    assert (
        offsets.tolist() == [0, 3, 5]
        and hashes[0] == hashes[2]
        and hashes[3] != hashes[4]
    )


def test_shingles_are_order_sensitive_and_respect_text_boundaries():
    hashes, offsets = shingle_hashes(
        *word_hashes(pa.array(["a b a", "b", "", "A, b"])), 2
    )
    assert offsets.tolist() == [0, 2, 2, 2, 3] and hashes[0] == hashes[2] != hashes[1]


@given(st.lists(st.sampled_from([0, 1, 2**32 - 1]), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    expected = [min(window, key=values.__getitem__) for window in windows]
    assert sliding_argmin(np.array(values, np.uint32), width).tolist() == expected


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_spanning_forest_edges_point_to_min_id_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    expected = {
        node: root
        for node, root in reference_components(
            {*src.tolist(), *dst.tolist()}, edges
        ).items()
        if node != root
    }
    assert dict(zip(*spanning_forest_edges(src, dst).to_pydict().values())) == expected


def test_slice_text_batches_yields_each_row_once():
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in (["ab", "", "c" * 9, "d"], [])
    ]
    assert [batch["text"].to_pylist() for batch in slice_text_batches(batches, 4)] == [
        ["ab", "", "c" * 9],
        ["d"],
    ]


def test_deduplicate_keeps_one_row_per_key(frame):
    df = frame(
        "text string, id long", ("a", 1), ("b", 1), ("b", 1), (None, 2), ("no id", None)
    )
    assert to_multiset(deduplicate_by_key(df, "id")) == to_multiset(
        [("b", 1), (None, 2)]
    )


def test_sample_by_hash_returns_requested_size_regardless_of_partitioning(spark):
    first, second = (
        to_multiset(sample_by_hash(spark.range(5000, numPartitions=n), "id", 30))
        for n in (1, 7)
    )
    assert (
        first == second
        and first.total() == 30
        and sample_by_hash(spark.range(9), "id", 30).count() == 9
    )


def test_prepare_texts_replaces_invalid_utf8(spark):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert prepare_texts(docs_df).toArrow()["text"].to_pylist() == [
        "a\N{REPLACEMENT CHARACTER}"
    ]


def test_materialization_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert (
        stored(spark.range(9).repartition(2)).count() == 9
        and spark.conf.get(config_key) == original_value
    )


def test_deduplicate_adds_no_join_when_keys_are_unique(frame):
    df = deduplicate_by_key(
        frame("doc_id long, text string", (1, "a"), (2, None), (None, "c")), "doc_id"
    )
    assert "Join" not in get_physical_plan(df) and to_multiset(df) == to_multiset(
        [(1, "a"), (2, None)]
    )
