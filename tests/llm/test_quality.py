"""The low-quality texts in this file are synthetic test data."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthbook.llm import queries
from monthbook.llm.corpus import sample_by_hash
from monthbook.llm.quality import FEATURE_NAMES, fit_quality_model, score_quality
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import sample_data_dir, values


def make_signals(spark, is_positive: np.ndarray):
    """Build synthetic features, two of which separate high-quality (positive) rows from low-quality ones."""
    informative = np.random.default_rng(1).standard_normal(
        (2, len(is_positive))
    ) + np.where(is_positive, 2, -2)
    columns = dict.fromkeys(FEATURE_NAMES, np.ones(len(is_positive))) | dict(
        zip(FEATURE_NAMES, informative)
    )
    return spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(is_positive)), **columns})
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_recovers_class_prior_and_labels_from_mixture(spark, frame, prior):
    is_positive = np.random.default_rng(0).random(9000) < prior
    features_df = make_signals(spark, is_positive)
    model = fit_quality_model(
        features_df, frame("doc_id long", *np.flatnonzero(is_positive)[::2].tolist())
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            [
                row.predicted == is_positive[row.doc_id]
                for row in model.score(features_df, 0.5).collect()
            ]
        )
        > 0.97
    )


def test_prior_estimate_includes_unsampled_documents(spark, frame):
    is_positive = np.random.default_rng(0).random(9000) < 0.8
    sampled_ids = values(sample_by_hash(spark.range(9000), "id", 300))
    is_positive[sampled_ids] = np.arange(300) % 2
    trusted_df = frame("doc_id long", *np.flatnonzero(is_positive)[::2].tolist())
    assert fit_quality_model(
        make_signals(spark, is_positive), trusted_df, sample_rows=300
    ).prior == pytest.approx(is_positive.mean(), abs=0.03)


def test_learns_negatives_missing_from_sample(spark, frame):
    ids = np.arange(9000)
    is_unseen = (ids % 5 == 1) & ~np.isin(
        ids, values(sample_by_hash(spark.range(9000), "id", 300))
    )
    is_positive = (ids % 5 > 0) & ~is_unseen
    table = make_signals(spark, ids % 5 > 0).toArrow().sort_by("doc_id")
    features_df = spark.createDataFrame(
        table.drop_columns("symbols").append_column(
            "symbols", pa.array(is_unseen * 1.0)
        )
    )
    sampled_model = fit_quality_model(
        features_df,
        frame("doc_id long", *ids[is_positive][::2].tolist()),
        300,
        is_positive.mean(),
    )
    full_model = fit_quality_model(
        features_df,
        frame("doc_id long", *ids[is_positive][::2].tolist()),
        9000,
        is_positive.mean(),
    )
    for model in (sampled_model, full_model):
        assert (
            np.mean(
                [
                    row.predicted == is_positive[row.doc_id]
                    for row in model.score(features_df, 0.5).collect()
                ]
            )
            > 0.97
        )


def test_scores_with_single_trusted_document(docs, frame):
    assert (
        0
        <= score_quality(docs({1: "some words"}), frame("doc_id long", 1)).first().score
        <= 1
    )


def test_detects_low_quality_text_without_negative_labels(docs, frame):
    texts = {i: generate_text(i, 40 + i) for i in range(300)}
    texts |= {i: texts[i].replace(" ", "$$$ ") for i in range(240, 300)}
    texts |= {
        -1: None,
        -2: " ",
        -3: texts[7],
        -4: f"{generate_text(1, 500)} {'word$$$ ' * 50_000}",
    }
    trusted_df = frame("doc_id long", *range(0, 240, 2), 0, None, -1, 12345)
    rows = index_by_id(score_quality(docs(texts), trusted_df, sample_rows=250))
    assert {doc_id for doc_id, row in rows.items() if not row.predicted} == {
        -1,
        -2,
        -4,
        *range(240, 300),
    }
    assert rows[-1].score == rows[-2].score == 0 and rows[-3].score == rows[7].score


def test_keeps_all_nonempty_texts_without_trusted_documents(docs, frame):
    assert score_quality(docs({}), frame("doc_id long")).collect() == []
    rows = index_by_id(
        score_quality(docs({1: "some words", 2: ""}), frame("doc_id long"))
    )
    assert (rows[1].score, rows[2].score) == (1, 0)


def test_predicts_held_out_labels(spark):
    rows = index_by_id(queries.quality_scores(spark, sample_data_dir("0.01")))
    labels = sample("labels", "doc_id", "quality", "0.01")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    for label in (0, 1):
        held_out_rows = [
            rows[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and rows[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    baseline = index_by_id(queries.quality_scores(spark, sample_dir))
    labels = sample("labels", "doc_id", "quality")
    flipped = [label ^ baseline[doc_id].held_out for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert index_by_id(queries.quality_scores(spark, str(tmp_path))) == baseline
