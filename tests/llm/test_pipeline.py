from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from monthbook.llm.corpus import stored
from monthbook.llm.queries import tokenizer_file
from tests.llm.texts import index_by_id, generate_text

BENCHMARK_TEXT = generate_text(-1, 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"doc_id": range(150), "quality": [1] * 150}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, docs, folder):
    texts = {i: generate_text(i + 2, 60 + 20 * i) for i in range(150)}
    footer = f"{generate_text(1000, 9)}\n{generate_text(1001, 9)}"
    # Add synthetic low-quality documents.
    texts |= {i: generate_text(i, 900).replace(" ", "### ") for i in range(200, 230)}
    texts |= {
        50: f"{texts[50]}\n{footer}",
        51: f"{texts[51]}\n{footer}",
        52: f"{texts[50]}\n{footer}",
    }
    texts |= {140: f"{texts[139]} more", 70: f"{texts[70]} {BENCHMARK_TEXT}", 300: None}
    df, removed_by_stage = (
        docs(texts).selectExpr("*", "bigint(length(text)) AS n_chars"),
        {},
    )
    expected_dtypes = df.dtypes
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stored(stage(spark, df, folder))
        assert df.dtypes == expected_dtypes
        removed_by_stage[name], remaining_ids = remaining_ids - set(
            index_by_id(df)
        ), set(index_by_id(df))
    assert list(removed_by_stage.values()) == [
        {*range(200, 230), 300},
        {52},
        {140},
        {70},
    ]
    trimmed_row = index_by_id(df)[51]
    assert f"{trimmed_row.text}\n{footer}" == texts[51] and trimmed_row.n_chars == len(
        trimmed_row.text
    )
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack_documents(spark, df, folder).collect()
    } == remaining_ids


def test_empty_input_returns_no_rows(spark, docs, folder):
    docs({}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_packs_sample_documents_without_duplicates(spark, sample_dir):
    segments = corpus_pipeline.run(spark, sample_dir).orderBy("start").collect()
    tokens_by_doc = {}
    for segment in segments:
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    texts = Tokenizer.from_file(tokenizer_file()).decode_batch(
        [token_ids[:-1] for token_ids in tokens_by_doc.values()]
    )
    assert 140 <= len(texts) == len(set(texts)) < 185 and not any(
        "$$$" in text for text in texts
    )
