from __future__ import annotations

import random
import re
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from pyspark.sql.functions import xxhash64

import corpus_pipeline
from monthbook.llm import queries
from monthbook.llm.line_dedup import line_suffix_array, remove_repeated_lines
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import get_physical_plan, values


def brute_force(
    texts: dict, min_lines: int = 1, min_chars: int = 50
) -> dict[int, tuple[str, int]]:
    """Return the expected deduplicated text and number of removed lines for each document."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        lines, duplicate_indices, retained_lines = (
            (texts[doc_id] or "").split("\n"),
            set(),
            [],
        )
        for start in range(len(lines) - min_lines + 1):
            window = tuple(lines[start : start + min_lines])
            if window in seen_windows:
                duplicate_indices.update(range(start, start + min_lines))
            seen_windows.add(window)
        for is_duplicate, indices in groupby(
            range(len(lines)), duplicate_indices.__contains__
        ):
            block = [lines[i] for i in indices]
            if not is_duplicate or len("".join(block)) < min_chars:
                retained_lines += block
        results[doc_id] = "\n".join(retained_lines), len(lines) - len(retained_lines)
    return results


def outcome(df) -> dict[int, tuple[str, int]]:
    return {
        doc_id: (row.text, row.n_removed) for doc_id, row in index_by_id(df).items()
    }


def test_suffix_array_is_sorted_with_correct_lcp_lengths(frame, many_partitions):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(30)]
    texts += ["a" * 16, "a" * 8, "abab", "abab"]
    line_ids = dict(values(frame("line string", "a", "b"), "line", xxhash64("line")))
    docs_df = frame("doc_id long, text string", *enumerate(map("\n".join, texts)))
    rows = line_suffix_array(docs_df).orderBy("slot").collect()
    suffixes = [
        [line_ids[line] for line in texts[row.doc_id][row.line :]] for row in rows
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(map(len, texts))
    assert [row.shared for row in rows] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (2, 5), (3, 5)])
def test_matches_brute_force_on_short_documents(
    docs, many_partitions, min_lines, min_chars
):
    rng = random.Random(min_lines)
    texts = {
        doc_id: "\n".join(
            rng.choices(["a", "bb", "", "é", "a\r", str(doc_id)], k=rng.randint(1, 8))
        )
        for doc_id in range(-40, 80)
    }
    assert outcome(
        remove_repeated_lines(docs(texts), min_lines, min_chars)
    ) == brute_force(texts, min_lines, min_chars)


def test_edge_case_documents(docs, stored_plans):
    footer = f"{generate_text(1, 9)}\n{generate_text(2, 9)}\nend"
    unique_lines = "\n".join(map(str, range(30_000)))
    texts = {
        1: None,
        2: "",
        3: footer,
        4: footer,
        5: f"{unique_lines}\n{footer}\nlast",
        6: "\n\n\n",
        7: generate_text(1, 9),
    }
    result_df = remove_repeated_lines(docs(texts))
    assert outcome(result_df) == brute_force(texts)
    assert [tuple(block) for block in index_by_id(result_df)[5].removed] == [
        (30_000, 30_003, 3)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(result_df)]),
    )


def test_removes_duplicate_long_line_and_single_line_document(spark, docs, tmp_path):
    line = generate_text(1, 60)
    docs_df = docs(
        {1: line, 2: f"before\n{line}\nafter\nshort", 3: line, 4: "other\nshort"}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        1: (line, 0),
        2: ("before\nafter\nshort", 1),
        3: ("", 1),
        4: ("other\nshort", 0),
    }
    assert outcome(queries.repeated_lines(spark, str(tmp_path))) == expected
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert dict(values(deduped_df, "doc_id", "text")) == {
        doc_id: text for doc_id, (text, _) in expected.items() if text
    }


def test_empty_table(docs):
    assert remove_repeated_lines(docs({})).collect() == []


def test_repeated_lines_matches_brute_force_on_sample_data(spark, sample_dir):
    assert outcome(queries.repeated_lines(spark, sample_dir)) == brute_force(
        sample("documents", "doc_id", "text")
    )
