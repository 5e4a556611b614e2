"""All addresses, numbers and names in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

from monthbook.llm import queries
from monthbook.llm.pii import DISCOVERED_KIND, find_personal_data
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import get_physical_plan


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, stop) spans using a plain Python reference implementation of the PII rules."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    candidates = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def confidence_by_span_text(df, texts: dict) -> dict[str, float]:
    spans = [
        (doc_id, span)
        for doc_id, row in index_by_id(df).items()
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    ]
    return {
        texts[doc_id][span.start : span.stop]: span.confidence for doc_id, span in spans
    }


def test_rules_match_reference_implementation(docs, stored_plans):
    parts = [
        "a",
        "x@y.z",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0",
        "4111 1111",
        "1111",
        "(",
        "😀",
        "\n",
    ]
    rng = random.Random(1)
    texts = {i: "".join(rng.choices(parts, k=60)) for i in range(300)}
    texts |= {
        -1: None,
        -2: "",
        -3: "😀 a@b.c_d@e.f 0000001.2.3.0255.5 99999999999.1.1.1 +4111-1111-1111-1111",
    }
    pii_df = find_personal_data(docs(texts))
    spans = {
        doc_id: [tuple(s)[:3] for s in row.spans if s.kind != DISCOVERED_KIND]
        for doc_id, row in index_by_id(pii_df).items()
    }
    assert spans == {
        doc_id: reference_pii_spans(text) for doc_id, text in texts.items()
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(pii_df)]),
    )


def test_long_repetitive_input_does_not_hang_or_overflow(docs):
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "1.2.3.4 " * 20_000,
    ]
    rows = index_by_id(
        find_personal_data(
            docs({i: f"{run}, end@example.org" for i, run in enumerate(runs)})
        )
    )
    assert [len(rows[i].spans) for i in range(5)] == [1, 1, 1, 2, 20_001]


def test_discovered_identifiers_bootstrap_new_patterns(docs):
    contacts = [
        *(f"user{i}@example.org" for i in range(30)),
        *(f"handle_{i}x" for i in range(6)),
    ]
    lines = [
        *(f"reach me at {contact}" for contact in contacts),
        *(f"posted by {handle}" for handle in [*contacts[30:], "newcomer77"]),
        *(f"order number {i}" for i in range(100_000, 100_009)),
        "somebody mentioned HANDLE_0x",
    ]
    texts = {
        i: f"{generate_text(i, 5)}. {line} {generate_text(-i - 1, 5)}"
        for i, line in enumerate(lines)
    }
    confidences = confidence_by_span_text(find_personal_data(docs(texts)), texts)
    assert set(confidences) == {*contacts[30:], "HANDLE_0x", "newcomer77"}
    assert 0.5 <= confidences["newcomer77"] < confidences["handle_0x"] < 1


def test_common_words_and_repeated_seed_produce_no_patterns(docs):
    lines = [
        *(f"the user{i}@example.org" for i in range(9)),
        "the 2024-01-05",
        "the end " * 200,
    ]
    texts = dict(
        enumerate([*lines, *["write to one@example.org"] * 9, "write to version1.2"])
    )
    assert confidence_by_span_text(find_personal_data(docs(texts)), texts) == {}


def test_user_provided_seeds_bootstrap_patterns(docs, frame):
    texts = {i: f"patient code PT-{i}0042" for i in range(5)}
    seeds_df = frame("value string", *(f"PT-{i}0042" for i in range(4)), None)
    assert set(
        confidence_by_span_text(find_personal_data(docs(texts), seeds_df), texts)
    ) == {f"PT-{i}0042" for i in range(5)}


def test_empty_input_returns_no_rows(docs):
    assert find_personal_data(docs({})).collect() == []


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = index_by_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in sample("documents", "doc_id", "text").items():
        spans, row = reference_pii_spans(text), rows[doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
