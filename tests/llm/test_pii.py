"""Test PII rules against reference regexes, and bootstrapping on injected contexts. All personal data is synthetic."""

import hashlib
import random
import re
import time

import pytest

from quotelake.llm import queries
from quotelake.llm.pii import BootstrapConfig, build_pii_report, redact_pii
from quotelake.llm.pii_rules import find_candidate_identifiers, find_rule_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
    read_arrow,
)
from tests.samples import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (match, kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((*match.span(), kind) for match, kind in matches if is_valid(kind, match[0])),
        key=lambda s: s[0],
    )


def detect_learned_values(spark, texts, config=BootstrapConfig()):
    report = build_pii_report(documents(spark, texts), config).collect()
    spans = (
        (row.doc_id, span)
        for row in report
        for span in row.spans
        if span.kind == "identifier"
    )
    return sorted(texts[doc_id][span.start : span.end] for doc_id, span in spans)


def test_rules_match_reference_patterns_on_random_texts():
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        ".",
        "b.c",
        "1",
        "25",
        "256",
        "0.0",
        "-",
        " ",
        "+1",
        "(",
        "_",
        "4111 1111 ",
        "1111",
        "é😀",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert find_rule_spans(text) == (expected := reference_spans(text))
        seen_kinds |= {kind for *_, kind in expected}
    assert seen_kinds == REFERENCE_PATTERNS.keys()


@pytest.mark.parametrize("unit", ["a", "7", "1.", "1 ", "a@", "+1(", "a-"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = f"{unit * 100_000} @ .1. +1"
    start_time = time.process_time()
    list(find_candidate_identifiers(text, find_rule_spans(text)))
    assert time.process_time() - start_time < 3


def test_candidate_identifiers_exclude_quantities_dates_and_invalid_matches():
    text = "2024-01-31 31.01.2024 1999-2004 3.14159 v10.2.33 1200km 300.1.2.3 4111111111111112 ab1"
    text += " (kim_42) 123-45-6789."
    assert [
        text[start:end] for start, end, _ in find_candidate_identifiers(text, [])
    ] == ["kim_42", "123-45-6789"]


def test_sample_corpus_spans_match_reference_patterns(spark, export_dir):
    report = queries.personal_data_spans(spark, export_dir).toArrow()
    docs = read_arrow(export_dir, "documents")
    assert len(report) == len(docs)
    for row in report.join(docs, "doc_id").to_pylist():
        expected = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(row["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        )


def test_bootstrapping_propagates_from_seeds_through_patterns_to_unseen_identifiers(
    spark,
):
    usernames = [f"kim_{i:03d}" for i in range(20)]
    phrases = [f"Reach me at user{i}@example.org" for i in range(120)]
    phrases += [f"reach me at {username}" for username in usernames] + [
        f"Login name: {username}" for username in usernames
    ]
    phrases += [
        "login name: ZX-90817",
        "she wrote kim_000",
        *(f"catalogue item SKU-{n:04d}" for n in range(40)),
    ]
    texts = [
        f"{prose(seed, 8)} {phrase} {prose(seed + 500, 8)}"
        for seed, phrase in enumerate(phrases)
    ]
    first_iteration_values = sorted([*usernames, *usernames, "kim_000"])
    assert (
        detect_learned_values(spark, texts, BootstrapConfig(max_turns=1))
        == first_iteration_values
    )
    assert detect_learned_values(spark, texts) == ["ZX-90817", *first_iteration_values]


def test_duplicates_of_single_seed_do_not_promote_pattern(spark):
    assert (
        detect_learned_values(
            spark, ["write to help@example.org now"] * 50 + ["write to table_17 now"]
        )
        == []
    )


def test_redaction_uses_code_point_offsets_and_preserves_other_data(spark):
    docs_df = make_edge_case_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "😀é a@b.co, 10.0.0.1@c.de\n+1 (555) 010-0199 or 4111-1111-1111-1111.",
        ],
    )
    redacted_df = redact_pii(docs_df)
    expected = "😀é [EMAIL], [EMAIL]\n[PHONE] or [CARD]."
    assert (
        collect_sorted_rows(
            redacted_df.filter("doc_id = 8"), "text", "n_chars", "spans"
        )
        == [(expected, len(expected), "extra")] * 2
    )
    assert collect_sorted_rows(
        redacted_df.filter("doc_id IS DISTINCT FROM 8")
    ) == collect_sorted_rows(docs_df.filter("doc_id < 8"))
