"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.pii import (
    SpanModel,
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from tallyhouse.llm.pii_labelers import find_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.rows import sort_rows, collect_sorted_rows

FRAGMENTS = [
    *"@.-+() a0_é\n",
    "x.org",
    "255",
    "256",
    "1.2.",
    "0007",
    "4111111111111111",
    "+1 555",
    "0100 99",
    "٣",
]
REDACTIONS = {
    "Write to ines@example.org from 10.0.0.255.": "Write to <email> from <ip>.",
    "\N{GRINNING FACE} 4111 1111 1111 1111 or +1 (202) 555-0100": "\N{GRINNING FACE} <card> or <phone>",
    "Call (202) 555-0143 today": "Call <phone> today",
    "My ssn is 219-09-9999": "My ssn is <national_id>",
    "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to <iban> now",
    'password=tr0ub4dor-x9 and token = "9f8e7d6c5b4a39281706"': 'password=<secret> and token = "<secret>"',
    "It was signed by Maria Becker, who lives at 12 Elm Street.": "It was signed by <name>, who lives at <address>.",
}
NON_PII_TEXTS = [
    "Version 300.1.2.3 came out on 2024-05-17.",
    "Order 4111111111111112 has shipped.",
    "Licensed under the General Public License in Northern Ireland.",
    "Note: everything works. commit: 9f8e7d6c5b4a",
]


def find_validated_pii_spans(text: str) -> set[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return {
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    }


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return train_span_model(
        with_conflicting_columns(
            create_documents_df(
                spark, [*REDACTIONS, *NON_PII_TEXTS] * 20 + EDGE_CASE_TEXTS
            )
        )
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_spans_marked_certain_equal_validated_leftmost_regex_matches(text):
    assert {
        (span.kind, span.start, span.end)
        for span in find_candidates(text)
        if span.certain
    } == find_validated_pii_spans(text)


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.55])
    labels = rng.choice([-1, 1], size=(20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.8
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert (np.diff(estimated) < 0).all() and estimated == pytest.approx(
        true_reliabilities, abs=0.1
    )


def test_redacts_pii_without_false_positives(spark, model):
    redacted_df = redact_personal_data(
        create_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS]), model
    )
    assert collect_sorted_rows(redacted_df) == list(
        enumerate([*REDACTIONS.values(), *NON_PII_TEXTS])
    )


def test_edge_case_rows_yield_only_validated_spans(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "1.2.3.4@b.org"]),
        (None, "a@b.org"),
        (None, "a@b.org"),
    ]
    actual = collect_sorted_rows(
        find_personal_data(with_conflicting_columns(table(spark, rows)), model)
    )
    expected = [
        (doc_id, find_validated_pii_spans(text or ""))
        for doc_id, text in sort_rows(rows)
    ]
    assert [
        (doc_id, {span[:3] for span in spans}) for doc_id, spans in actual
    ] == expected


def test_scans_long_alphanumeric_runs_without_truncation(spark, model):
    text = (
        f"{'a' * 300_000} {'7' * 300_000} {'0' * 5000}1.2.3.4 \N{GRINNING FACE} a@b.org"
    )
    spans = find_personal_data(create_documents_df(spark, [text]), model).first().spans
    assert [span[:3] for span in spans] == [
        ("ip", 600_002, 605_009),
        ("email", 605_012, 605_019),
    ]


def test_handles_empty_input(spark, model):
    untrained_model = train_span_model(table(spark, []))
    assert collect_sorted_rows(
        redact_personal_data(
            create_documents_df(spark, ["Call 202-555-0143"]), untrained_model
        )
    ) == [(0, "Call <phone>")]
    assert find_personal_data(table(spark, []), model).isEmpty()
