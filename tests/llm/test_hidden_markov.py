import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import baum_welch
from tallyhouse.llm.baum_welch import HiddenMarkov
from tallyhouse.llm.hidden_markov import score_likelihood, train_language_model
from tallyhouse.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import sort_rows, collect_sorted_rows

SEQUENCES = [[0, 1, 3, 3, 2], [], [2], [1, 1, 0], [3, 0, 2]]


@pytest.fixture
def chain() -> HiddenMarkov:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkov(
        dirichlet([1] * 3), dirichlet([1] * 3, size=3), dirichlet([1] * 4, size=3).T
    )


@pytest.mark.parametrize("symbols_at_once", [4, 100])
def test_likelihoods_and_expected_counts_match_brute_force(
    chain, monkeypatch, symbols_at_once
):
    monkeypatch.setattr(baum_welch, "SYMBOLS_AT_ONCE", symbols_at_once)
    log_likelihoods = []
    counts = np.zeros(chain.counts_shape)
    for symbols in SEQUENCES:
        weighted_counts = np.zeros(chain.counts_shape)
        likelihood = 0
        for path in product(range(3), repeat=len(symbols)):
            cells = [(0, state) for state in path[:1]] + [
                (1 + prev, state) for prev, state in pairwise(path)
            ]
            cells += [(4 + symbol, state) for symbol, state in zip(symbols, path)]
            path_prob = math.prod(
                np.vstack([chain.start, chain.transitions, chain.emissions])[cell]
                for cell in cells
            )
            likelihood += path_prob
            for cell in cells:
                weighted_counts[cell] += path_prob
        log_likelihoods.append(math.log10(likelihood))
        counts += weighted_counts / likelihood

    sequences = Ragged.from_lists(pa.array(SEQUENCES))
    assert chain.log10_likelihoods(sequences) == pytest.approx(log_likelihoods)
    assert chain.expected_counts(sequences) == pytest.approx(counts)


def test_hidden_states_learn_word_order_missed_by_unigram_baseline(spark, random):
    def generate_sentence_tokens(n_sentences: int) -> list[str]:
        return [
            f"{role}{random.randrange(8)}"
            for _ in range(n_sentences)
            for role in ("who", "does", "what")
        ]

    model = train_language_model(
        create_documents_df(
            spark, [" ".join(generate_sentence_tokens(20)) for _ in range(100)]
        )
    )
    held_out = generate_sentence_tokens(50)
    texts = [" ".join(held_out), " ".join(random.sample(held_out, len(held_out)))]
    (_, base_score, ordered_score), (_, _, shuffled_score) = collect_sorted_rows(
        score_likelihood(create_documents_df(spark, texts), model),
        "doc_id",
        "base_score",
        "score",
    )
    assert (
        ordered_score > base_score + 0.9 * len(held_out) * math.log10(3)
        and shuffled_score < base_score
    )


def test_single_state_model_matches_unigram_model_on_edge_case_rows(spark, random):
    train_texts = [generate_text(random, 150) for _ in range(40)] + [None]
    model = train_language_model(
        create_documents_df(spark, train_texts),
        states=1,
        passes=1,
        max_symbols=1,
        max_hot_words=40,
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, train_texts[0].upper(), generate_text(random, 40_000)]
        ),
        (None, "ba de"),
        (None, "ba de"),
    ]

    scored_rows = collect_sorted_rows(
        score_likelihood(with_conflicting_columns(table(spark, rows)), model)
    )

    counts = Counter(
        token for text in train_texts for token in [*words_of(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, text), row in zip(sort_rows(rows), scored_rows, strict=True):
        token_counts = [counts[token] for token in [*words_of(text, lower=True), None]]
        expected = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
        assert row == (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            expected,
            expected,
        )


def test_handles_empty_input(spark):
    model = train_language_model(table(spark, []))
    assert collect_sorted_rows(
        score_likelihood(create_documents_df(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0, 0, pytest.approx(0))]
    assert score_likelihood(table(spark, []), model).isEmpty()
