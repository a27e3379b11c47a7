from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.logistic import LinearModel, sigmoid
from tallyhouse.llm.quality_rules import (
    score_quality,
    filter_by_quality,
    train_quality_model,
)
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import sort_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(rng: Random) -> str:
    """Generate synthetic low-quality text by uppercasing it or inserting symbols."""
    text = generate_text(rng, rng.randrange(60, 150))
    return rng.choice(
        [text.upper(), text.replace(" ", " | "), text.replace(" ", "$$$ ")]
    )


def compute_reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark) -> LinearModel:
    rng = Random(1)
    texts = [
        (
            generate_text(rng, rng.randrange(60, 150))
            if doc_id % 3
            else generate_corrupted_text(rng)
        )
        for doc_id in range(240)
    ]
    labels = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(240)] + [
        (240, 1),
        (None, 0),
        (5, None),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, [*texts, None]))
    return train_quality_model(documents_df, local_table(spark, labels, LABELS_SCHEMA))


def test_quality_metrics_match_reference_on_edge_cases(spark, random, model):
    unique_words = [f"w{i}" for i in range(80)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a a a a",
        "a\n \n \na\na\r\nA",
        generate_text(random, 200_000),
    ]
    rows = [*enumerate(texts), (None, "a b c a b c"), (None, "a b c a b c")]
    scored_rows = collect_sorted_rows(
        score_quality(with_conflicting_columns(table(spark, rows)), model)
    )
    assert [row[:7] for row in scored_rows] == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in sort_rows(rows)
    ]
    assert not any(failed and kept for *_, failed, kept, _ in scored_rows)


def test_filter_drops_unseen_low_quality_text_and_preserves_columns(
    spark, random, model
):
    texts = (
        [generate_text(random, 80) for _ in range(50)]
        + [generate_corrupted_text(random) for _ in range(50)]
        + EDGE_CASE_TEXTS
    )
    documents_df = with_conflicting_columns(create_documents_df(spark, texts))
    assert collect_sorted_rows(
        filter_by_quality(documents_df, model)
    ) == collect_sorted_rows(documents_df.where("doc_id < 50"))


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(true_margins)).astype(int)
    calibrated = LinearModel(np.array([5.0]), 3.0).calibrated(
        5 * true_margins + 3, labels
    )
    assert (calibrated.weights[0], calibrated.bias) == pytest.approx((1, 0), abs=0.06)


def test_falls_back_to_base_rules_without_labels(spark, random):
    documents_df = create_documents_df(
        spark, [generate_corrupted_text(random), "too short"]
    )
    untrained_model = train_quality_model(
        documents_df, local_table(spark, [], LABELS_SCHEMA)
    )
    scored_df = score_quality(documents_df, untrained_model)
    assert collect_sorted_rows(scored_df, "doc_id", "kept", "probability") == [
        (0, True, 1),
        (1, False, 1),
    ]
    assert score_quality(table(spark, []), untrained_model).isEmpty()
