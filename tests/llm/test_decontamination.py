"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contamination,
    compute_lcs_share,
)
from tallyhouse.llm.latent_index import (
    Passages,
    compute_right_singular_vectors,
    extract_terms,
)
from tallyhouse.llm.text import Texts
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def embed_in_random_text(random, text: str) -> str:
    return f"{generate_text(random, random.randrange(200))} {text} {generate_text(random, random.randrange(200))}"


def test_lcs_share_matches_recursive_reference(random):
    @cache
    def weighted_lcs(item: tuple, weights: tuple, region: tuple) -> float:
        if not (item and region):
            return 0
        match_weight = (
            weights[0] + weighted_lcs(item[1:], weights[1:], region[1:])
            if item[0] == region[0]
            else 0
        )
        return max(
            match_weight,
            weighted_lcs(item[1:], weights[1:], region),
            weighted_lcs(item, weights, region[1:]),
        )

    for _ in range(100):
        item, weights, region = (
            tuple(random.choices(range(1, 6), k=size))
            for size in (8, 8, random.randrange(12))
        )
        expected = min(
            weighted_lcs(item, (1,) * 8, region) / 8,
            weighted_lcs(item, weights, region) / sum(weights),
        )
        assert compute_lcs_share(
            *map(np.array, (item, weights, region))
        ) == pytest.approx(expected, abs=1e-6)


def test_randomized_svd_approximates_exact_svd(spark, random):
    texts = [
        generate_text(random, 300, random.choice(["abc", "def", "gh"]))
        for _ in range(30)
    ]
    terms = extract_terms(Texts(pa.array(texts)))
    vocabulary = pd.Index(np.unique(terms.values))
    counts = [
        np.bincount(row[row >= 0], minlength=len(vocabulary))
        for row in Passages(terms, vocabulary).rows()
    ]
    matrix = counts / np.linalg.norm(counts, axis=1, keepdims=True)

    weighted_df = create_documents_df(spark, texts).selectExpr("text", "1D AS weight")
    basis = compute_right_singular_vectors(
        weighted_df, vocabulary, np.float32([1] * len(vocabulary) + [0]), rank=12
    )

    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svd(matrix).S[:12], rel=0.02
    )


@pytest.mark.parametrize("block_terms", [100_000, 6000])
def test_detects_verbatim_and_paraphrased_items_without_false_positives(
    spark, random, block_terms
):
    items = [
        generate_text(random, random.choice([15, 25, 40, 60, 150])) for _ in range(200)
    ]
    verbatim = [item.upper().replace(" ", ", ") for item in items[:60]]
    paraphrased = [
        mutate_text(random, item, len(item.split()) // 6) for item in items[60:160]
    ]
    reversed_items = [" ".join(reversed(item.split())) for item in items[160:]]
    texts = [
        embed_in_random_text(random, text)
        for text in [*verbatim, *paraphrased, *reversed_items, *[""] * 200]
    ]

    benchmark_df = local_table(spark, enumerate(items), ITEMS_SCHEMA)
    matches_df = find_contamination(
        create_documents_df(spark, texts),
        benchmark_df,
        ContaminationConfig(block_terms=block_terms),
    )

    matches = collect_sorted_rows(matches_df, "doc_id", "item_id")
    assert all(doc_id == item_id < 160 for doc_id, item_id in matches)
    assert matches[:60] == [(i, i) for i in range(60)] and len(matches) >= 60 + 97


def test_half_matching_item_is_flagged_only_when_answer_is_present(spark, random):
    words = [f"term{i}" for i in range(40)]
    partial_item = " ".join(
        word if i % 2 or i < 6 else "other" for i, word in enumerate(words)
    )
    texts = [
        f"{partial_item} It is forty-two.",
        f"{partial_item} Nobody knows.",
        "It is forty-two.",
    ]
    documents_df = create_documents_df(
        spark, [embed_in_random_text(random, text) for text in [*texts, *[""] * 100]]
    )
    benchmark_df = local_table(
        spark, [(5, " ".join(words), "Forty two")], f"{ITEMS_SCHEMA}, answer string"
    )
    flagged_df = flag_contamination(documents_df, benchmark_df).where("contaminated")
    assert collect_sorted_rows(flagged_df, "doc_id", "item_id", "answer_found") == [
        (0, 5, True)
    ]


def test_detects_verbatim_span_regardless_of_item_coverage(spark, random):
    items = [generate_text(random, size).split() for size in (59, 200)]
    spans = [
        items[0][:35],
        items[1][30:150],
        *(items[1][start : start + 13] for start in range(0, 188, 11)),
    ]
    short_spans = [items[1][start : start + 12] for start in range(0, 188, 11)]
    texts = [
        embed_in_random_text(random, f"open {' '.join(span)} close")
        for span in spans + short_spans
    ]
    benchmark_df = local_table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = collect_sorted_rows(
        find_contamination(create_documents_df(spark, texts), benchmark_df),
        "doc_id",
        "item_id",
    )
    assert matches == [(0, 0), *((doc_id, 1) for doc_id in range(1, len(spans)))]


def test_common_terms_require_longer_verbatim_span(spark, random):
    common_terms = [f"term{i}" for i in range(6)]
    prefix = random.choices(common_terms, k=38)
    texts = map(
        " ".join,
        [
            prefix,
            prefix[:13],
            *(random.choices(common_terms, k=100) for _ in range(30)),
        ],
    )
    benchmark_df = local_table(
        spark, [(1, f"{' '.join(prefix)} {generate_text(random, 100)}")], ITEMS_SCHEMA
    )
    assert collect_sorted_rows(
        find_contamination(create_documents_df(spark, texts), benchmark_df), "doc_id"
    ) == [(0,)]


def test_handles_edge_case_rows_and_item_at_end_of_long_text(spark, random):
    item = generate_text(random, 20)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "harmless"),
        (40, "same id, other text"),
    ]
    contaminated_rows = [
        (30, f"{generate_text(random, 200_000)} {item}"),
        (None, item),
        (40, item),
        (40, item),
    ]
    documents_df = with_conflicting_columns(
        table(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = local_table(
        spark,
        [(2, item), (1, item), (1, item), (3, None), (None, "one"), (4, "")],
        ITEMS_SCHEMA,
    )

    clean_df = drop_contaminated(documents_df, benchmark_df)
    flagged_df = flag_contamination(documents_df, benchmark_df)

    assert clean_df.dtypes == documents_df.dtypes and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)
    expected = [(doc_id, 0, None) for doc_id, _ in clean_rows] + [
        (doc_id, 2, 1) for doc_id, _ in contaminated_rows
    ]
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "item_id") == sort_rows(
        expected
    )


def test_handles_empty_input(spark, random):
    no_items_df = local_table(spark, [], ITEMS_SCHEMA)
    one_item_df = local_table(spark, [(1, generate_text(random, 20))], ITEMS_SCHEMA)
    assert collect_sorted_rows(
        flag_contamination(create_documents_df(spark, ["ba"]), no_items_df),
        "contaminated",
    ) == [(False,)]
    assert flag_contamination(table(spark, []), one_item_df).isEmpty()
