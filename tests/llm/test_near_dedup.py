from itertools import combinations

import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.bottom_k import SimilarityConfig
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import sort_rows, collect_sorted_rows


def brute_force_near_dedup(texts: list[str | None], shingle_words: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words, 0) + 1)
        }
        - {()}
        for words in (words_of(text, lower=True) for text in texts)
    ]
    cluster_labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and cluster_labels[a] != cluster_labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            merged_labels = {cluster_labels[a], cluster_labels[b]}
            cluster_labels = [
                min(merged_labels) if label in merged_labels else label
                for label in cluster_labels
            ]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(cluster_labels)
    ]


def generate_edge_case_corpus(random) -> list[str | None]:
    """Generate texts that cover near-duplicate edge cases.

    Includes clusters near the similarity threshold, a transitive chain with dissimilar endpoints,
    texts that share a passage, and a pair with a Jaccard similarity of exactly 0.8.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    for length in 30, 140, 700:
        original = generate_text(random, length)
        texts += [
            mutate_text(random, original, random.randrange(length // 14))
            for _ in range(45)
        ]
    texts.append(generate_text(random, 300))
    for _ in range(25):
        texts.append(mutate_text(random, texts[-1], 5))
    passage = generate_text(random, 80)
    texts += [
        f"{passage} {generate_text(random, random.randrange(40))}" for _ in range(50)
    ]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_clusters_match_brute_force(spark, random, shingle_words):
    texts = generate_edge_case_corpus(random)
    clusters_df = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(shingle_words)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_near_dedup(
        texts, shingle_words
    )


def test_final_pass_alone_matches_brute_force_with_small_blocks(
    spark, random, monkeypatch
):
    monkeypatch.setattr(near_dedup, "FIRST_PARTNERS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    texts = generate_edge_case_corpus(random)
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, texts), SimilarityConfig(2))
    ) == brute_force_near_dedup(texts, 2)


def test_candidate_pair_count_is_linear_in_cluster_size(spark, random, monkeypatch):
    pair_counts = []
    original_links_among = near_dedup._SimilarPairSearch._links_among

    def links_among_spy(search, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links_among(search, pairs_df)

    monkeypatch.setattr(near_dedup._SimilarPairSearch, "_links_among", links_among_spy)
    original = generate_text(random, 200)
    clusters_df = find_near_duplicates(
        create_documents_df(
            spark, [mutate_text(random, original, 1) for _ in range(1500)]
        )
    )
    assert collect_sorted_rows(clusters_df.where("kept"), "doc_id") == [(0,)]
    assert sum(pair_counts) <= 4 * 1500


def test_keeps_one_row_per_cluster_and_preserves_schema(spark, random):
    text = generate_text(random, 30_000)
    other = generate_text(random, 50)
    rows = [
        (-5, text),
        (-5, text),
        (7, mutate_text(random, text, 100)),
        (8, other),
        (8, other),
        (None, other),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, (None, other), (9, None), (10, None)])
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [(-5, text), (8, other), (None, other), (None, other), (9, None), (10, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=30, sketch_size=16)
