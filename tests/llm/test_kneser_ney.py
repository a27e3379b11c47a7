import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    _assign_folds,
    _tokenize,
    estimate_discounts,
    score_perplexity,
    threshold_by_language,
    train_ngram_model,
    select_trusted_texts,
)
from tallyhouse.llm.ngram_shards import pack_integers, unpack_integers
from tallyhouse.llm.tasks import Workspace
from tallyhouse.llm.text import Texts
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

START, END = "<start of text>", "<end of text>"


class ReferenceKneserNeyModel:
    """Reference implementation that evaluates the recursive Kneser-Ney definition token by token."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        raw_counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers, self.discounts, adjusted_counts = (
            defaultdict(dict),
            {},
            raw_counts,
        )
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *estimate_discounts(Counter(adjusted_counts.values())),
            )
            lower_order_counts = Counter()
            for ngram, count in adjusted_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += raw_counts[ngram]
            continuation_counts = Counter(ngram[1:] for ngram in adjusted_counts)
            raw_counts = lower_order_counts
            adjusted_counts = {
                ngram: raw_counts[ngram] if ngram[:1] == (START,) else n
                for ngram, n in continuation_counts.items()
            }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words_of(text, lower=True) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = Counter(self.ngrams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in ngrams.items())
            / ngrams.total()
        )


@pytest.mark.parametrize("order", [1, 3])
def test_perplexity_matches_reference_with_and_without_hot_ngrams(spark, random, order):
    train_texts = [
        generate_text(random, random.randrange(60), "ab") for _ in range(12)
    ] + [generate_text(random, 600, "abcdefg")]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[:3],
        generate_text(random, 200, "abcxy").upper(),
        generate_text(random, 30_000, "ab"),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, train_texts[0], "x")
    ] * 2
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    model = train_ngram_model(create_documents_df(spark, train_texts), order, folds=1)
    context = ("a", "b")[: order - 1]
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.followers[()], "new"]
    ) == pytest.approx(1)

    expected = [reference_model.perplexity(text) for _, text, _ in sort_rows(rows)]
    for max_hot in 0, 300:
        scored_df = score_perplexity(
            with_conflicting_columns(table(spark, rows, "lang string")), model, max_hot
        )
        assert [
            value for _, value in collect_sorted_rows(scored_df, "doc_id", "perplexity")
        ] == pytest.approx(expected, rel=1e-9)


def test_training_texts_and_their_duplicates_are_scored_out_of_fold(spark, random):
    train_texts, held_out_texts = (
        [generate_text(random, 150) for _ in range(30)] for _ in range(2)
    )
    texts = [*train_texts, *held_out_texts, train_texts[0].replace(" ", "\n")]
    folds = _assign_folds(_tokenize(Texts(pa.array(texts))), 2)
    reference_models = [
        ReferenceKneserNeyModel(
            [text for text, text_fold in zip(train_texts, folds) if text_fold != fold],
            3,
        )
        for fold in (0, 1)
    ]

    documents_df = table(
        spark, [(doc_id, text, "x") for doc_id, text in enumerate(texts)], "lang string"
    )
    scored_df = score_perplexity(
        documents_df,
        train_ngram_model(create_documents_df(spark, train_texts)),
        max_hot_ngrams=500,
    )

    perplexities = [
        value for _, value in collect_sorted_rows(scored_df, "doc_id", "perplexity")
    ]
    assert perplexities == pytest.approx(
        [reference_models[fold].perplexity(text) for text, fold in zip(texts, folds)]
    )
    assert sum(perplexities[:30]) == pytest.approx(sum(perplexities[30:60]), rel=0.2)
    assert perplexities[-1] == pytest.approx(perplexities[0])


@pytest.mark.parametrize(
    ("order", "passes", "max_hot"), [(2, 1, 20), (3, 3, 20), (4, 2, 0)]
)
def test_perplexity_matches_reference_when_frequent_words_span_shards(
    spark, random, order, passes, max_hot
):
    # Synthetic texts with a Zipf distribution: a few very frequent words and many rare ones.
    words = [f"w{rank}" for rank in range(400)]
    weights = [1 / (rank + 1) ** 1.3 for rank in range(400)]
    texts = [
        " ".join(random.choices(words, weights, k=random.randrange(80)))
        for _ in range(60)
    ]
    train_texts = texts[:40]
    folds = _assign_folds(_tokenize(Texts(pa.array(texts))), 3)
    reference_models = [
        ReferenceKneserNeyModel(
            [text for text, text_fold in zip(train_texts, folds) if text_fold != fold],
            order,
        )
        for fold in range(3)
    ]

    model = train_ngram_model(
        create_documents_df(spark, train_texts),
        order,
        folds=3,
        passes=passes,
        shard_tokens=25,
    )
    documents_df = table(
        spark, [(doc_id, text, "x") for doc_id, text in enumerate(texts)], "lang string"
    )
    scored_df = score_perplexity(documents_df, model, max_hot, passes)

    assert model.sharding.frequent > 4
    expected = [
        reference_models[fold].perplexity(text) for text, fold in zip(texts, folds)
    ]
    assert [
        value for _, value in collect_sorted_rows(scored_df, "doc_id", "perplexity")
    ] == pytest.approx(expected, rel=1e-9)


def test_peak_intermediate_storage_stays_close_to_input_size(
    spark, random, monkeypatch
):
    # Synthetic texts in which nearly all bigrams and trigrams are distinct.
    words = [f"word{i}" for i in range(1000)]
    texts = [" ".join(random.choices(words, k=2000)) for _ in range(100)]
    files = []
    disk_usage = []
    original_store = Workspace.store

    def store_and_record_size(workspace, df):
        stored_df = original_store(workspace, df)
        files.extend(
            Path(unquote(urlparse(uri).path)) for uri in stored_df.inputFiles()
        )
        disk_usage.append(sum(file.stat().st_size for file in files if file.exists()))
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_record_size)
    documents_df = table(
        spark, [(doc_id, text, "x") for doc_id, text in enumerate(texts)], "lang string"
    )
    scored_df = score_perplexity(documents_df, train_ngram_model(documents_df))

    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens") == [
        (doc_id, 2001) for doc_id in range(100)
    ]
    assert 0 < max(disk_usage) < 1.5 * sum(map(len, texts))


def test_integer_packing_round_trips_boundary_values():
    values = np.array(
        [[0, 255, 256, 0xFEFFFF], [0xFF0000, 0xFF0001, 2**32, 2**64 - 1]], np.uint64
    )
    assert (
        unpack_integers(pack_integers(values), values.shape).tolist() == values.tolist()
    )


def test_select_trusted_texts_returns_all_distinct_high_quality_texts(spark):
    documents_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "concat('text ', id DIV 2) AS text"
    )
    labels_df = spark.range(11_000).selectExpr(
        "id AS doc_id", "int(id < 10000) AS quality"
    )
    trusted_df = select_trusted_texts(documents_df, labels_df.union(labels_df))
    assert collect_sorted_rows(trusted_df) == sort_rows(
        (f"text {i}",) for i in range(5000)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 100, 2: 1, 3: 20, 4: 10})
        == estimate_discounts({1: 5})
        == FALLBACK_DISCOUNTS
    )


def test_threshold_is_per_language_and_keeps_ties(spark):
    rows = [(n, "easy", 9, 10.0 + n) for n in range(10)] + [
        (10 + n, None, 9, 1000.0 + 10 * n) for n in range(10)
    ]
    rows += [(20 + n, "tied", 9, 50.0) for n in range(10)] + [(30, "easy", 1, 1.0)]
    scored_df = local_table(
        spark, rows, "doc_id long, lang string, n_tokens long, perplexity double"
    )
    thresholded_df = threshold_by_language(scored_df)
    assert collect_sorted_rows(thresholded_df.where("NOT kept"), "doc_id") == [
        (9,),
        (19,),
        (30,),
    ]
    assert collect_sorted_rows(
        thresholded_df.where("perplexity > max_perplexity"), "doc_id"
    ) == [(9,), (19,)]
    buckets = [
        bucket for _, bucket in collect_sorted_rows(thresholded_df, "doc_id", "bucket")
    ]
    assert buckets[:10] == ["head"] * 4 + ["middle"] * 3 + ["tail"] * 3


def test_handles_empty_input(spark):
    model = train_ngram_model(table(spark, []))
    assert collect_sorted_rows(
        score_perplexity(table(spark, [(1, "a b", "x")], "lang string"), model),
        "perplexity",
    ) == [(1,)]
    assert threshold_by_language(
        score_perplexity(table(spark, [], "lang string"), model)
    ).isEmpty()
