"""Score documents with a hidden Markov language model trained on the whole corpus.

Texts are tokenized into ASCII-lowercased words followed by an end-of-text token. Each frequent token has its own
symbol. All others map to a "rare" symbol, whose probability is split in proportion to their counts, with some reserved
for unknown words. The model is therefore a proper distribution over texts, with a size independent of the vocabulary.

Each Baum-Welch pass computes expected counts per partition and sums them across the cluster. Vocabulary counts are
exact and stay in a DataFrame: frequent words are looked up within each task, and the rest through a join.

Null text is treated as empty and contains only the end-of-text token. Long texts are processed as one sequence, with
scaling to prevent underflow. Every row is used for training and scored, including duplicates and rows with a null id.
A model trained on an empty corpus contains only the unknown word, so all its scores are 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log10, log2, substring

from tallyhouse.llm.baum_welch import HiddenMarkov
from tallyhouse.llm.corpus import sample_by_hash, select_id_and_text, sanitize_text
from tallyhouse.llm.lookups import HotKeys, sum_cold_weights
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import (
    Columns,
    Workspace,
    map_partitions,
    map_texts,
    coalesce_batches,
    store,
    sum_arrays,
    split_text_batches,
)
from tallyhouse.llm.text import TEXT_END, Texts

# Additive smoothing applied to every token count, including the unknown word.
PSEUDO_COUNT = 0.5
MAX_HOT_WORDS = 500_000

_WARM_UP_SYMBOLS, _WARM_UP_PASSES = 192, 20
# Token counting and the HMM recursions are both more efficient on large batches.
_PORTIONS_TOGETHER = 32
_SYMBOL_BYTES_TOGETHER = 12 * 2**20
_SYMBOL_TYPE = np.dtype("<u2")
_RARE_SYMBOL = 0


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics. A token's ``weight`` is the log10 ratio of its probability to that of an unknown word."""

    n_tokens: int
    n_distinct: int
    hot: HotKeys
    cold: DataFrame

    @property
    def mass(self) -> float:
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def symbol_masses(self, max_symbols: int) -> np.ndarray:
        """Return the smoothed counts of the "rare" symbol followed by the most frequent tokens."""
        top_counts = PSEUDO_COUNT * np.rint(
            10 ** self.hot.weights[: min(len(self.hot.keys), max_symbols - 1)]
        )
        return np.concatenate([[self.mass - top_counts.sum()], top_counts])


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: HiddenMarkov


def train_language_model(
    documents: DataFrame,
    states: int = 16,
    passes: int = 3,
    warm_up_texts: int = 1000,
    max_symbols: int = 16_384,
    max_hot_words: int = MAX_HOT_WORDS,
) -> LanguageModel:
    """Build the vocabulary, then run ``passes`` Baum-Welch iterations over the full text of all documents.

    Only the initial parameters are fitted on a sample, of at most ``warm_up_texts`` text prefixes.
    """
    texts = documents.select(sanitize_text().alias("text"))
    vocabulary = _build_vocabulary(texts, max_hot_words)
    masses = vocabulary.symbol_masses(min(max_symbols, np.iinfo(_SYMBOL_TYPE).max))
    hot_keys = vocabulary.hot
    emission_prior = 0.1 * len(masses) * masses / masses.sum()

    def encode(text_batch: Texts) -> Columns:
        tokens = _tokenize(text_batch)
        return [
            _encode_symbols(
                tokens, hot_keys.find(tokens.values), len(masses)
            ).to_binary()
        ]

    with Workspace(documents.sparkSession) as workspace:
        sequences = workspace.store(map_texts(texts, encode, "symbols binary"))
        chain = _warm_start_model(sequences, states, emission_prior, warm_up_texts)
        for _ in range(passes):
            counts = sum_arrays(
                sequences, partial(_compute_expected_counts, chain), chain.counts_shape
            )
            chain = HiddenMarkov.from_counts(counts, emission_prior)
    return LanguageModel(vocabulary, chain)


def score_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, in-vocabulary token count and two log10 likelihoods.

    ``score`` uses the hidden Markov model. ``base_score`` is a unigram baseline that uses only the smoothed token
    counts. ``train_tokens`` is the number of tokens both were trained on.
    """
    vocabulary = model.vocabulary
    n_symbols = len(model.chain.emissions)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.hot, model.chain)
    )

    def look_up_tokens(batch: pa.RecordBatch, texts: Texts) -> Columns:
        hot_keys, _ = broadcast_model.value
        tokens = _tokenize(texts)
        hot_indices = hot_keys.find(tokens.values)
        symbols = _encode_symbols(tokens, hot_indices, n_symbols)
        weights = hot_keys.weights[hot_indices]
        is_rare = symbols.values == _RARE_SYMBOL
        totals = (
            tokens.total(values)
            for values in (hot_indices >= 0, is_rare, weights, weights * is_rare)
        )
        return (
            batch["doc_id"],
            tokens.sizes,
            *totals,
            tokens.where(hot_indices < 0).to_lists(),
            symbols.to_binary(),
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        _, chain = broadcast_model.value
        for chunks in batched(
            starmap(look_up_tokens, split_text_batches(batches)), _PORTIONS_TOGETHER
        ):
            *columns, symbols = (
                pa.chunked_array(column).combine_chunks() for column in zip(*chunks)
            )
            yield *columns, chain.log10_likelihoods(
                Ragged.from_binary(symbols, _SYMBOL_TYPE)
            )

    schema = """doc_id long, n_tokens long, hot_hits long, n_rare long, hot_weight double, hot_rare_weight double,
        cold_keys array<long>, log_symbols double"""
    scored_df = sum_cold_weights(
        map_partitions(select_id_and_text(documents), score_batches, schema),
        vocabulary.cold,
    )
    log_unknown = float(np.log10(PSEUDO_COUNT / vocabulary.mass))
    log_unknown_given_rare = float(
        np.log10(PSEUDO_COUNT / vocabulary.symbol_masses(n_symbols)[_RARE_SYMBOL])
    )
    log_rare_words = (
        col("hot_rare_weight")
        + col("cold_weight")
        + col("n_rare") * log_unknown_given_rare
    )
    return scored_df.select(
        "doc_id",
        "n_tokens",
        (col("hot_hits") + col("cold_hits")).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (col("hot_weight") + col("cold_weight") + col("n_tokens") * log_unknown).alias(
            "base_score"
        ),
        (col("log_symbols") + log_rare_words).alias("score"),
    )


def _tokenize(texts: Texts) -> Ragged:
    return texts.lower_ascii().word_hashes().padded(TEXT_END, after=1)


def _encode_symbols(tokens: Ragged, indices: np.ndarray, n_symbols: int) -> Ragged:
    """Map tokens to symbol ids using their ``indices`` in the hot words, which are sorted by descending frequency."""
    return tokens.with_values(
        np.where(indices < n_symbols - 1, indices + 1, _RARE_SYMBOL).astype(
            _SYMBOL_TYPE
        )
    )


def _build_vocabulary(texts: DataFrame, max_hot_words: int) -> Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens = (
            _tokenize(text_batch).values.view(np.int64)
            for _, text_batch in split_text_batches(batches)
        )
        return (
            pa.chunked_array(chunks).value_counts().flatten()
            for chunks in batched(tokens, _PORTIONS_TOGETHER)
        )

    partial_counts = map_partitions(texts, count_tokens, "key long, seen long")
    counts = store(partial_counts.groupBy("key").agg(F.sum("seen").alias("seen")))
    n_tokens, n_distinct = counts.agg(F.sum("seen"), count("*")).first()
    weighted_df = counts.withColumn("weight", log10(1 + col("seen") / PSEUDO_COUNT))
    hot_keys, cold_df = HotKeys.split_off(
        weighted_df, floor(4 * log2("seen")), max_hot_words
    )
    return Vocabulary(n_tokens or 0, n_distinct, hot_keys, cold_df)


def _compute_expected_counts(
    chain: HiddenMarkov, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in coalesce_batches(batches, _SYMBOL_BYTES_TOGETHER):
        yield chain.expected_counts(Ragged.from_binary(batch["symbols"], _SYMBOL_TYPE))


def _warm_start_model(
    sequences: DataFrame, states: int, emission_prior: np.ndarray, max_texts: int
) -> HiddenMarkov:
    """Fit an initial model on a bounded sample, since randomly initialised states take many passes to diverge."""
    prefix_col = substring(
        "symbols", 1, _WARM_UP_SYMBOLS * _SYMBOL_TYPE.itemsize
    ).alias("symbols")
    sample = (
        sample_by_hash(sequences.select(prefix_col), max_texts)
        .toArrow()["symbols"]
        .combine_chunks()
    )
    prefixes = Ragged.from_binary(sample, _SYMBOL_TYPE)

    rng = np.random.default_rng(0)

    def fit_model(transitions: np.ndarray) -> HiddenMarkov:
        emissions = emission_prior[:, None] * rng.exponential(
            size=(len(emission_prior), states)
        )
        chain = HiddenMarkov(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )
        for _ in range(_WARM_UP_PASSES):
            chain = HiddenMarkov.from_counts(
                chain.expected_counts(prefixes), emission_prior
            )
        return chain

    # States biased towards self-transitions learn languages and topics; cyclic ones learn positions in a phrase.
    initial_transitions = (
        0.8 * np.roll(np.eye(states), shift, axis=1) + 0.2 / states for shift in (0, 1)
    )
    return max(
        map(fit_model, initial_transitions),
        key=lambda chain: chain.log10_likelihoods(prefixes).sum(),
    )
