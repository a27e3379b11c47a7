"""Quality filtering with two heuristic rules and a calibrated logistic regression over hashed n-grams.

A text fails the base rules if it is too short or too repetitive. The remaining texts are classified from the relative
frequencies of their word unigrams, word bigrams and character n-grams, using a fixed probability threshold. The model
is trained on a bounded sample of labelled documents. Scoring takes one pass over the corpus, with no shuffle.

Null texts are treated as empty and fail the base rules. Long texts are not truncated. Every row is scored, including
duplicates and rows with a null id. If the labelled texts that pass the base rules do not cover both classes, no
classifier can be trained: every probability is 1 and only the base rules apply.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import (
    TRAINING_TASKS,
    is_calibration_fold,
    select_id_and_text,
    sample_labelled_texts,
    sanitize_text,
)
from tallyhouse.llm.logistic import (
    FEATURES_FIELD,
    LinearModel,
    sigmoid,
    build_sparse_vectors,
)
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import (
    Columns,
    Workspace,
    map_texts,
    prepare_session,
    sum_arrays,
    split_text_batches,
)
from tallyhouse.llm.text import Spans, Texts, build_byte_lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
MIN_PROBABILITY = 0.5

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 4)
FEATURE_BITS = 17
# Number of features retained by screening. The lasso gives nonzero weights to a few hundred of them.
CANDIDATE_FEATURES = 8192

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean"""
_IS_SYMBOL = build_byte_lookup(SYMBOLS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 4000,
    reg_param: float = 0.01,
) -> LinearModel:
    """Train a classifier for ``labels.quality`` (1 is good) on at most ``max_labelled`` documents."""
    with Workspace(documents.sparkSession) as workspace:
        sample_df = sample_labelled_texts(
            documents, labels, "quality", max_labelled
        ).repartition(TRAINING_TASKS)
        valid_df = map_texts(
            sample_df.withColumn("content", col("text")),
            _compute_text_metrics,
            _METRICS_SCHEMA,
        ).where("NOT base_failed")
        sample_df = workspace.store(
            valid_df.select(col("content").alias("text"), "label")
        )
        train_df = sample_df.where(~is_calibration_fold())
        if train_df.select("label").distinct().count() < 2:
            train_df = sample_df
            if sample_df.select("label").distinct().count() < 2:
                return LinearModel(np.zeros(2**FEATURE_BITS), np.inf)

        # Without L1 regularization, the model would overfit to the many n-grams that occur in only one text.
        candidates = _select_correlated_features(train_df)
        features_df = workspace.store(
            map_texts(
                train_df,
                partial(_feature_vectors, candidates),
                StructType([FEATURES_FIELD]),
            )
        )
        fitted = LinearModel.fit(features_df, reg_param, lasso_share=0.5)
        model = LinearModel(
            np.bincount(candidates, fitted.weights, 2**FEATURE_BITS), fitted.bias
        )
        held_out = map_texts(
            sample_df.where(is_calibration_fold()),
            lambda texts: [_compute_margins(model, texts)],
            "margin double",
        )
        held_out = held_out.toArrow()
        return model.calibrated(
            held_out["margin"].to_numpy(), held_out["label"].to_numpy()
        )


def score_quality(
    documents: DataFrame, model: LinearModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return one row per document with its ``doc_id``, text metrics, quality ``probability`` and ``kept`` flag.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by trigrams that occur more than once in the text.
    """
    schema = f"{_METRICS_SCHEMA}, kept boolean, probability double"
    return map_texts(
        select_id_and_text(documents),
        partial(_score_texts, model, min_probability),
        schema,
    )


def filter_by_quality(
    documents: DataFrame, model: LinearModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``kept``, preserving all input columns."""
    prepare_session(documents.sparkSession)

    @arrow_udf("boolean")
    def passes_quality(strings: pa.Array) -> pa.Array:
        masks = []
        for _, texts in split_text_batches([pa.record_batch({"text": strings})]):
            *_, keep_mask, _ = _score_texts(model, min_probability, texts)
            masks.append(keep_mask)
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return documents.where(passes_quality(sanitize_text()))


def _score_texts(model: LinearModel, min_probability: float, texts: Texts) -> Columns:
    *metrics, base_failed = _compute_text_metrics(texts)
    probability = sigmoid(_compute_margins(model, texts))
    return (
        *metrics,
        base_failed,
        ~base_failed & (probability >= min_probability),
        probability,
    )


def _compute_text_metrics(texts: Texts) -> Columns:
    words = texts.words()
    n_words = words.starts.sizes
    word_chars = texts.bytes.total(texts.in_word() & texts.starts_character())
    n_symbols = texts.bytes.where(_IS_SYMBOL[texts.bytes.values]).sizes
    n_repeat_words = _count_repeated_words(texts.hashes(words))
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return (
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts, words),
        n_repeat_words,
        base_failed,
    )


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.lines()
    word_offsets = np.searchsorted(words.starts.values, lines.starts.values)
    non_blank_hashes = texts.hashes(lines).where(
        np.diff(word_offsets, append=len(words.lengths)) > 0
    )
    return non_blank_hashes.sizes - non_blank_hashes.distinct().sizes


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    ngrams = word_hashes.ngrams(REPEAT_WINDOW)
    keys = ngrams.values + ngrams.owners.view(np.uint64)
    order = np.argsort(keys)
    same_as_next = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_indices = order[np.concatenate([same_as_next, same_as_next + 1])]
    ngram_starts = (
        duplicate_indices
        + (word_hashes.bounds - ngrams.bounds)[ngrams.owners[duplicate_indices]]
    )
    is_repeated = np.zeros(len(word_hashes.values), bool)
    is_repeated[ngram_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return word_hashes.total(is_repeated)


def _hashed_ngrams(texts: Texts) -> Iterator[Ragged]:
    """Yield the hashed feature index of every n-gram occurrence, as one array per n-gram type."""
    words = texts.word_hashes()
    characters = texts.characters()
    characters = characters.with_values(
        (characters.values + np.uint64(1)) * _HASH_MULTIPLIER
    )
    for tokens, ngram_sizes in (words, WORD_NGRAMS), (characters, CHARACTER_NGRAMS):
        for n in ngram_sizes:
            ngrams = tokens.ngrams(n)
            yield ngrams.with_values(
                (ngrams.values * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(
                    np.int64
                )
            )


def _compute_margins(model: LinearModel, texts: Texts) -> np.ndarray:
    """Compute each text's margin. Features are relative frequencies, so each n-gram type adds its mean weight."""
    means = (
        ngrams.total(model.weights[ngrams.values]) / np.maximum(ngrams.sizes, 1)
        for ngrams in _hashed_ngrams(texts)
    )
    return model.bias + sum(means)


def _feature_frequencies(texts: Texts) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices in ascending order, and their relative frequencies."""
    keys, frequencies = [], []
    for ngrams in _hashed_ngrams(texts):
        features, counts = ngrams.tally()
        keys.append(features.owners << FEATURE_BITS | features.values)
        frequencies.append(counts / ngrams.sizes[features.owners])
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    indices = Ragged(
        keys % 2**FEATURE_BITS,
        np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS),
    )
    return indices, np.bincount(inverse, np.concatenate(frequencies))


def _select_correlated_features(labelled_df: DataFrame) -> np.ndarray:
    """Apply sure independence screening (Fan and Lv, 2008), so training iterations exchange only short vectors."""

    def compute_moment_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, texts in split_text_batches(batches):
            features, values = _feature_frequencies(texts)
            terms = (
                values,
                values**2,
                values * batch["label"].to_numpy()[features.owners],
            )
            yield np.stack(
                [np.bincount(features.values, term, 2**FEATURE_BITS) for term in terms]
            )

    count, positive_rate = labelled_df.agg(F.count("*"), avg("label")).first()
    mean, mean_square, cross_moment = (
        sum_arrays(labelled_df, compute_moment_sums, (3, 2**FEATURE_BITS)) / count
    )
    explained_variance = (cross_moment - mean * positive_rate) ** 2 / (
        mean_square - mean**2 + 1e-18
    )
    return np.sort(np.argsort(-explained_variance, kind="stable")[:CANDIDATE_FEATURES])


def _feature_vectors(candidates: np.ndarray, texts: Texts) -> Columns:
    features, values = _feature_frequencies(texts)
    is_candidate = np.isin(features.values, candidates)
    indices = features.with_values(np.searchsorted(candidates, features.values))
    return [
        build_sparse_vectors(
            indices.where(is_candidate), values[is_candidate], len(candidates)
        )
    ]
