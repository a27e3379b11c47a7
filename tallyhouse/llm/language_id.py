"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is encoded as a random vector of 1 and -1. An n-gram vector is the element-wise product of its letter
vectors, each rotated by its position (binding). A text vector is the sum of its n-gram vectors (bundling), and a
language prototype is the sum of its text vectors. A text is assigned the language whose prototype has the highest
cosine similarity. Each n-gram is weighted by the square root of its frequency in the text, rounded up, so that a few
heavily repeated words do not dominate.

Training aggregates all labelled texts in one pass. Neither training nor prediction shuffles documents.

Null texts and texts without letters are labelled ``und`` with a score of 0, as are all texts if the model has no
languages. Rows with a null language are excluded from training. Long texts are not truncated. Ties go to the language
that sorts first. Every input row produces a result, including duplicate rows and rows with a null id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import ParameterError
from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.ragged import Ragged, slice_by_size, splitmix64
from tallyhouse.llm.tasks import Columns, map_texts, sum_arrays, split_text_batches
from tallyhouse.llm.text import LETTER, MARK, Texts, character_flags

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Three 21-bit code points fit into one 64-bit integer.
_NGRAM_LETTERS, _LETTER_BITS = 3, 21
_SPACE = np.int64(ord(" "))
_TEXTS_AT_ONCE, _NGRAMS_AT_ONCE = 256, 512


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    # One row per language.
    prototypes: np.ndarray


def train_language_profiles(
    documents: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Build one prototype per ``lang`` by summing the ``text`` vectors of its documents."""
    examples = documents.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    examples = examples.where("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ParameterError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )

    def bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, texts in split_text_batches(batches):
            language_idx = pd.Index(languages).get_indexer(batch["lang"].to_pylist())
            ngrams, weights = _extract_weighted_ngrams(texts)
            yield _bundle(
                ngrams.values,
                weights,
                language_idx[ngrams.owners],
                (len(languages), dimensions),
            )

    prototypes = sum_arrays(examples, bundle_by_language, (len(languages), dimensions))
    is_nonzero = prototypes.any(axis=1)
    return LanguageProfiles(
        [name for name, keep in zip(languages, is_nonzero) if keep],
        prototypes[is_nonzero],
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity to the prototype, 0 to 1)."""
    return map_texts(
        select_id_and_text(documents),
        partial(_predict, profiles),
        "lang_pred string, score double",
    )


def encode_letters(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a random vector per code point, seeded by the code point itself so that no fixed alphabet is needed."""
    seeds = letters.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        -(-dimensions // 64), dtype=np.uint64
    )
    return 1 - 2 * np.unpackbits(
        splitmix64(seeds).view(np.uint8), axis=1, count=dimensions
    ).view(np.int8)


def encode_texts(texts: Texts, dimensions: int) -> np.ndarray:
    ngrams, weights = _extract_weighted_ngrams(texts)
    return _bundle(ngrams.values, weights, ngrams.owners, (len(texts), dimensions))


def _predict(profiles: LanguageProfiles, texts: Texts) -> Columns:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if profiles.languages:
        prototypes = _normalize_rows(profiles.prototypes)
        for chunk in slice_by_size(np.ones(len(texts)), _TEXTS_AT_ONCE):
            vectors = encode_texts(Texts(texts.strings[chunk]), prototypes.shape[1])
            similarities = _normalize_rows(vectors) @ prototypes.T
            best_match = np.array(profiles.languages, object)[
                similarities.argmax(axis=1)
            ]
            predictions[chunk] = np.where(vectors.any(axis=1), best_match, UNDETERMINED)
            scores[chunk] = similarities.max(axis=1).clip(0, 1)
    return predictions, scores


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _extract_weighted_ngrams(texts: Texts) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct n-grams and their weights, collapsing everything between words to a single space."""
    characters = texts.lower().characters()
    flags = character_flags()[characters.values]
    has_letter = characters.total(flags & LETTER > 0) > 0
    in_word = (flags & (LETTER | MARK) > 0) & np.repeat(has_letter, characters.sizes)
    letters = characters.with_values(np.where(in_word, characters.values, _SPACE))
    letters = letters.where(in_word | np.roll(in_word, 1))

    # Each text's trailing space also serves as the leading space of the next text.
    padded = np.concatenate([[_SPACE], letters.values, [_SPACE]])
    packed = padded[:-2] << 2 * _LETTER_BITS | padded[1:-1] << _LETTER_BITS | padded[2:]
    within_text = np.ones(len(packed), bool)
    within_text[letters.bounds[1:][has_letter] - 1] = False
    ngrams, counts = letters.with_values(packed).where(within_text).tally()
    return ngrams, np.ceil(np.sqrt(counts))


def _bundle(
    ngrams: np.ndarray,
    weights: np.ndarray,
    group_ids: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the weighted sum of n-gram vectors for each group. Each distinct n-gram is encoded only once."""
    n_groups, dimensions = shape
    order = np.argsort(ngrams)
    distinct, offsets = np.unique(ngrams[order], return_index=True)
    occurrences = Ragged(order, np.append(offsets, len(order)))
    bundles = np.zeros(shape)
    for chunk in slice_by_size(np.ones(len(distinct)), _NGRAMS_AT_ONCE):
        batch = occurrences.take(np.arange(chunk.start, chunk.stop))
        flat_idx = group_ids[batch.values] * len(batch) + batch.owners
        weight_matrix = np.bincount(
            flat_idx, weights[batch.values], n_groups * len(batch)
        ).reshape(n_groups, -1)
        bundles += weight_matrix.astype(np.float32) @ _bind(
            distinct[chunk], dimensions
        ).astype(np.float32)
    return bundles


def _bind(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    vectors = np.ones((len(ngrams), dimensions), np.int8)
    for position in range(_NGRAM_LETTERS):
        letters, inverse = np.unique(
            (ngrams >> position * _LETTER_BITS) % 2**_LETTER_BITS, return_inverse=True
        )
        vectors *= np.roll(encode_letters(letters, dimensions), position, axis=1)[
            inverse
        ]
    return vectors
