"""Latent semantic search for corpus passages that are similar to passages of the query texts.

Texts are split into passages with 50% overlap. Each passage is a TF-IDF vector over the query vocabulary, since other
terms cannot contribute to a match. Document frequencies are computed over all corpus passages. The vectors are
projected onto the top singular vectors of the query passages and a bounded sample of corpus passages, with both sets
given equal total weight. The singular vectors are computed by randomised subspace iteration (Halko, Martinsson and
Tropp, 2011), in which each task multiplies its own passages and only the products are aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tallyhouse.llm.corpus import TRAINING_TASKS, sample_by_hash
from tallyhouse.llm.ragged import Ragged, slice_by_size, concat_ranges
from tallyhouse.llm.tasks import Workspace, sum_arrays, split_text_batches
from tallyhouse.llm.text import Texts
from tallyhouse.sources.tables import local_table

STRIDE = 12
PASSAGE_TERMS = 2 * STRIDE

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 512


def extract_terms(texts: Texts) -> Ragged:
    return texts.lower().term_hashes()


class Passages:
    """Overlapping passages of a batch of texts. Terms are vocabulary indices, or -1 if out of vocabulary or padding."""

    def __init__(self, terms: Ragged, vocabulary: pd.Index):
        self.terms = terms.with_values(
            vocabulary.get_indexer(terms.values).astype(np.int32)
        )
        n_halves = np.where(
            terms.sizes > 0, np.maximum(-(-terms.sizes // STRIDE), 2), 0
        )
        n_passages = np.maximum(n_halves - 1, 0)
        self._halves = self.terms.padded(
            np.int32(-1), after=n_halves * STRIDE - terms.sizes
        ).values.reshape(-1, STRIDE)
        self._first_half = concat_ranges(np.cumsum(n_halves) - n_halves, n_passages)
        # For each passage, the index of its text and its term offset within that text.
        self.text = np.repeat(np.arange(len(terms)), n_passages)
        self.start = STRIDE * concat_ranges(0, n_passages)

    def __len__(self) -> int:
        return len(self.text)

    def rows(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        first_half = self._first_half[indices]
        return np.hstack([self._halves[first_half], self._halves[first_half + 1]])

    def holding(self, text_idx: int, term_offset: int) -> int:
        """Return the index of the text's last passage that starts at or before ``term_offset``."""
        start, stop = np.searchsorted(self.text, [text_idx, text_idx + 1])
        return min(start + term_offset // STRIDE, stop - 1)

    def project(self, term_vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the sum of each passage's term vectors, in batches. The last term vector must be zero."""
        for chunk in slice_by_size(np.ones(len(self)), _PASSAGE_BATCH_SIZE):
            first_half = self._first_half[chunk]
            columns = iter(self._halves[first_half[0] : first_half[-1] + 2].T)
            sums = term_vectors.take(next(columns), axis=0)
            for column in columns:
                sums += term_vectors.take(column, axis=0)
            yield chunk, (sums[:-1] + sums[1:])[first_half - first_half[0]]


@dataclass(frozen=True)
class LatentIndex:
    vocabulary: pd.Index
    # Both arrays have one entry per term, plus a trailing zero entry for index -1.
    idf: np.ndarray
    term_vectors: np.ndarray
    queries: Passages
    # One unit-length column per query passage.
    query_vectors: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, queries: list[str], rank: int, max_samples: int
    ) -> "LatentIndex":
        """Fit the latent space on the queries and at most ``max_samples`` rows of the ``text`` column."""
        query_terms = extract_terms(Texts(pa.array(queries, pa.string())))
        vocabulary = pd.Index(np.unique(query_terms.values))
        query_passages = Passages(query_terms, vocabulary)
        idf = _compute_idf(corpus.select("text"), vocabulary)

        with Workspace(corpus.sparkSession) as workspace:
            sample_df = sample_by_hash(corpus, max_samples).select(
                "text", lit(False).alias("is_query")
            )
            query_df = local_table(
                corpus.sparkSession,
                [(text, True) for text in queries],
                sample_df.schema,
            )
            training_df = workspace.store(
                sample_df.union(query_df).repartition(TRAINING_TASKS)
            )
            n_chars = dict(
                training_df.groupBy("is_query").agg(F.sum(length("text"))).collect()
            )
            weight = when(col("is_query"), 1.0).otherwise(
                min(1.0, n_chars[True] / (n_chars.get(False) or 1))
            )
            basis = compute_right_singular_vectors(
                training_df.withColumn("weight", weight), vocabulary, idf, rank
            )

        term_vectors = _pad_term_vectors(basis) * idf[:, None]
        vectors = np.vstack(
            [batch for _, batch in query_passages.project(term_vectors)]
        )
        return cls(
            vocabulary,
            idf,
            term_vectors,
            query_passages,
            np.ascontiguousarray(_normalize_rows(vectors).T),
        )

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (passage index, query passage index, cosine similarity) at or above ``min_cosine``."""
        for chunk, vectors in passages.project(self.term_vectors):
            similarities = _normalize_rows(vectors) @ self.query_vectors
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(similarities >= min_cosine), len(self.queries)
            )
            yield chunk.start + passage_idx, query_idx, similarities[
                passage_idx, query_idx
            ]

    def cosine(self, passages: Passages, passage_idx: int, query_idx: int) -> float:
        vectors = self.term_vectors[passages.rows(np.array([passage_idx]))].sum(axis=1)
        return float(_normalize_rows(vectors)[0] @ self.query_vectors[:, query_idx])


def compute_right_singular_vectors(
    df: DataFrame, vocabulary: pd.Index, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Return the top right singular vectors of the passage matrix, scaling each passage to norm ``sqrt(weight)``."""

    def multiply_by_gram_matrix(directions: np.ndarray) -> np.ndarray:
        return sum_arrays(
            df,
            partial(
                _compute_gram_products, vocabulary, idf, _pad_term_vectors(directions)
            ),
            directions.shape,
        )

    subspace_dim = min(rank + _OVERSAMPLING, len(vocabulary))
    directions = np.random.default_rng(0).standard_normal(
        (len(vocabulary), subspace_dim)
    )
    for _ in range(_POWER_ITERATIONS):
        directions = np.linalg.qr(multiply_by_gram_matrix(directions)).Q
    _, rotation = np.linalg.eigh(directions.T @ multiply_by_gram_matrix(directions))
    return directions @ rotation[:, ::-1][:, :rank]


def _compute_gram_products(
    vocabulary: pd.Index,
    idf: np.ndarray,
    directions: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    product = np.zeros(directions.shape)
    for batch, texts in split_text_batches(batches):
        passages = Passages(extract_terms(texts), vocabulary)
        for chunk in slice_by_size(np.ones(len(passages)), _PASSAGE_BATCH_SIZE):
            terms, columns = np.unique(passages.rows(chunk), return_inverse=True)
            matrix = np.zeros((chunk.stop - chunk.start, len(terms)), np.float32)
            np.add.at(matrix, (np.arange(len(matrix))[:, None], columns), 1)
            weights = (
                batch["weight"]
                .to_numpy()[passages.text[chunk], None]
                .astype(np.float32)
            )
            matrix = _normalize_rows(matrix * idf[terms])
            product[terms] += matrix.T @ (weights * (matrix @ directions[terms]))
    yield product[:-1]


def _compute_idf(corpus: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in split_text_batches(batches):
            rows = np.sort(Passages(extract_terms(texts), vocabulary).rows(), axis=1)
            distinct = rows[np.diff(rows, axis=1, prepend=np.int32(-1)) > 0]
            yield np.append(np.bincount(distinct, minlength=len(vocabulary)), len(rows))

    *doc_freqs, n_passages = sum_arrays(corpus, count_passages, (len(vocabulary) + 1,))
    return np.append(
        np.log(1 + (n_passages + 1) / (np.array(doc_freqs) + 1)), 0
    ).astype(np.float32)


def _pad_term_vectors(term_vectors: np.ndarray) -> np.ndarray:
    return np.pad(term_vectors, [(0, 1), (0, 0)]).astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-20))[:, None]
    )
