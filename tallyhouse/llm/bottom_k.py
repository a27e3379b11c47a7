"""Bottom-k sketches of shingle sets, used to estimate and bound the Jaccard similarity of two documents.

A sketch holds the ``k`` smallest values of one hash function over a set. The union sketch, i.e. the ``k`` smallest
values across two sketches, is a uniform sample of the union of the sets. The fraction of it that is present in both
sets estimates their similarity (Broder, 1997).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    array_union,
    ceil,
    floor,
    greatest,
    least,
    lit,
    sort_array,
)

from tallyhouse.llm.ragged import Ragged, slice_by_size, concat_ranges, splitmix64
from tallyhouse.llm.tasks import Columns, split_text_batches
from tallyhouse.llm.text import TEXT_END, Texts

SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>, parities binary"
SCREENED_SCHEMA = "a long, b long, unfinished_value long"

_PARITY_BITS = 512
_PAIR_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    # False negative probability of the union sketch for a pair exactly at the threshold. It is 0 for short documents.
    miss_chance: float = 1e-8

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.least_matches < 1
        ):
            raise ValueError(f"Sketches of this size cannot find such pairs: {self}")

    @cached_property
    def least_matches(self) -> int:
        """Minimum matches in a full union sketch of near duplicates, except with probability ``miss_chance``."""
        k = self.sketch_size
        p = Fraction(self.min_percent, 100)
        binomial_pmf = (
            comb(k, count) * p**count * (1 - p) ** (k - count) for count in range(k + 1)
        )
        return next(
            count
            for count, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > self.miss_chance
        )

    def least_shared_values(self, n_shingles: Column) -> Column:
        """Return the minimum sketch overlap between a set of size ``n_shingles`` and any near duplicate."""
        small_union_bound = ceil(n_shingles * self.min_percent / 100)
        max_differences = floor(
            n_shingles * (100 - self.min_percent) / self.min_percent
        )
        large_union_bound = greatest(
            lit(self.least_matches), self.sketch_size - max_differences
        )
        return least(small_union_bound, large_union_bound).cast("int")

    def allows(
        self, n_differences: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their symmetric difference and summed sizes."""
        return n_differences * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def estimate_passes(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``sketch`` and ``n_shingles`` pass the union sketch candidate filter."""
        union_sketch = F.slice(
            sort_array(array_union(left.sketch, right.sketch)), 1, self.sketch_size
        )
        n_differences = array_size(
            array_except(union_sketch, array_intersect(left.sketch, right.sketch))
        )
        has_enough_matches = n_differences <= self.sketch_size - self.least_matches
        return has_enough_matches & self.allows(
            n_differences, left.n_shingles + right.n_shingles
        )

    def shingle_sets(self, texts: Texts) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. Short non-empty texts are padded to one shingle."""
        words = texts.lower_ascii().word_hashes()
        pad_sizes = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        shingles = words.padded(TEXT_END, after=pad_sizes).ngrams(self.shingle_words)
        return shingles.with_values(
            splitmix64(shingles.values).view(np.int64)
        ).distinct()

    def sketch(self, texts: Texts) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. Equal digests indicate identical shingle sets."""
        sets = self.shingle_sets(texts)
        sketches = sets.where(sets.places < self.sketch_size)
        parities = np.hstack(
            [_build_parity_bitmaps(sets), _build_parity_bitmaps(sketches)]
        )
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            sets.sizes,
            digests,
            sketches.to_lists(),
            [row.tobytes() for row in parities],
        )

    def screen(
        self, max_candidates: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield new candidate pairs between two blocks, ``ours`` and ``theirs``, of the posting list for ``value``.

        If a document has more than ``max_candidates`` candidates in the other block, only the closest are returned,
        and a row with a null pair marks the posting list as unfinished.
        """
        for batch in batches:
            left = _PostingBlocks(batch["ours"])
            right = _PostingBlocks(batch["theirs"])
            row_idx = left.ids.owners
            pair_counts = right.ids.sizes[row_idx]
            for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
                l_idx = np.repeat(
                    np.arange(chunk.start, chunk.stop), pair_counts[chunk]
                )
                r_idx = concat_ranges(
                    right.ids.bounds[row_idx[chunk]], pair_counts[chunk]
                )
                # Skip pairs with the same next-rarer value, since they also co-occur in that value's posting list.
                mask = (left.component[l_idx] != right.component[r_idx]) & (
                    left.rarer[l_idx] != right.rarer[r_idx]
                )
                left_size = left.n_shingles[l_idx]
                right_size = right.n_shingles[r_idx]
                mask &= self.allows(abs(left_size - right_size), left_size + right_size)
                l_idx, r_idx = l_idx[mask], r_idx[mask]

                differing_bits = np.bitwise_count(
                    left.parities[l_idx] ^ right.parities[r_idx]
                )
                set_dist, sketch_dist = differing_bits.sum(axis=2, dtype=np.int64).T
                candidates = self.allows(
                    set_dist, left.n_shingles[l_idx] + right.n_shingles[r_idx]
                )
                candidates = np.flatnonzero(
                    candidates
                    & (sketch_dist <= 2 * (self.sketch_size - self.least_matches))
                )
                candidates = candidates[
                    np.lexsort((sketch_dist[candidates], l_idx[candidates]))
                ]
                rank = np.arange(len(candidates)) - np.searchsorted(
                    l_idx[candidates], l_idx[candidates]
                )
                top_k = candidates[rank < max_candidates]
                deferred = candidates[rank >= max_candidates]
                pairs = np.unique(
                    np.sort(
                        [left.ids.values[l_idx[top_k]], right.ids.values[r_idx[top_k]]],
                        0,
                    ),
                    axis=1,
                )
                yield *pairs, pa.nulls(pairs.shape[1])
                unfinished = batch["value"].take(np.unique(row_idx[l_idx[deferred]]))
                yield pa.nulls(len(unfinished)), pa.nulls(len(unfinished)), unfinished

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the ``(a, b)`` pairs whose ``text`` and ``other_text`` meet the threshold on full shingle sets."""
        for batch, texts in split_text_batches(batches):
            left, right = self.shingle_sets(texts), self.shingle_sets(
                Texts(batch["other_text"])
            )
            n_differences = [
                len(np.setxor1d(*sets, assume_unique=True)) for sets in zip(left, right)
            ]
            is_match = self.allows(np.array(n_differences), left.sizes + right.sizes)
            yield batch["a"].filter(is_match), batch["b"].filter(is_match)


def _build_parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Build bitmaps with one bit flip per value, so Hamming distance lower-bounds the symmetric difference size."""
    bit_indices = sets.owners * _PARITY_BITS + (sets.values & (_PARITY_BITS - 1))
    flip_counts = np.bincount(bit_indices, minlength=len(sets) * _PARITY_BITS).reshape(
        len(sets), _PARITY_BITS
    )
    return np.packbits(flip_counts & 1, axis=1)


class _PostingBlocks:
    """A column of posting list blocks, flattened into one array per posting field."""

    def __init__(self, blocks: pa.Array):
        postings = blocks.flatten()
        self.ids = Ragged.of_sizes(
            postings.field("doc_id").to_numpy(), blocks.value_lengths().to_numpy()
        )
        self.component = postings.field("component").to_numpy()
        self.rarer = postings.field("rarer").to_numpy()
        self.n_shingles = postings.field("n_shingles").to_numpy()
        self.parities = Ragged.from_binary(
            postings.field("parities"), "u8"
        ).values.reshape(len(postings), 2, -1)
