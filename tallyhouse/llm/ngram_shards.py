"""Shuffle the n-grams of a corpus so that those with the same context or suffix are co-located in one shard.

A word's *code* is derived from its rank in a bounded vocabulary, or from its hash if it is out of vocabulary, so most
codes are small. N-grams are stored as the columns of an array with one row of codes per word position. They are
partitioned by their *pivot*, the second-to-last word, which is part of every context and every multi-word suffix. If a
pivot is too frequent for one shard, its n-grams are replicated: one copy is partitioned by the last two words, the
other by the last two words of the context. N-grams are shuffled in compressed chunks, because one row per n-gram would
take several times as much disk space and time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.ragged import Ragged, splitmix64
from tallyhouse.llm.tasks import Columns, map_partitions

# Reserved codes for the start of a text and for unseen words. Vocabulary codes begin at FIRST_WORD.
START, UNKNOWN, FIRST_WORD = range(3)

# Each row holds consecutive texts: the id of the first, each text's fold and token count, and their codes.
BLOCK_SCHEMA = "first_text long, folds array<int>, n_tokens array<long>, codes binary"

# Each chunk (cell) holds either training n-grams or query n-grams (``asked``) with their text ids (``texts``).
_CELL_SCHEMA = "shard int, asked boolean, size int, codes binary, texts binary"
PARTIAL_SCORE_SCHEMA = "text_group int, height int, size int, content binary"

# Number of n-grams a task buffers before packing or counting them, and the batch size for query n-grams.
_MAX_BUFFERED_NGRAMS = 2**19
_QUERY_NGRAM_BATCH_SIZE = 2**15
# Number of consecutive texts whose partial scores share chunks, which keeps the text id deltas small.
_TEXTS_PER_GROUP = 64

_OVERFLOW_THRESHOLD = 0xFF0000


@dataclass(frozen=True)
class Pass:
    """One of several passes over the texts. Each pass shuffles the n-grams of a disjoint subset of the pivots."""

    number: int
    of: int

    @classmethod
    def all_of(cls, count: int) -> list["Pass"]:
        if not 1 <= count <= 255:
            raise ValueError(f"There must be 1 to 255 passes, not {count}")
        return [cls(number, count) for number in range(count)]

    def has(self, pivots: np.ndarray) -> np.ndarray:
        low_bytes = pivots.astype(np.uint8)
        return low_bytes - low_bytes // self.of * self.of == self.number


@dataclass(frozen=True)
class Shard:
    """A shard's training n-grams (``learned``) and its query n-grams with their text ids (``asked``).

    ``learned`` must be consumed before ``asked``.
    """

    fold: int
    # Whether the shard holds the replicas of frequent-pivot n-grams, which are partitioned by context.
    by_context: bool
    learned: Iterator[np.ndarray]
    asked: Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Sharding:
    # Number of words per n-gram, at least two.
    width: int
    folds: int
    shards_per_fold: int
    # Pivots with a code below this threshold are treated as frequent.
    frequent: int

    def block(self, first_text_id: int, fold_ids: np.ndarray, codes: Ragged) -> Columns:
        payload = pack_integers(codes.padded(START, before=self.width - 1).values)
        return [first_text_id], [fold_ids.tolist()], [codes.sizes.tolist()], [payload]

    def tasks(self, current_pass: Pass) -> int:
        return self._shards_in(current_pass) * self.folds

    def map(
        self,
        train_blocks: DataFrame,
        asked: DataFrame | None,
        current_pass: Pass,
        compute: Callable[[Shard], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle one pass of the training and query (``asked``) blocks, and apply ``compute`` to each shard.

        ``compute`` yields the result columns. A training text is sent to every fold except its own, unless there is
        only one fold. N-grams are not replicated when ``asked`` is None.
        """
        chunks = self._cells(
            train_blocks, current_pass, asked=False, twice=asked is not None
        )
        if asked is not None:
            chunks = chunks.union(
                self._cells(asked, current_pass, asked=True, twice=True)
            )

        def decode_ngrams(chunks: list[dict]) -> np.ndarray:
            return np.hstack(
                [
                    unpack_integers(chunk["codes"], (self.width, chunk["size"]))
                    for chunk in chunks
                ]
            )

        def decode_queries(chunks: list[dict]) -> tuple[np.ndarray, np.ndarray]:
            return decode_ngrams(chunks), np.hstack(
                [
                    unpack_integers(chunk["texts"], (chunk["size"],)).cumsum()
                    for chunk in chunks
                ]
            )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_id, shard_chunks in groupby(
                _iter_rows(batches), lambda chunk: chunk["shard"]
            ):
                groups = groupby(shard_chunks, lambda chunk: chunk["asked"])
                is_query, first = next(groups)
                training, queries = (
                    ((), first)
                    if is_query
                    else (first, (chunk for _, group in groups for chunk in group))
                )
                training = map(
                    decode_ngrams, _batch_by_size(training, _MAX_BUFFERED_NGRAMS)
                )
                queries = map(
                    decode_queries, _batch_by_size(queries, _QUERY_NGRAM_BATCH_SIZE)
                )
                yield from compute(
                    Shard(
                        shard_id // 2 % self.folds, shard_id % 2 == 1, training, queries
                    )
                )

        partitioned = chunks.repartition(
            self.tasks(current_pass), "shard"
        ).sortWithinPartitions("shard", "asked")
        return map_partitions(partitioned, process_partition, schema)

    def _shards_in(self, current_pass: Pass) -> int:
        return -(-self.shards_per_fold // current_pass.of)

    def _cells(
        self, blocks: DataFrame, current_pass: Pass, asked: bool, twice: bool
    ) -> DataFrame:
        fold_offsets = [0] if asked else range(1, max(self.folds, 2))

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            assignments = (
                part
                for block in _iter_rows(batches)
                for part in self._deal(block, current_pass, fold_offsets, twice)
            )
            for parts in _batch_by_size(assignments, _MAX_BUFFERED_NGRAMS):
                shard_ids, ngrams, text_ids = map(
                    np.hstack, zip(*(part["arrays"] for part in parts))
                )
                unique_shard_ids, shard_indices = _group_indices(shard_ids)
                codes = [
                    pack_integers(ngrams.take(indices, axis=1))
                    for indices in shard_indices
                ]
                deltas = [
                    (
                        pack_integers(
                            np.diff(text_ids[indices], prepend=0).view(np.uint64)
                        )
                        if asked
                        else None
                    )
                    for indices in shard_indices
                ]
                yield unique_shard_ids, np.full(
                    len(shard_indices), asked
                ), shard_indices.sizes, codes, deltas

        return map_partitions(
            blocks.select("first_text", "folds", "n_tokens", "codes"),
            encode_partition,
            _CELL_SCHEMA,
        )

    def _deal(
        self, block: dict, current_pass: Pass, fold_offsets: Iterable[int], twice: bool
    ) -> Iterator[dict]:
        """Yield the shard id, word codes and text id of each n-gram in this pass."""
        fold_ids = np.array(block["folds"])
        sizes = np.array(block["n_tokens"]) + self.width - 1
        codes = Ragged.of_sizes(unpack_integers(block["codes"], (sizes.sum(),)), sizes)
        pivot_mask = current_pass.has(codes.values)
        pivot_mask[codes.bounds[1:] - 1] = False
        pivot_mask[codes.bounds[:-1, None] + np.arange(self.width - 2)] = False
        pivot_indices = np.flatnonzero(pivot_mask)
        text_indices = Ragged(
            pivot_indices, np.searchsorted(pivot_indices, codes.bounds)
        ).owners
        ngrams = codes.values.take(
            pivot_indices + np.arange(2 - self.width, 2)[:, None]
        )

        is_frequent = ngrams[-2] < self.frequent
        replicas = [
            (
                np.where(is_frequent, hash_ngrams(ngrams[-2:]), ngrams[-2]),
                ngrams,
                text_indices,
            )
        ]
        if twice and self.width > 2:
            to_replicate = np.flatnonzero(is_frequent & (ngrams[-2] != UNKNOWN))
            replicas.append(
                (
                    hash_ngrams(ngrams[-3:-1, to_replicate]),
                    ngrams[:, to_replicate],
                    text_indices[to_replicate],
                )
            )
        for by_context, (keys, replica_ngrams, replica_text_indices) in enumerate(
            replicas
        ):
            buckets = (
                (splitmix64(keys) >> 32) * self._shards_in(current_pass) >> 32
            ).view(np.int64)
            for offset in fold_offsets:
                shard_ids = (
                    2
                    * (
                        buckets * self.folds
                        + ((fold_ids + offset) % self.folds)[replica_text_indices]
                    )
                    + by_context
                )
                yield {
                    "size": len(shard_ids),
                    "arrays": (
                        shard_ids,
                        replica_ngrams,
                        block["first_text"] + replica_text_indices,
                    ),
                }


def serialize_partial_scores(
    scores: Iterable[np.ndarray], n_groups: int
) -> Iterator[Columns]:
    """Serialize partial scores into compressed chunks for the shuffle back to their texts.

    Each input is an int64 array with one column per partial score and the text ids in its first row.
    """
    for parts in _batch_by_size(
        ({"size": part.shape[1], "answers": part} for part in scores),
        _MAX_BUFFERED_NGRAMS,
    ):
        buffered = np.hstack([part["answers"] for part in parts])
        group_ids, group_indices = _group_indices(
            (
                splitmix64(buffered[0].view(np.uint64) // _TEXTS_PER_GROUP) % n_groups
            ).view(np.int64)
        )
        payloads = []
        for indices in group_indices:
            group_scores = buffered.take(indices, axis=1)
            group_scores[0] = np.diff(group_scores[0], prepend=0)
            payloads.append(pa.compress(group_scores, "zstd", asbytes=True))
        yield group_ids, np.full(
            len(group_indices), len(buffered)
        ), group_indices.sizes, payloads


def map_partial_scores(
    chunks: DataFrame,
    n_groups: int,
    compute: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle partial scores by text group and call ``compute`` with the rows of each group's full score array."""

    def decode_scores(chunk: dict) -> np.ndarray:
        decompressed = pa.decompress(
            chunk["content"], 8 * chunk["height"] * chunk["size"], "zstd"
        )
        scores = np.frombuffer(decompressed, np.int64).reshape(chunk["height"], -1)
        return np.vstack([scores[0].cumsum(), scores[1:]])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group_chunks in groupby(
            _iter_rows(batches), lambda chunk: chunk["text_group"]
        ):
            yield from compute(
                *np.hstack([decode_scores(chunk) for chunk in group_chunks])
            )

    partitioned = chunks.repartition(n_groups, "text_group").sortWithinPartitions(
        "text_group"
    )
    return map_partitions(partitioned, process_partition, schema)


def encode_words(hashes: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    ranks = vocabulary.get_indexer(hashes.view(np.int64))
    return np.where(ranks >= 0, (ranks + FIRST_WORD).view(np.uint64), hashes | 1 << 63)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, codes: splitmix64(acc) ^ codes, ngrams)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress each of the three low byte planes separately, then append the overflowing values at full width."""
    clipped = np.minimum(values, _OVERFLOW_THRESHOLD).astype("<u4").ravel()
    planes = [
        pa.compress((clipped >> shift).astype(np.uint8), "zstd", asbytes=True)
        for shift in (0, 8, 16)
    ]
    return b"".join(
        [
            np.array([len(plane) for plane in planes], "<u4"),
            *planes,
            values[values >= _OVERFLOW_THRESHOLD],
        ]
    )


def unpack_integers(payload: bytes, shape: tuple[int, ...]) -> np.ndarray:
    clipped = np.zeros(np.prod(shape), np.uint32)
    remaining = memoryview(payload)[12:]
    for shift, length in zip((0, 8, 16), np.frombuffer(payload, "<u4", 3).tolist()):
        clipped |= (
            np.frombuffer(
                pa.decompress(remaining[:length], len(clipped), "zstd"), np.uint8
            ).astype(np.uint32)
            << shift
        )
        remaining = remaining[length:]
    values = clipped.astype(np.uint64)
    values[clipped == _OVERFLOW_THRESHOLD] = np.frombuffer(remaining, np.uint64)
    return values.reshape(shape)


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct keys and, for each one, its indices in ascending order."""
    counts = np.bincount(keys)
    unique_keys = np.flatnonzero(counts)
    order = np.argsort(keys.astype(np.min_scalar_type(len(counts))), kind="stable")
    return unique_keys, Ragged.of_sizes(order, counts[unique_keys])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_by_size(items: Iterable[dict], min_size: int) -> Iterator[list[dict]]:
    """Batch consecutive items, flushing once their total ``size`` reaches ``min_size`` or the input ends."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += item["size"]
        if size >= min_size:
            yield batch
            batch, size = [], 0
    if size:
        yield batch
