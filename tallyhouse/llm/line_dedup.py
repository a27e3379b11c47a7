"""Deduplicate blocks of lines across documents by pairwise alignment, keeping the earliest occurrence.

1. Trim and hash each line. From each non-blank line, take the shortest block that meets the minimum length, both
   forwards and backwards. These *seeds* cover every non-blank line of any longer block.
2. Map each shared seed to the earliest document that contains the whole seed, regardless of how many contain it or
   where its individual lines first appeared. The number of pairs per seed is therefore linear, not quadratic.
3. Align the line hashes of each pair with patience diff, then search the unmatched lines for moved blocks.
4. Remove common blocks that meet the minimum length from the later document, including their blank lines. Also remove
   the shared seeds, which an alignment may split where lines repeat. Only documents with lines to remove are shuffled.

"Earlier" means a smaller ``doc_id``, so the first occurrence of a line is always kept. Null and empty texts, and rows
with a null id, pass through unchanged. Rows that share an id are not deduplicated against each other, and each is
cleaned based on its own text. Long texts are aligned without truncation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.lookups import nest_document_columns, sparse_join
from tallyhouse.llm.patience import find_common_blocks, find_moved_blocks
from tallyhouse.llm.ragged import Ragged, slice_by_size, concat_ranges, splitmix64
from tallyhouse.llm.tasks import Columns, Workspace, map_partitions, store
from tallyhouse.operators.joins import lookup_join

_SEED_SCHEMA = "doc_id long, text_hash long, seed long, start int, stop int"
_LINE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class OverlapConfig:
    # Shorter blocks may match by chance, so they are kept unless they span both documents entirely.
    min_block_chars: int = 40


def remove_shared_blocks(
    documents: DataFrame, rules: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_removed_lines`` and ``kept``.

    ``kept`` is false if lines were removed and only whitespace remains.
    """
    cleaned = _strip_shared_lines(documents.select("doc_id", "text"), rules)
    n_lines = (
        coalesce(array_size(_split_lines("document.text")), lit(0))
        .cast("long")
        .alias("n_lines")
    )
    n_removed = (
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines")
    )
    return cleaned.select("doc_id", "text", n_lines, n_removed, "kept")


def deduplicate_blocks(
    documents: DataFrame, rules: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that ``remove_shared_blocks`` keeps, with their cleaned text and all other columns."""
    retained = _strip_shared_lines(documents, rules).where("kept")
    return retained.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def find_shared_blocks(
    documents: DataFrame, rules: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the zero-based ``removed`` line numbers for each affected text."""
    with Workspace(documents.sparkSession) as workspace:
        line_hashes = workspace.store(
            _hash_lines(documents).dropDuplicates(["doc_id", "text_hash"])
        )
        seeds = workspace.store(_find_duplicate_seeds(line_hashes, rules))
        pairs = seeds.select("doc_id", "text_hash", "source_id").distinct()
        sources = line_hashes.select(
            col("doc_id").alias("source_id"), col("lines").alias("source_lines")
        )
        joined = lookup_join(
            lookup_join(pairs, sources, ["source_id"]),
            line_hashes,
            ["doc_id", "text_hash"],
        )
        aligned = map_partitions(
            joined,
            partial(_align_batches, rules),
            "doc_id long, text_hash long, removed array<int>",
        )
        seed_lines = seeds.selectExpr(
            "doc_id", "text_hash", "sequence(start, stop - 1) AS removed"
        )
        lines = aligned.union(seed_lines).select(
            "doc_id", "text_hash", explode("removed").alias("line")
        )
        return store(
            lines.groupBy("doc_id", "text_hash").agg(
                collect_set("line").alias("removed")
            )
        )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n", -1)


def _hash_lines(documents: DataFrame) -> DataFrame:
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    trimmed = transform(
        _split_lines("text"), lambda line: btrim(line, lit(" \t\v\f\r"))
    )
    lines_df = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), trimmed.alias("lines")
    )
    return lines_df.selectExpr(
        "doc_id",
        "text_hash",
        "transform(lines, line -> xxhash64(line)) AS lines",
        "transform(lines, line -> length(line)) AS lengths",
    )


def _find_duplicate_seeds(line_hashes: DataFrame, rules: OverlapConfig) -> DataFrame:
    """Return the seeds that also occur in an earlier document, with the earliest such document as ``source_id``."""
    seeds = map_partitions(line_hashes, partial(_hash_seeds, rules), _SEED_SCHEMA)
    id_ranges = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_seeds = id_ranges.where("source_id < last_id").drop("last_id")
    return (
        lookup_join(seeds, shared_seeds, ["seed"])
        .where("source_id < doc_id")
        .drop("seed")
    )


def _hash_seeds(
    rules: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        lines, lengths = (
            Ragged.from_lists(batch[name]) for name in ("lines", "lengths")
        )
        text_idx, starts, stops = _find_seed_spans(
            lengths, max(rules.min_block_chars, 1)
        )
        for chunk in slice_by_size(stops - starts, _LINE_BATCH_SIZE):
            row_idx = text_idx[chunk]
            sizes = stops[chunk] - starts[chunk]
            blocks = Ragged.of_sizes(
                lines.values[concat_ranges(starts[chunk], sizes)].view(np.uint64), sizes
            )
            positional_hashes = splitmix64(
                blocks.values ^ splitmix64(blocks.places.view(np.uint64))
            )
            hashes = blocks.total(positional_hashes.view(np.int64))
            offsets = starts[chunk] - lines.bounds[row_idx]
            yield batch["doc_id"].take(row_idx), batch["text_hash"].take(
                row_idx
            ), hashes, offsets, offsets + sizes


def _find_seed_spans(
    lengths: Ragged, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's text index and its start and stop offsets in the flattened line array.

    Each non-blank text is also a seed in its entirety, so exact duplicates are matched regardless of length.
    """
    char_offsets = np.concatenate([[0], np.cumsum(lengths.values, dtype=np.int64)])
    nonblank = np.flatnonzero(lengths.values)
    text_idx = np.flatnonzero(np.diff(char_offsets[lengths.bounds]))
    short = nonblank[lengths.values[nonblank] < min_chars]
    forward = (
        lengths.owners[nonblank],
        nonblank,
        np.searchsorted(char_offsets, char_offsets[nonblank] + min_chars),
    )
    backward = (
        lengths.owners[short],
        np.searchsorted(char_offsets, char_offsets[short + 1] - min_chars, "right") - 1,
        short + 1,
    )
    full_text = text_idx, lengths.bounds[text_idx], lengths.bounds[text_idx + 1]
    seed_text_idx, starts, stops = map(
        np.concatenate, zip(forward, backward, full_text)
    )
    in_bounds = (starts >= lengths.bounds[seed_text_idx]) & (
        stops <= lengths.bounds[seed_text_idx + 1]
    )
    return seed_text_idx[in_bounds], starts[in_bounds], stops[in_bounds]


def _align_batches(
    rules: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pairs = zip(
            *(
                Ragged.from_lists(batch[name])
                for name in ("source_lines", "lines", "lengths")
            )
        )
        removed = [
            _find_duplicate_lines(rules, *map(np.ndarray.tolist, pair))
            for pair in pairs
        ]
        yield batch["doc_id"], batch["text_hash"], removed


def _find_duplicate_lines(
    rules: OverlapConfig, source: list[int], target: list[int], lengths: list[int]
) -> list[int]:
    def drop_short_blocks(blocks: list[range]) -> list[range]:
        return [
            block
            for block in blocks
            if sum(lengths[block.start : block.stop]) >= rules.min_block_chars
        ]

    if source == target:
        return list(range(len(target)))
    aligned = drop_short_blocks(find_common_blocks(source, target))
    return [
        line
        for block in aligned
        + drop_short_blocks(find_moved_blocks(source, target, aligned))
        for line in block
    ]


def _strip_shared_lines(documents: DataFrame, rules: OverlapConfig) -> DataFrame:
    df = nest_document_columns(documents, text_hash=xxhash64(sanitize_text()))
    df = sparse_join(df, find_shared_blocks(documents, rules), ["doc_id", "text_hash"])

    def join_remaining_lines(lines: Column) -> Column:
        retained_idx = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
        return array_join(transform(retained_idx, lambda i: lines[i]), "\n")

    # Transforming a single-element array binds the lines to a lambda variable, so the text is split only once.
    cleaned_text = transform(
        array(_split_lines("document.text")), join_remaining_lines
    )[0]
    is_unchanged = col("removed").isNull()
    df = df.withColumn(
        "text", when(is_unchanged, col("document.text")).otherwise(cleaned_text)
    )
    return df.withColumn("kept", is_unchanged | col("text").rlike(r"\S"))
