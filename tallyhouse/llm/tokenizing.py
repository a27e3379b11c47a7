"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.ragged import Ragged, concat_ranges
from tallyhouse.llm.tasks import Columns, map_partitions, split_text_batches
from tallyhouse.llm.text import Texts, build_byte_lookup

# Size limit of each task's word-to-token-ids cache (about 20 MB).
MAX_CACHED_WORDS = 500_000

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = build_byte_lookup(_PUNCTUATION)
# Latin and Cyrillic letters that are classified the same way in every Unicode version.
_ONLY_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žА-я]+")
# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of ``max_tokens``. Only the first may be shorter.

    Each chunk has ``doc_id``, its index (``piece``), its token offset (``start``), ``length``, and ``ids`` packed as
    little-endian unsigned 32-bit integers. ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only needs
    to be readable on the driver. A null or empty text yields one chunk containing only ``eos_id``. All rows are
    processed, including duplicates and rows with a null id.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = CachingEncoder(tokenizer_json)
        for batch, texts in split_text_batches(batches):
            ids = encoder.encode(texts).padded(np.uint32(eos_id), after=1)
            chunk_counts = -(-ids.sizes // max_tokens)
            doc_idx = np.repeat(np.arange(len(ids)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            end = (
                ids.sizes[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
            )
            start = np.maximum(end - max_tokens, 0)
            chunks = Ragged.of_sizes(ids.values.astype("<u4", copy=False), end - start)
            yield batch["doc_id"].take(
                doc_idx
            ), chunk_idx, start, chunks.sizes, chunks.to_binary()

    return map_partitions(
        select_id_and_text(documents),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so is guaranteed not to change the output."""

    def __init__(self, tokenizer_json: str):
        self.word_by_word = _never_merges_across_words(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._forget()

    def encode(self, texts: Texts) -> Ragged:
        if not self.word_by_word:
            return Ragged.from_binary(
                _pack_token_ids(map(self._ids, texts.strings.to_pylist())), "u4"
            )
        words, text_offsets = _split_at_word_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        ids = Ragged.from_binary(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices), "u4"
        )
        return Ragged(ids.values, ids.bounds[text_offsets])

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, tokenizing only cache misses."""
        if len(self._known_words) > MAX_CACHED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._known_words, value_set=unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = _pack_token_ids(
            map(self._word_ids, new_words.to_numpy(zero_copy_only=False))
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        # The old buffers are too small to be reused, but the memory pool would otherwise retain them.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), _pack_token_ids(
            []
        )

    def _word_ids(self, word: str) -> list[int]:
        """Tokenize a word. The pre-tokenizer never splits a run of letters, so those go straight to the BPE model."""
        if _ONLY_LETTERS.fullmatch(word):
            return [
                token.id
                for token in self._merge(
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._ids(word)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())


def _never_merges_across_words(config: dict) -> bool:
    """Check for plain byte-level BPE, whose pre-tokenizer splits wherever ``_split_at_word_boundaries`` does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char.isspace() or char in _PUNCTUATION
            for token in added_tokens
            for char in token["content"]
        )
        and not any(token["content"].isalpha() for token in added_tokens)
    )


def _split_at_word_boundaries(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with the offset of each text's first word.

    Splits before whitespace that follows a letter, digit or ASCII symbol, and before ``_PUNCTUATION`` that follows
    an ASCII term character.
    """
    byte_values = texts.bytes.values
    is_ascii = byte_values < 0x80
    in_term = texts.in_term()
    is_visible = in_term | (is_ascii & (byte_values > ord(" ")))
    is_boundary = np.zeros(len(byte_values), bool)
    is_boundary[1:] = (
        is_visible[:-1] & ~texts.in_word()[1:]
        | (in_term & is_ascii)[:-1] & _IS_PUNCTUATION[byte_values[1:]]
    )
    is_boundary[texts.bytes.bounds[:-1]] = True

    unterminated = Ragged.from_binary(texts.strings, "u1")
    starts = np.flatnonzero(np.delete(is_boundary, texts.bytes.bounds[1:] - 1))
    words = Ragged(unterminated.values, np.append(starts, len(unterminated.values)))
    return words.to_binary().cast(pa.string(), safe=False), np.searchsorted(
        starts, unterminated.bounds
    )
