"""Test the vectorized text operations against plain Python string handling."""

import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.ragged import Ragged, slice_by_size
from tallyhouse.llm.text import Spans, Texts
from tests.llm.corpus import words_of

ALPHABET = "aAb9 .\n\t\r\x00\xa0é漢\N{GRINNING FACE}\N{COMBINING ACUTE ACCENT}’"
TEXT_BATCH_STRATEGY = st.lists(st.none() | st.text(ALPHABET, max_size=60), max_size=6)
SEQUENCES_STRATEGY = st.lists(st.lists(st.integers(0, 3), max_size=7), max_size=5)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def decode_spans(texts: Texts, spans: Spans) -> list[list[str]]:
    content = texts.bytes.values.tobytes()
    lengths = spans.starts.with_values(spans.lengths)
    return [
        [content[start : start + length].decode() for start, length in zip(*row)]
        for row in zip(spans.starts, lengths)
    ]


def create_ragged_array(sequences: list[list[int]]) -> Ragged:
    return Ragged.from_lists(pa.array(sequences, pa.list_(pa.uint64())))


@hypothesis_settings
@given(TEXT_BATCH_STRATEGY)
def test_words_terms_lines_and_characters_match_python_reference(batch):
    texts = Texts(pa.array(["skipped", *batch], pa.string())[1:])
    strings = [text or "" for text in batch]
    char_groups = [
        groupby(text, lambda char: unicodedata.category(char)[0] in "LMN")
        for text in strings
    ]

    assert decode_spans(texts, texts.words()) == list(map(words_of, strings))
    assert decode_spans(texts, texts.terms()) == [
        ["".join(chars) for is_term, chars in groups if is_term]
        for groups in char_groups
    ]
    assert decode_spans(texts, texts.lines()) == [text.split("\n") for text in strings]
    assert ["".join(map(chr, code_points)) for code_points in texts.characters()] == [
        f"{text}\n" for text in strings
    ]


def test_word_hashes_match_if_and_only_if_words_are_equal():
    words = ["a" * n + suffix for n in range(1, 40) for suffix in ("", "\x00", "b")]
    words += [
        "0" * 8 + "1" * 8 + "2" * 8,
        "0" * 8 + "2" * 8 + "1" * 8,
        "1" * 8 + "0" * 8 + "2" * 8,
    ]
    hashes, reversed_hashes = Texts(
        pa.array([" ".join(words), "\t".join(reversed(words))])
    ).word_hashes()
    assert len(set(hashes)) == len(words)
    assert hashes.tolist() == reversed_hashes[::-1].tolist()


@hypothesis_settings
@given(SEQUENCES_STRATEGY, st.integers(1, 3))
def test_ngrams_respect_row_boundaries_and_are_order_sensitive(sequences, n):
    expected = [
        [tuple(row[start : start + n]) for start in range(len(row) - n + 1)]
        for row in sequences
    ]
    ngrams = create_ragged_array(sequences).ngrams(n)
    hash_ngram_pairs = set(
        zip(ngrams.values, (ngram for row in expected for ngram in row))
    )
    assert ngrams.sizes.tolist() == list(map(len, expected))
    assert (
        len(hash_ngram_pairs)
        == len(set(ngrams.values))
        == len({ngram for _, ngram in hash_ngram_pairs})
    )


@hypothesis_settings
@given(SEQUENCES_STRATEGY)
def test_ragged_sums_value_counts_and_padding_apply_per_row(sequences):
    ragged = create_ragged_array(sequences)
    distinct, counts = ragged.tally()
    assert ragged.total(ragged.values.astype(np.int64)).tolist() == list(
        map(sum, sequences)
    )
    assert [
        dict(zip(*row)) for row in zip(distinct, distinct.with_values(counts))
    ] == list(map(Counter, sequences))
    assert ragged.padded(np.uint64(9), 2, 1).to_lists().to_pylist() == [
        [9, 9, *row, 9] for row in sequences
    ]
    assert (
        Ragged.from_binary(ragged.to_binary()[1:], "u8").to_lists().to_pylist()
        == sequences[1:]
    )


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
