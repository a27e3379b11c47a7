"""Vectorized extraction and hashing of words, lines and characters in a text batch, without per-token Python objects.

A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
A *term* is a sequence of letters, combining marks and digits. Both are identified by a 64-bit hash of their bytes.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import Ragged, concat_ranges, splitmix64

# Character class bit flags.
LETTER = 1
CAPITAL = 2
MARK = 4
DIGIT = 8
PUNCTUATION = 16
TERM_CHAR_MASK = LETTER | MARK | DIGIT

# Sentinel hashes that mark the start and end of a text.
TEXT_START, TEXT_END = splitmix64(np.array([1, 2], np.uint64))

_LINE_FEED = ord("\n")
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@cache
def character_flags() -> np.ndarray:
    """Return a lookup table of character class flags, indexed by code point."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = Ragged.of_sizes(encoded, widths).to_binary().cast(pa.string())
    printable = np.flatnonzero(pc.utf8_is_printable(characters))
    characters = characters.take(printable)
    flags = np.zeros(len(code_points), np.uint8)
    patterns = {
        LETTER: r"\pL",
        CAPITAL: r"\p{Lu}",
        MARK: r"\pM",
        DIGIT: r"\pN",
        PUNCTUATION: r"[\pP\pS]",
    }
    for flag, pattern in patterns.items():
        flags[
            printable[np.asarray(pc.match_substring_regex(characters, pattern))]
        ] |= flag
    return flags


def build_byte_lookup(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode("ascii")))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. ``starts`` has one row of offsets per text."""

    starts: Ragged
    lengths: np.ndarray

    def cut_to(self, max_length: int) -> "Spans":
        return Spans(self.starts, np.minimum(self.lengths, max_length))


class Texts:
    """A batch of texts as UTF-8 bytes, each terminated by a line feed. Nulls are treated as empty strings."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.string()).fill_null("")
        self.bytes = Ragged.from_binary(
            pc.binary_join_element_wise(self.strings, "", "\n"), "u1"
        )

    def __len__(self) -> int:
        return len(self.strings)

    def lower_ascii(self) -> "Texts":
        return Texts(pc.ascii_lower(self.strings))

    def lower(self) -> "Texts":
        return Texts(pc.utf8_lower(self.strings))

    def in_word(self) -> np.ndarray:
        data = self.bytes.values
        return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))

    def in_term(self) -> np.ndarray:
        data = self.bytes.values
        lowercase = data | 0x20
        mask = (lowercase >= ord("a")) & (lowercase <= ord("z")) | (
            data >= ord("0")
        ) & (data <= ord("9"))
        starts, widths, code_points = self._wide_characters()
        is_term_char = character_flags()[code_points] & TERM_CHAR_MASK > 0
        mask[concat_ranges(starts[is_term_char], widths[is_term_char])] = True
        return mask

    def words(self) -> Spans:
        return self._stretches(self.in_word())

    def terms(self) -> Spans:
        return self._stretches(self.in_term())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.bytes.values == _LINE_FEED)
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def word_hashes(self) -> Ragged:
        return self.hashes(self.words())

    def term_hashes(self) -> Ragged:
        return self.hashes(self.terms())

    def characters(self) -> Ragged:
        """Return the code points of each text, including its trailing line feed."""
        code_points = self.bytes.values.astype(np.uint32)
        starts, widths, multibyte_code_points = self._wide_characters()
        code_points[starts] = multibyte_code_points
        continuation_counts = np.concatenate([[0], np.cumsum(widths - 1)])[
            np.searchsorted(starts, self.bytes.bounds)
        ]
        return Ragged(
            code_points[self.starts_character()],
            self.bytes.bounds - continuation_counts,
        )

    def starts_character(self) -> np.ndarray:
        return self.bytes.values & 0xC0 != 0x80

    def hashes(self, spans: Spans) -> Ragged:
        """Hash all bytes of each span, reading them in 8-byte blocks."""
        data = np.concatenate([self.bytes.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = spans.starts.values
        lengths = spans.lengths

        sums = splitmix64(
            uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = (
            uint64_view[starts[span_ids] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        block_hashes = splitmix64(blocks ^ splitmix64(offsets.view(np.uint64)))
        sums[long_spans] += np.add.reduceat(
            block_hashes, np.cumsum(n_extra_blocks) - n_extra_blocks
        )
        return spans.starts.with_values(splitmix64(sums + lengths.view(np.uint64)))

    def _stretches(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[::2].copy(), edges[1::2])

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            Ragged(starts, np.searchsorted(starts, self.bytes.bounds)), ends - starts
        )

    def _wide_characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte offset, byte width and code point of each non-ASCII character."""
        data = self.bytes.values
        starts = np.flatnonzero(data >= 0xC0)
        code_points = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return (
            starts,
            2 + np.searchsorted([0x800, 0x10000], code_points, "right"),
            code_points,
        )
