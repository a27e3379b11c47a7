"""Patience diff (Bram Cohen): align two sequences of lines, anchoring on lines that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of ``later`` that align with consecutive lines of ``earlier``."""
    blocks: list[range] = []
    previous_match = None
    for i, j in align(earlier, later):
        start = blocks.pop().start if previous_match == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous_match = i, j
    return blocks


def find_moved_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable], aligned: Iterable[range]
) -> list[range]:
    """Return the ranges of ``later`` outside ``aligned`` that were moved or duplicated from ``earlier``.

    An alignment misses these because it cannot reorder lines or match a line twice. Blocks are extended in both
    directions, first from the lines that are unique in ``earlier``, then from the first occurrence of the other lines.
    Each line is assigned to at most one block, so the work is linear.
    """
    first_occurrence = {
        earlier[index]: index for index in reversed(range(len(earlier)))
    }
    unmatched = {
        index for index, line in enumerate(later) if line in first_occurrence
    }.difference(*aligned)

    def extend_match(index: int, offset: int, step: int) -> int:
        while (
            index in unmatched
            and 0 <= index + offset < len(earlier)
            and later[index] == earlier[index + offset]
        ):
            unmatched.remove(index)
            index += step
        return index

    blocks = []
    for anchors in (
        (_find_unique_lines(earlier, range(len(earlier))), first_occurrence)
        if unmatched
        else ()
    ):
        for index in sorted(unmatched):
            if index in unmatched and later[index] in anchors:
                offset = anchors[later[index]] - index
                blocks.append(
                    range(
                        extend_match(index - 1, offset, -1) + 1,
                        extend_match(index, offset, 1),
                    )
                )
    return blocks


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, in ascending order on both sides."""
    matches: list[Match] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        while (
            left_range and right_range and left[left_range[0]] == right[right_range[0]]
        ):
            matches.append((left_range[0], right_range[0]))
            left_range, right_range = left_range[1:], right_range[1:]
        while (
            left_range
            and right_range
            and left[left_range[-1]] == right[right_range[-1]]
        ):
            matches.append((left_range[-1], right_range[-1]))
            left_range, right_range = left_range[:-1], right_range[:-1]
        if not (left_range and right_range):
            continue
        right_unique = _find_unique_lines(right, right_range)
        candidates = [
            (index, right_unique[line])
            for line, index in _find_unique_lines(left, left_range).items()
            if line in right_unique
        ]
        if anchors := _longest_increasing_subsequence(candidates):
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in pairwise(boundaries)
            ]
    return sorted(matches)


def _find_unique_lines(
    lines: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    """Map each line that occurs exactly once within ``indices`` to its index, preserving order."""
    index_by_line: dict[Hashable, int | None] = {}
    for index in indices:
        index_by_line[lines[index]] = None if lines[index] in index_by_line else index
    return {line: index for line, index in index_by_line.items() if index is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting.

    ``matches`` must be sorted by left index.
    """
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
