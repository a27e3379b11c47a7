from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.line_dedup import (
    OverlapConfig,
    remove_shared_blocks,
    deduplicate_blocks,
)
from tallyhouse.llm.patience import align, find_common_blocks, find_moved_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import sort_rows, collect_sorted_rows

LINES_STRATEGY = st.lists(st.integers(0, 8), max_size=12)


@settings(deadline=None, database=None, derandomize=True)
@given(LINES_STRATEGY, LINES_STRATEGY)
def test_align_matches_equal_lines_in_order(left, right):
    matches = align(left, right)
    assert all(
        left[left_index] == right[right_index] for left_index, right_index in matches
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(align(left, left)) == len(left)


def test_unique_lines_anchor_alignment_and_repeated_lines_extend_it():
    assert find_common_blocks("1}}A}B2}C3", "4}}}}5}A}B6C7") == [
        range(6, 10),
        range(11, 12),
    ]
    assert find_common_blocks("ABCDE", "DEABC") == [range(2, 5)]


@settings(deadline=None, database=None, derandomize=True)
@given(LINES_STRATEGY, LINES_STRATEGY)
def test_aligned_and_moved_blocks_cover_each_shared_line_once(earlier, later):
    aligned_blocks = find_common_blocks(earlier, later)
    blocks = aligned_blocks + find_moved_blocks(earlier, later, aligned_blocks)
    shared_indices = [index for index, line in enumerate(later) if line in earlier]
    assert sorted(index for block in blocks for index in block) == shared_indices
    assert all(
        bytes(later[block.start : block.stop]) in bytes(earlier) for block in blocks
    )


def test_removes_blocks_that_are_moved_or_repeated_in_either_document(spark, random):
    a, b, c, repeated_line, unique_line = (generate_text(random, 15) for _ in range(5))
    texts = [
        f"{a}\nShort.\n{repeated_line}\n{b}\n{c}\n{repeated_line}\nEnd.",
        f"{b}\n{c}\n{unique_line}\n{a}\nShort.",
        f"one\n{b}\ntwo\n{b}\nthree",
        f"four\n{repeated_line}\nfive\nShort.",
    ]
    deduped_texts = [
        text
        for _, text in collect_sorted_rows(
            remove_shared_blocks(create_documents_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts == [
        texts[0],
        unique_line,
        "one\ntwo\nthree",
        "four\nfive\nShort.",
    ]


def test_removes_only_shared_blocks_from_later_documents(spark, random):
    a, b, c, d, e, f, g = (generate_text(random, 15) for _ in range(7))
    texts = [
        f"{a}\nYes.\n{b}\n\nShort.\n{c}\n{d}",
        f"{e}\n  {b}\r\n\nShort.\n{c}\n{f}",
        f"{g}\nYes.\n{g}",
        f"{f}\nown\n{a}",
        f"{a}\nYes.\n{b}\n\nShort.\n{c}\n{d}",
    ]
    assert collect_sorted_rows(
        remove_shared_blocks(create_documents_df(spark, texts))
    ) == [
        (0, texts[0], 7, 0, True),
        (1, f"{e}\n{f}", 6, 4, True),
        (2, texts[2], 3, 0, True),
        (3, "own", 3, 2, True),
        (4, "", 7, 7, False),
    ]


def test_keeps_first_occurrence_of_repeated_footer_passage_and_document(spark, random):
    footer = generate_text(random, 12)
    passage = generate_text(random, 55)
    duplicate_text = generate_text(random, 4)
    unique_lines = [generate_text(random, 20) for _ in range(60)]
    texts = (
        [f"{text}\n{footer}" for text in unique_lines[:30]]
        + [f"{passage}\n{text}" for text in unique_lines[30:]]
        + [duplicate_text] * 30
    )
    deduped_df = remove_shared_blocks(create_documents_df(spark, texts))
    expected = [
        texts[0],
        *unique_lines[1:30],
        texts[30],
        *unique_lines[31:],
        duplicate_text,
        *[""] * 29,
    ]
    assert [
        text for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == expected


@pytest.mark.parametrize("n_documents", [50, 5000])
def test_removes_shared_block_regardless_of_document_frequency(spark, n_documents):
    block, short_block = "b" * 40, "s" * 39
    texts = [f"{block}\nown {i}\n{short_block}" for i in range(n_documents)]
    deduped_texts = [
        text
        for _, text in collect_sorted_rows(
            remove_shared_blocks(create_documents_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts == [
        texts[0],
        *(text.removeprefix(f"{block}\n") for text in texts[1:]),
    ]


@pytest.mark.parametrize(("line_chars", "untouched"), [(25, 3), (170, 2)])
def test_removes_block_whose_lines_first_occur_in_separate_documents(
    spark, line_chars, untouched
):
    a, b = "a" * line_chars, "b" * line_chars
    texts = [a, b, *(f"before {i}\n{a}\n{b}\nafter {i}" for i in range(5000))]
    deduped_texts = [
        text
        for _, text in collect_sorted_rows(
            remove_shared_blocks(create_documents_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts == [
        *texts[:untouched],
        *(text.replace(f"{a}\n{b}\n", "") for text in texts[untouched:]),
    ]


def test_remaining_lines_match_brute_force(spark, random):
    line_pool = [
        letter * size
        for letter, size in zip(
            "abcdefghijkl", [0, 1, 5, 9, 13, 15, 19, 20, 21, 39, 40, 60]
        )
    ]
    documents = [
        (f"own {i}", *random.choices(line_pool, k=random.randrange(14)))
        for i in range(400)
    ]
    seen = set()
    expected = []
    min_chars = OverlapConfig().min_block_chars
    for lines in documents:
        blocks = {
            range(start, stop): lines[start:stop]
            for stop in range(len(lines) + 1)
            for start in range(stop)
        }
        shared_spans = [
            span
            for span, block in blocks.items()
            if block in seen and len("".join(block)) >= min_chars
        ]
        expected.append(
            [
                line
                for index, line in enumerate(lines)
                if line and index not in set().union(*shared_spans)
            ]
        )
        seen.update(blocks.values())

    deduped_df = remove_shared_blocks(
        create_documents_df(spark, map("\n".join, documents))
    )

    assert [
        list(filter(None, text.split("\n")))
        for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == expected


def test_handles_edge_case_rows_and_long_texts(spark, random):
    lines = [f"{i} {generate_text(random, 12)}" for i in range(20_000)]
    shared_line = lines[0]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "\n".join(lines[:15_000])),
        (51, "\n".join(lines[5_000:])),
    ]
    rows += [
        (None, shared_line),
        (60, f"{shared_line}\nfirst"),
        (60, f"{shared_line}\nfirst"),
        (60, f"second\n{shared_line}"),
    ]
    documents_df = with_conflicting_columns(table(spark, [*rows, (61, shared_line)]))

    deduped_df = deduplicate_blocks(documents_df)

    expected = [
        *rows[: len(EDGE_CASE_TEXTS) + 1],
        (51, "\n".join(lines[15_000:])),
        (None, shared_line),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [*expected, (60, "first"), (60, "first"), (60, "second")]
    )
    assert (
        deduped_df.dtypes == documents_df.dtypes
        and collect_by_doc_id(deduped_df)[51].removed == "theirs"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_blocks(table(spark, [])).isEmpty()
