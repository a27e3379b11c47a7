import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.errors import ParameterError
from tallyhouse.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from tallyhouse.llm.text import Texts
from tallyhouse.llm.tokenizing import CachingEncoder, tokenize_into_chunks
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"
ALPHABET = "aZ9 .,!'\n\t\r\x0b\x1c\x85\xa0éàíя×漢’\u2028\u0301\N{GRINNING FACE}"
FRAGMENTS = [*ALPHABET, "  ", "'s", "the", "<|endoftext|>"]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> CachingEncoder:
    return CachingEncoder(
        Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    token_ids = [ids.tolist() for ids in encoder.encode(Texts(pa.array(texts)))]
    assert token_ids == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark, random):
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        generate_text(random, 20_000),
        *(generate_text(random, n) for n in range(60)),
    ]
    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(table(spark, enumerate(texts))),
        get_tokenizer_path(),
        2,
        64,
    )
    packed_df = pack_pieces(chunks_df, Capacity(tokens=64), pieces_per_shard=300)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert restored == dict(enumerate(expected))
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) == sum(map(len, expected))


@pytest.mark.parametrize(
    "capacity",
    [Capacity(100), Capacity(100, 3), Capacity(100, 9, 3700, (1.0, 1.0, 1.0))],
)
def test_best_fit_selects_feasible_sequence_with_smallest_residual_norm(
    random, capacity
):
    lengths = sorted((random.randint(1, 60) for _ in range(200)), reverse=True)
    bins = defaultdict(list)

    def compute_residual(sizes: list[int]) -> np.ndarray:
        return (
            1
            - np.array([sum(sizes), len(sizes), sum(n * n for n in sizes)])
            / capacity.limits()
        )

    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), capacity)
    ):
        residuals = {
            bin_id: compute_residual([*sizes, length]) for bin_id, sizes in bins.items()
        }
        norms = {
            bin_id: residual**2 @ capacity.weights
            for bin_id, residual in residuals.items()
            if residual.min() >= 0
        }
        assert (
            norms[sequence_id] == pytest.approx(min(norms.values()))
            if norms
            else sequence_id == len(bins)
        )
        assert offset == sum(bins[sequence_id])
        bins[sequence_id].append(length)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, random):
    rows = [
        (doc_id, 0, min(int(random.expovariate(1 / 200)) + 1, 1024))
        for doc_id in range(6000)
    ]
    chunks_df = local_table(spark, rows, PIECES_SCHEMA)
    packed_rows, repartitioned_rows = (
        collect_sorted_rows(pack_pieces(df, pieces_per_shard=2000))
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert packed_rows == repartitioned_rows
    assert (
        len({row[3] for row in packed_rows})
        <= 1.01 * sum(row[2] for row in rows) / 1024
    )


def test_duplicate_rows_are_all_packed_and_balanced_across_shards(spark):
    packed_df = pack_pieces(
        local_table(spark, [(None, 0, 512)] * 900, PIECES_SCHEMA), pieces_per_shard=301
    )
    assert packed_df.distinct().count() == 900
    assert all(
        200 < count < 400
        for _, count in packed_df.groupBy(packed_df.sequence_id % 3).count().collect()
    )


def test_rejects_chunk_exceeding_sequence_capacity(spark):
    with pytest.raises(ParameterError, match="40 tokens"):
        pack_pieces(
            local_table(spark, [(1, 0, 40)], PIECES_SCHEMA),
            Capacity(64, attention=1000),
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_chunks(table(spark, []), get_tokenizer_path(), 2, 64)
    ).isEmpty()
