"""Pack document pieces into training sequences with best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared piece lengths).
Pieces are placed in descending order of length. Among the sequences where a piece fits within all three limits, it is
assigned to the one that minimizes the weighted norm of the residual capacity (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011).

Pieces are hash-partitioned into bounded-size shards that are packed independently. All shards have the same length
distribution, so the overhead is less than a sequence or two per shard. Ties are broken by the smaller ``doc_id`` and
the older sequence, which makes the packing deterministic. Duplicate pieces and pieces with a null id are all packed;
their shard key is salted with their input position to avoid skew. Empty input produces no sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.errors import ParameterError
from tallyhouse.llm.lookups import flag_presence
from tallyhouse.llm.tasks import prepare_session, store

PIECES_PER_SHARD = 20_000


@dataclass(frozen=True)
class Capacity:
    tokens: int = 1024
    documents: int = 128
    # Defaults to the attention cost of a single piece that fills the sequence.
    attention: int | None = None
    # Weights of the unused token, document and attention fractions in the residual norm.
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.float64
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are preserved. Raises ``ParameterError`` if
    a piece does not fit in an empty sequence.
    """
    prepare_session(pieces.sparkSession)
    content = struct("*").alias("content")
    df = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", content
    )
    df = store(df.withColumn("row", monotonically_increasing_id()))
    n_pieces, max_length = df.agg(count("*"), F.max("length")).first()
    if n_pieces and (_required_capacity(max_length) > capacity.limits()).any():
        raise ParameterError(f"A piece of {max_length} tokens exceeds {capacity}.")
    n_shards = n_pieces // pieces_per_shard + 1

    duplicates = df.groupBy("doc_id", "piece").count().where("count > 1")
    df = flag_presence(df, duplicates, "doc_id", "repeated")
    shard_id = pmod(
        xxhash64("doc_id", "piece", when(col("repeated"), col("row"))), lit(n_shards)
    )
    df = df.select(
        shard_id.cast("int").alias("shard"), "doc_id", "piece", "length", "content"
    )

    def pack_shard(shard_rows: pa.Table) -> pa.Table:
        sorted_rows = shard_rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = pack_best_fit(
            sorted_rows["length"].to_numpy(), capacity
        )
        sequence_ids = sequence_indices * n_shards + sorted_rows["shard"][0].as_py()
        return pa.table(
            {
                "content": sorted_rows["content"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    schema = (
        df.select("content").schema.add("sequence_id", "long").add("offset", "long")
    )
    # Packing is CPU-heavy relative to its input size, so give each shard its own task.
    packed = (
        df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("content.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for the attention mask."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.length AS lengths", ids_expr
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece. ``lengths`` must be sorted in descending order."""
    limits = capacity.limits()
    scales = np.array(capacity.weights) / limits**2
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    residual = np.tile(limits[:, None], len(lengths))
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = _required_capacity(length)
        candidates = np.flatnonzero(residual[0, :n_sequences] >= length)
        remaining = residual[:, candidates] - demand[:, None]
        norms = np.where((remaining >= 0).all(axis=0), scales @ remaining**2, np.inf)
        if norms.min(initial=np.inf) < np.inf:
            target = candidates[norms.argmin()]
        else:
            target, n_sequences = n_sequences, n_sequences + 1
        sequence_indices[i], offsets[i] = target, capacity.tokens - residual[0, target]
        residual[:, target] -= demand
    return sequence_indices, offsets


def _required_capacity(length: int) -> np.ndarray:
    return np.array([length, 1, length**2], np.float64)
