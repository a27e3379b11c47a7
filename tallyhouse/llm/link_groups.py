"""Connected components of a graph of linked documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import Columns, map_partitions, coalesce_batches
from tallyhouse.operators.components import connected_components

EDGE_BATCH_SIZE = 1_000_000
_BYTES_PER_EDGE = 16


def find_connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each ``doc_id`` that is connected to a smaller one, with the smallest reachable id as ``component``.

    ``edges`` has columns ``a`` and ``b`` and should already be materialized. Each task first contracts its own edges
    to star graphs, like a map-side combiner, so the distributed passes only have to merge components that span tasks.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, links_at_once * _BYTES_PER_EDGE):
            yield _contract_to_stars(np.column_stack([batch["a"], batch["b"]]))

    stars = map_partitions(
        edges.coalesce(edges.count() // links_at_once + 1),
        contract_partition,
        "a long, b long",
    )
    return connected_components(stars).withColumnRenamed("node", "doc_id")


def _contract_to_stars(edges: np.ndarray) -> Columns:
    """Map each node to the smallest node in its component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]
