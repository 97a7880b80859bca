"""Compute the connected components of a document graph in few iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from proxylake.operators.components import lowest_reachable

EDGE_SCHEMA = "doc_id bigint, other bigint"
# A task contracts this many edges at a time, using about 100 MB of memory.
MAX_EDGES_PER_BATCH = 1 << 20


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return edges from each document to the minimum id in its local component, preserving connectivity."""
    endpoints = np.concatenate(
        [batch[column_index].to_numpy() for column_index in (0, 1) for batch in batches]
    )
    doc_ids, vertex_indices = np.unique(endpoints, return_inverse=True)
    src, dst = vertex_indices.reshape(2, -1)
    parent = np.arange(len(doc_ids))
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pa.record_batch({"doc_id": doc_ids, "other": doc_ids[parent]})


def find_connected_components(
    edges_df: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``doc_id`` to the ``lowest`` id in its component, omitting documents that map to themselves.

    ``edges_df`` must be materialized and match ``EDGE_SCHEMA``. Each partition is first contracted
    locally, which saves most iterations of the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    coalesced_df = edges_df.coalesce(edges_df.count() // links_at_once + 1)
    return lowest_reachable(
        coalesced_df.mapInArrow(contract_partition, EDGE_SCHEMA)
    ).toDF("doc_id", "lowest")


def with_component(
    df: DataFrame, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's component id from ``components_df``, defaulting to its own ``doc_id``."""
    return (
        df.join(components_df, "doc_id", "left")
        .withColumn(output_col, coalesce("lowest", "doc_id"))
        .drop("lowest")
    )
