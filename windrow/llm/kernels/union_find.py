"""Union-find over the edges within a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of (``node``, ``root``) edges to a spanning forest."""
    for batch in batches:
        yield spanning_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
