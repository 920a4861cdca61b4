"""Connected components of a graph of any size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import Snapshot, snapshot

CHUNK_EDGES = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: Snapshot, chunk_edges: int = CHUNK_EDGES) -> Snapshot:
    """Label the nodes of an undirected graph given as ``(src, dst)`` integer or string edges.

    Returns ``(node, component)`` for every node that has an edge. The component id is an arbitrary
    node of that component.

    Each iteration splits the edges into bounded chunks and contracts each chunk's local components
    to one root each. A node with different roots in different chunks links those roots, and these
    edges form the next, smaller graph. Roots are chosen by a newly seeded hash in each iteration,
    so even a long path shrinks by a constant factor and the iteration count is logarithmic in the
    graph size (see Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_type = dict(edges.rows.dtypes)["src"]
    graph, iteration_labels = edges, []
    while graph.count:
        seed = len(iteration_labels)
        roots = snapshot(
            graph.rows.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
            # Unlike repartition, rebalance splits a high-degree node's edges across several tasks.
            .hint("rebalance", "src")
            .sortWithinPartitions("src")
            .selectExpr(
                "*", f"xxhash64(src, {seed}) src_lot", f"xxhash64(dst, {seed}) dst_lot"
            )
            .mapInArrow(
                partial(_merge_chunks, size=chunk_edges),
                f"node {node_type}, root {node_type}",
            )
        )
        min_roots = roots.rows.groupBy("node").agg(F.min("root").alias("component"))
        iteration_labels.append(roots.view(min_roots))
        root_edges = roots.rows.join(min_roots, "node").filter("root != component")
        graph = snapshot(
            root_edges.selectExpr("root AS src", "component AS dst").distinct()
        )

    if not iteration_labels:
        return edges.select("src AS node", "dst AS component")
    labels = iteration_labels.pop()
    for previous_labels in reversed(iteration_labels):
        final_labels = labels.select("node AS component", "component AS final")
        joined = lookup(previous_labels.rows, final_labels, ["component"], "left")
        labels = snapshot(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _merge_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Find local components in chunks of about ``size`` edges to bound a task's memory use."""
    chunk, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, size):
            chunk.append(batch.slice(offset, size))
            buffered_rows += chunk[-1].num_rows
            if buffered_rows >= size:
                yield _find_local_components(pa.Table.from_batches(chunk))
                chunk, buffered_rows = [], 0
    if chunk:
        yield _find_local_components(pa.Table.from_batches(chunk))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the node with the lowest hash (``*_lot``) in its component."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [edges["src_lot"].to_numpy(), edges["dst_lot"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
