"""Connected components by iterative contraction, for graphs of any size and diameter."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    min_by,
)

from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize, materialize_with_metric, working_tables
from epiloom.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute `(node, component)` rows from undirected bigint edges `(source, target)`.

    `component` is an arbitrary member of the component. Nodes without an edge to another node are
    excluded.

    In each pass, every task contracts each of its local components to a representative: the node
    ranked first in a pseudo-random order. A node seen by several tasks takes the first-ranked of
    their representatives, and the remaining edges between contracted nodes go to the next pass.
    On average a pass removes a constant fraction of the nodes, so the number of passes is
    logarithmic in the graph's size. Edges are never grouped by node, so high-degree nodes and
    giant components do not cause skew.
    """
    with working_tables(edges.sparkSession) as materialize_result:
        return materialize_result(_contract(edges, edges_per_chunk))


def _contract(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    edge_cols = ("source", "target")
    mappings = []
    for pass_no in itertools.count(1):
        undirected = edges.select(least(*edge_cols), greatest(*edge_cols)).toDF(
            *edge_cols
        )
        edges, edge_count = materialize_with_metric(
            undirected.filter(col("source") != col("target")).distinct(), count("*")
        )
        choose_representatives = partial(
            _choose_representatives, pass_no=pass_no, edges_per_chunk=edges_per_chunk
        )
        # Coalesce into full chunks to merge as many nodes as possible per pass.
        chunks = edges.coalesce(edge_count // edges_per_chunk + 1)
        candidates = chunks.mapInArrow(
            choose_representatives, "node long, leader long, place long"
        )
        mapping, conflict_count = materialize_with_metric(
            candidates.groupBy("node").agg(
                min_by("leader", "place").alias("component"),
                (F.min("leader") != F.max("leader")).alias("contested"),
            ),
            count_if("contested"),
        )
        mappings.append(mapping.drop("contested"))
        if not conflict_count:
            break
        edges = _relabel(_relabel(edges, "source", mapping), "target", mapping)

    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_label"))
    joined = salted_join(df, labels, [column], by=df.columns, how="left")
    return materialize(
        joined.withColumn(column, coalesce("_label", column)).select(df.columns)
    )


def _choose_representatives(
    batches: Iterator[pa.RecordBatch], pass_no: int, edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= edges_per_chunk:
            yield _find_chunk_representatives(np.hstack(chunk), pass_no)
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_chunk_representatives(np.hstack(chunk), pass_no)


def _find_chunk_representatives(edges: np.ndarray, pass_no: int) -> pa.RecordBatch:
    hashes, first_idx, endpoints = np.unique(
        _hash_nodes(edges.ravel(), pass_no), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_idx]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "place": hashes[parent]}
    )


def _hash_nodes(nodes: np.ndarray, pass_no: int) -> np.ndarray:
    # The SplitMix64 finalizer is a bijection, so ordering nodes by hash never produces ties.
    mixed = nodes.view(np.uint64) + np.uint64(pass_no * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)
