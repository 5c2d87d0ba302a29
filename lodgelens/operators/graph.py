"""Connected components and PageRank. Node ids are 64-bit integers.

Both algorithms are iterative and checkpoint to shared storage, so losing an executor requires
recomputing only the work since the last checkpoint.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import broadcast_if_small

# Maximum number of edges a task merges at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 1_000_000

_STEPS_BETWEEN_CHECKPOINTS = 5


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by its lowest node id. Each pass contracts nodes into a representative
    they are known to be connected to, and keeps only the edges between different representatives.
    Representatives are chosen pseudo-randomly, so each pass removes a constant fraction of the nodes
    regardless of topology, and even a long chain takes a logarithmic number of passes
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = materialize(edges.select("a", "b").distinct())
    mappings = []
    for seed in count():
        representatives = materialize(
            _find_representatives(remaining_edges, seed, edges_per_chunk)
        )
        mappings.append(representatives)
        previous = remaining_edges
        contracted = _relabel_nodes(
            _relabel_nodes(previous, "a", representatives), "b", representatives
        )
        remaining_edges = materialize(
            contracted.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        release(previous)
        if remaining_edges.isEmpty():
            break
    release(remaining_edges)

    labels = mappings.pop()
    for representatives in reversed(mappings):
        previous = labels
        labels = materialize(_relabel_nodes(representatives, "leader", labels))
        release(previous, representatives)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["leader"]).select("node", "component")


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    iterations: int = 20,
    damping: float = 0.85,
    list_length: int = 20_000,
) -> DataFrame:
    """Return ``degree`` and PageRank ``score`` for ``node_col`` in an undirected bipartite graph.

    Each side's scores depend only on the other side's scores from the previous iteration, so
    iterations compute one side at a time, alternating and ending on ``node_col``. Adjacency lists
    are split into chunks of at most roughly ``list_length``, which distributes the work for
    high-degree nodes across tasks.
    """
    edges = materialize(edges.select(node_col, neighbour_col).distinct())
    degrees = {
        side: materialize(edges.groupBy(side).agg(F.count("*").alias("degree")))
        for side in (node_col, neighbour_col)
    }
    n_buckets = F.ceil(F.col("degree") / list_length)
    adjacency_lists = {
        node_col: _neighbour_lists(
            edges, degrees[node_col], node_col, neighbour_col, n_buckets
        ),
        neighbour_col: _neighbour_lists(
            edges, degrees[neighbour_col], neighbour_col, node_col, n_buckets
        ),
    }
    src_col, dst_col = (
        (node_col, neighbour_col) if iterations % 2 == 0 else (neighbour_col, node_col)
    )

    # Scores are scaled by the node count while iterating and normalized at the end.
    scores = checkpoint = degrees[src_col].withColumn("value", F.lit(1.0))
    salts = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("part")
    contribution = (F.col("value") / F.col("degree")).alias("share")
    new_score = (1 - damping + damping * F.sum("share")).alias("value")
    for step in range(1, iterations + 1):
        scores = (
            scores.select(src_col, contribution, salts)
            .join(adjacency_lists[src_col], [src_col, "part"])
            .select(F.explode("neighbours").alias(dst_col), "share")
            .groupBy(dst_col)
            .agg(F.count("*").alias("degree"), new_score)
        )
        if step % _STEPS_BETWEEN_CHECKPOINTS == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
        src_col, dst_col = dst_col, src_col

    n_nodes = degrees[node_col].union(degrees[neighbour_col]).agg(F.count("*")).scalar()
    return scores.select(node_col, "degree", (F.col("value") / n_nodes).alias("score"))


def _neighbour_lists(
    edges: DataFrame,
    degrees: DataFrame,
    node_col: str,
    neighbour_col: str,
    n_buckets: Column,
) -> DataFrame:
    """Collect each node's ``neighbours``, salting high-degree nodes into one row per ``part``."""
    salt = F.pmod(F.xxhash64(neighbour_col), n_buckets).alias("part")
    grouped = lookup_join(edges, degrees, [node_col]).groupBy(node_col, salt)
    return broadcast_if_small(
        materialize(grouped.agg(F.collect_list(neighbour_col).alias("neighbours")))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, mapping, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-hash node connected to it in any edge chunk."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def run_union_find(chunk: pa.Table) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (column.to_numpy() for column in chunk.columns)
        # Hashing a single long is a bijection, so the hash uniquely identifies the node.
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        parent = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "hash": hashes[parent]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.table(batch)
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= edges_per_chunk:
                yield run_union_find(buffer[:edges_per_chunk])
                buffer = buffer[edges_per_chunk:]
        if buffer:
            yield run_union_find(buffer)

    return (
        edges.select(
            "a", "b", F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b")
        )
        .toDF("a", "b", "hash_a", "hash_b")
        .mapInArrow(process_partition, "node long, leader long, hash long")
        .groupBy("node")
        .agg(F.min_by("leader", "hash").alias("leader"))
    )
