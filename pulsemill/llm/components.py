"""Connected components of a graph of any size, computed by iterative contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from pulsemill.llm.batches import Batches
from pulsemill.skew.lookup import Lookup
from pulsemill.workspace import materialize

_MAX_IN_MEMORY_EDGES = 2**19


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with a member of its ``component``.

    Each task contracts its local edges, nodes are replaced by their leaders, and edges between
    distinct leaders go to the next iteration. Leaders are chosen with a new seed each time, so the
    graph shrinks by a constant factor regardless of topology. Each iteration is materialized, and
    no task holds more than a fixed number of edges, even if one node is incident to all of them.
    ``edges_df`` is scanned twice.
    """
    edges_df = edges_df.select("left", "right")
    leader_lookups = []
    while not leader_lookups or not edges_df.isEmpty():
        leader_lookups.append(
            Lookup.of(_find_leaders(edges_df, seed=len(leader_lookups)), ["node"])
        )
        for endpoint in ("left", "right"):
            edges_df = _relabel_nodes(edges_df, endpoint, leader_lookups[-1])
        edges_df = materialize(edges_df.filter(col("left") != col("right")).distinct())
    components = leader_lookups.pop()
    for lookup in reversed(leader_lookups):
        components = Lookup.of(
            _relabel_nodes(lookup.table, "leader", components), ["node"]
        )
    return components.table.withColumnRenamed("leader", "component")


def _relabel_nodes(df: DataFrame, node_col: str, leaders: Lookup) -> DataFrame:
    """Replace the nodes in ``node_col`` of a two-column DataFrame with their leaders."""
    (other_col,) = set(df.columns) - {node_col}
    joined_df = leaders.attach(
        df.select(other_col, node_col).toDF("other", "node"), "left"
    )
    return joined_df.select("other", coalesce("leader", "node")).toDF(
        other_col, node_col
    )


def _find_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_IN_MEMORY_EDGES:
                yield _find_local_leaders(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_leaders(pa.concat_batches(buffer))

    # With a fixed seed this hash is a permutation of the 64-bit integers, so ranks never tie.
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
        for endpoint in ("left", "right")
    }
    candidates_df = edges_df.withColumns(ranks).mapInArrow(
        contract_partition, "node long, leader long, rank long"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _find_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [edges[endpoint + suffix].to_numpy() for endpoint in ("left", "right")]
        )

    ranks, first_indices, endpoints = np.unique(
        concat_endpoints("_rank"), return_index=True, return_inverse=True
    )
    nodes = concat_endpoints("")[first_indices]
    roots = find_min_reachable_nodes(len(ranks), *endpoints.reshape(2, -1))
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
    )
