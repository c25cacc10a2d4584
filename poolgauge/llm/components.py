"""Connected components of the document similarity graph.

Edges are hash-partitioned evenly into partitions of bounded size, so nodes may have any degree.
Each partition is solved in memory, and every node is merged into the minimum-hash node it is
connected to in any partition. This shrinks the graph at least as fast as randomized contraction,
and much faster on the many small, dense components formed by duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from poolgauge.llm.shingles import mix64
from poolgauge.llm.steps import with_join_hint, release, step
from poolgauge.llm.workers import map_groups
from poolgauge.operators.skew import force_shuffle
from poolgauge.sources.scratch import StagedResult

EDGES_PER_PART = 250_000


def connected_components(edges: DataFrame) -> StagedResult:
    """Return each connected `node` with its `component` (minimum node id) and component `size`."""
    remaining_edges = step(edges.select("source", "target").filter("source != target"))
    leader_maps: list[StagedResult] = []
    while remaining_edges.count:
        with remaining_edges as edges_df:
            leader_maps.append(
                step(
                    _find_leaders(
                        edges_df, remaining_edges.count, salt=len(leader_maps)
                    )
                )
            )
            remaining_edges = step(
                _contract_edges(
                    edges_df,
                    with_join_hint(leader_maps[-1].rows, leader_maps[-1].count),
                )
            )

    leaders_df = (
        leader_maps[-1].rows
        if leader_maps
        else remaining_edges.rows.toDF("node", "leader")
    )
    for leader_map in reversed(leader_maps[:-1]):
        joined_df = leader_map.rows.join(
            leaders_df.toDF("leader", "final"), "leader", "left"
        )
        leaders_df = joined_df.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    aggregations = F.min("node").alias("component"), count("*").alias("size")
    stats_df = leaders_df.groupBy("leader").agg(*aggregations)
    components = step(leaders_df.join(force_shuffle(stats_df), "leader").drop("leader"))
    release(remaining_edges, *leader_maps)
    return components


def _find_leaders(edges: DataFrame, num_edges: int, salt: int) -> DataFrame:
    partition_id = pmod(
        xxhash64("source", "target"), lit(-(-num_edges // EDGES_PER_PART))
    )
    union_find = partial(_union_find, salt=salt)
    local_leaders_df = map_groups(
        edges, [partition_id], union_find, "node long, leader long, rank long"
    )
    return local_leaders_df.groupBy("node").agg(
        min_by("leader", "rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges.join(leaders_df.toDF("source", "one"), "source")
        .join(leaders_df.toDF("target", "other"), "target")
        .filter("one != other")
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def _union_find(edges: pa.Table, salt: int) -> pa.Table:
    """Run vectorized union-find: hook each root to a lower-ranked neighbor, then compress paths."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(salt)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(ranks))
    active_edges = node_indices.reshape(2, -1)
    while active_edges.size:
        np.minimum.at(roots, active_edges.max(0), active_edges.min(0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        active_edges = roots[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "leader": nodes[roots], "rank": ranks[roots]})
