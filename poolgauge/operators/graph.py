"""Reachability, cycle detection and connected components on bigint `source`/`target` edges.

Each algorithm iterates a join and an aggregation, shortening paths as it goes, so a path of n edges
takes about log n iterations. No iteration collects a node's neighbours or ancestors into a list.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from poolgauge.operators.skew import force_shuffle
from poolgauge.sources.scratch import StagedResult, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its component's representative, as `leader`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into its minimum-hash neighbour until no edges remain.
    """
    mappings: list[DataFrame] = []
    remaining_edges = stage(
        edges.select("source", "target").filter("source != target").distinct()
    )
    while remaining_edges.count:
        representatives = _min_hash_neighbours(remaining_edges.rows, salt=len(mappings))
        mappings.append(representatives)
        remaining_edges = stage(
            remaining_edges.rows.join(representatives.toDF("source", "one"), "source")
            .join(representatives.toDF("target", "other"), "target")
            .filter("one != other")
            .select(least("one", "other"), greatest("one", "other"))
            .toDF("source", "target")
            .distinct()
        )

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("leader", "final"), "leader", "left")
        return joined.select("node", coalesce("final", "leader").alias("leader"))

    return (
        reduce(compose, reversed(mappings))
        if mappings
        else remaining_edges.rows.toDF("node", "leader")
    )


def find_unreachable_nodes(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the edge targets, as `node`, that are unreachable from any `node` in `roots`.

    Roots must also be targets. A source that is null or is not itself a target is unreachable.
    """
    targets = force_shuffle(edges.select(col("target").alias("parent")).distinct())
    pending = stage(
        edges.join(targets, col("source") == col("parent"), "left")
        .select(col("target").alias("node"), "parent")
        .join(roots, "node", "left_anti")
    )
    while True:
        # Pointer jumping: a node with one parent is reachable exactly when that parent is, so its
        # children can point to that parent instead. A parent no longer pending has been reached.
        sole_parent = when(F.min("parent") == F.max("parent"), F.min("parent"))
        hops = pending.rows.groupBy("node").agg(coalesce(sole_parent, "node"))
        with_hops = pending.rows.join(
            force_shuffle(hops.toDF("parent", "hop")), "parent", "left"
        )
        reached = with_hops.filter("parent IS NOT NULL AND hop IS NULL").select("node")
        next_pending = stage(
            with_hops.select("node", col("hop").alias("parent")).join(
                reached, "node", "left_anti"
            )
        )
        pending.release()
        if next_pending.count in (0, pending.count):
            return next_pending.rows.select("node").distinct()
        pending = next_pending


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that are part of a cycle, as `source` and `target`.

    All nodes in a cycle share the same minimum ancestor and descendant labels, so an edge whose
    endpoints have different labels is in no cycle. If both labels refer to one node, the edge is
    in a cycle through it. The few unresolved edges are reprocessed without the resolved ones.
    """
    staged_edges = stage(edges.select("source", "target"))
    cycle_edge_dfs = [staged_edges.rows.limit(0)]
    edges = staged_edges.rows
    edge_count = staged_edges.count
    while edge_count:
        labels = _propagate_min_labels(edges, edge_count)
        node_labels = labels.rows.select("node", "above", "below")
        candidates = stage(
            edges.join(node_labels.withColumnRenamed("node", "source"), "source").join(
                node_labels.withColumnRenamed("node", "target"),
                ["target", "above", "below"],
            ),
            unsettled=count_if(col("above") != col("below")),
        )
        labels.release()
        cycle_edge_dfs.append(
            candidates.rows.filter("above = below").select("source", "target")
        )
        edges = candidates.rows.filter("above != below").select("source", "target")
        edge_count = candidates.metrics["unsettled"]
    return reduce(DataFrame.union, cycle_edge_dfs)


def _min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def node_hash(column: str) -> Column:
        return xxhash64(lit(salt), column)

    min_endpoint = when(
        node_hash("source") < node_hash("target"), col("source")
    ).otherwise(col("target"))
    endpoint = explode(array("source", "target"))
    candidates = edges.select(endpoint.alias("node"), min_endpoint.alias("end"))
    return force_shuffle(
        candidates.groupBy("node").agg(min_by("end", node_hash("end")).alias("leader"))
    )


def _propagate_min_labels(edges: DataFrame, edge_count: int) -> StagedResult:
    """Label each `node` with the minimum hash of its ancestors (`above`) and descendants (`below`).

    Both include the node's own hash, which identifies it because hashing a bigint is one-to-one.
    Labels propagate along the edges and along each node's `jump` pointer to an ancestor, whose
    distance doubles every iteration.
    """
    state = (
        edges.selectExpr("stack(2, target, source, source, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
        .selectExpr(
            "*", "parent AS jump", "xxhash64(node) AS above", "xxhash64(node) AS below"
        )
    )
    edge_routes = edges.selectExpr(
        "stack(2, source, target, 'down', target, source, 'up') AS (node, receiver, way)"
    )
    jump_routes_expr = "stack(3, node, node, 'own', jump, node, 'jump', node, jump, 'up') AS (node, receiver, way)"
    own_parent = expr("max(parent) FILTER (WHERE way = 'own')")
    doubled_jump = expr("max(jump) FILTER (WHERE way = 'jump')")
    # Labels never increase, so an unchanged sum indicates convergence.
    label_sum = expr("sum(CAST(above AS DECIMAL(28, 0)) + below)")

    previous = None
    for iteration in count(1):
        # Reset the jump pointers once they span the graph, to spread labels from non-parent edges.
        jump = doubled_jump if iteration % (edge_count.bit_length() + 1) else own_parent
        routes = edge_routes.union(state.selectExpr(jump_routes_expr)).filter(
            "receiver IS NOT NULL"
        )
        current = stage(
            routes.join(state, "node")
            .groupBy(col("receiver").alias("node"))
            .agg(
                own_parent.alias("parent"),
                jump.alias("jump"),
                expr("min(above) FILTER (WHERE way != 'up')").alias("above"),
                expr("min(below) FILTER (WHERE way IN ('own', 'up'))").alias("below"),
            ),
            label_sum=label_sum,
        )
        if previous:
            previous.release()
            if previous.metrics == current.metrics:
                return current
        previous, state = current, current.rows
