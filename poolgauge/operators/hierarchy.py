"""Resolve the alias catalog into paths and find unreachable entries.

An entry's `parent_index` references its parent's `reference_index`. The catalog is not assumed to
be a tree: it may contain duplicates, entries with multiple parents, orphans and cycles.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from poolgauge.operators.graph import find_cycle_edges, find_unreachable_nodes
from poolgauge.operators.skew import force_shuffle
from poolgauge.sources.scratch import stage

# An entry whose parent index is a multiple of this value is at the root of a pool.
ROOT_INDEX_MODULUS = 2**24

MAX_DEPTH = 32

# Levels joined in one plan before the result is staged and checked. Completed paths go through
# every remaining shuffle in their pass, so the first pass stops at level 3, which covers nearly
# all folders.
_FIRST_PASS_LEVELS = 3
_LATER_PASS_LEVELS = 10

_HAS_CYCLE = "array_contains(ancestors, parent_index)"


class CatalogTooDeepError(ValueError):
    """Raised when a path from a pool root exceeds the maximum depth or contains a cycle."""


def is_top() -> Column:
    """Return whether an entry is at the root of a pool."""
    return col("parent_index") % ROOT_INDEX_MODULUS == 0


def is_file_name() -> Column:
    """Return whether an entry is a file alias. A null folder flag means neither file nor folder."""
    return col("alias_directory") != "Y"


def resolve_paths(aliases: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return one row per path from a pool root to an entry, with the `with_paths` columns."""
    return with_paths(aliases, traverse_folders(aliases, max_depth))


def with_paths(entries: DataFrame, folder_paths: DataFrame) -> DataFrame:
    """Add `levels`, `depth` and `path` to entries, one row per path from `traverse_folders`.

    `levels` holds the path segments, with null names as empty strings. Unreachable entries are
    dropped.
    """
    return (
        entries.join(folder_paths, "parent_index")
        .withColumn("levels", array_append("levels", _level_name()))
        .withColumns(
            {"depth": size("levels"), "path": concat_ws("/", lit(""), "levels")}
        )
    )


def traverse_folders(
    aliases: DataFrame, max_depth: int = MAX_DEPTH, repeat_folders: bool = True
) -> DataFrame:
    """Return every path to a parent node as its `parent_index` and path segments (`levels`).

    Only entries with children are traversed, so files, which make up most of a catalog, are never
    shuffled per level. Later passes join only the folders that are still reachable. A duplicate
    folder duplicates every path through it, unless `repeat_folders` is False. Raises
    `CatalogTooDeepError` if an entry is deeper than `max_depth`.
    """
    steps = stage(_build_traversal_steps(aliases, repeat_folders))
    paths = steps.rows.filter(is_top() & ~col("descends")).select(
        "parent_index",
        array().cast("array<string>").alias("levels"),
        array().cast("array<long>").alias("ancestors"),
        col("several_ways_in").alias("shared"),
    )
    max_path_depth = coalesce(F.max(size("levels")), lit(0))
    pass_results: list[DataFrame] = []
    depth = 0
    while True:
        for level in range(_LATER_PASS_LEVELS if pass_results else _FIRST_PASS_LEVELS):
            already_staged = bool(pass_results) and level == 0
            paths = _descend_one_level(
                paths, steps.rows, depth, keep=not already_staged
            )
            depth += 1
        staged = stage(paths, deepest=max_path_depth, looped=bool_or(expr(_HAS_CYCLE)))
        # Each path ends at a parent node, so its child entries are one level deeper.
        if staged.metrics["looped"] or staged.metrics["deepest"] >= max_depth:
            problem = (
                "a loop"
                if staged.metrics["looped"]
                else f"a path of over {max_depth} levels"
            )
            raise CatalogTooDeepError(f"the name catalog has {problem}")
        pass_results.append(staged.rows.select("parent_index", "levels"))
        if staged.metrics["deepest"] < depth:
            steps.release()
            return reduce(DataFrame.union, pass_results)
        paths = staged.rows
        # A node with a single route from the root is never revisited, so prune its steps.
        visited = paths.filter((size("levels") < depth) & ~col("shared"))
        with steps as previous_steps:
            steps = stage(previous_steps.join(visited, "parent_index", "left_anti"))


def unreachable_aliases(aliases: DataFrame) -> DataFrame:
    """Return the entries that are unreachable from a pool root at any depth, with their `cause`.

    The cause is `no_parent`, `in_loop` for an entry that is its own ancestor, or else `cut_off`.
    """
    non_root = aliases.filter(is_top().eqNullSafe(False) | col("parent_index").isNull())
    edges = stage(
        _filter_entries_with_children(
            aliases.select("parent_index", "reference_index").distinct()
        )
        .select(
            col("parent_index").alias("source"),
            col("reference_index").alias("target"),
            is_top().alias("from_top"),
        )
        .filter(col("target") % ROOT_INDEX_MODULUS != 0)
    ).rows
    unreachable = find_unreachable_nodes(
        edges, roots=edges.filter("from_top").selectExpr("target AS node")
    )
    unreachable_edges = edges.join(unreachable.toDF("source"), "source", "left_semi")
    cycle_edges = find_cycle_edges(unreachable_edges).toDF(
        "parent_index", "reference_index"
    )

    parents = (
        edges.select(col("target").alias("node"))
        .distinct()
        .join(unreachable.withColumn("parent_lost", lit(True)), "node", "left")
        .selectExpr("node AS parent_index", "parent_lost IS NOT NULL AS parent_lost")
    )
    cause = (
        when(isnull("parent_lost"), "no_parent")
        .when(col("in_loop"), "in_loop")
        .otherwise("cut_off")
    )
    return (
        non_root.join(force_shuffle(parents), "parent_index", "left")
        .filter("parent_lost IS NOT FALSE")
        .join(cycle_edges.withColumn("in_loop", lit(True)), cycle_edges.columns, "left")
        .select(*aliases.columns, cause.alias("cause"))
    )


def _level_name() -> Column:
    return coalesce("name", lit("")).alias("name")


def _distinct_parent_indexes(aliases: DataFrame) -> DataFrame:
    return force_shuffle(
        aliases.select("parent_index").filter(isnotnull("parent_index")).distinct()
    )


def _filter_entries_with_children(aliases: DataFrame) -> DataFrame:
    return aliases.join(
        _distinct_parent_indexes(aliases).toDF("reference_index"),
        "reference_index",
        "semi",
    )


def _build_traversal_steps(aliases: DataFrame, repeat_folders: bool) -> DataFrame:
    """Build the steps for each `parent_index`: an edge to each subfolder, plus a self-edge.

    Including both makes each level an inner join, where Spark can split skewed keys on either
    side. `several_ways_in` flags steps whose target node is reachable from multiple parents.
    """
    unpivot_expr = (
        "stack(2, parent_index, true, NULL, reference_index, false, parent_index)"
    )
    is_root_with_parent = (col("reference_index") % ROOT_INDEX_MODULUS == 0) & (
        count("parent") > 0
    )
    has_multiple_parents = is_root_with_parent | ~F.min("parent").eqNullSafe(
        F.max("parent")
    )
    parent_nodes = force_shuffle(
        aliases.selectExpr(f"{unpivot_expr} AS (reference_index, is_parent, parent)")
        .filter(isnotnull("reference_index"))
        .groupBy("reference_index")
        .agg(
            bool_or("is_parent").alias("is_parent"),
            has_multiple_parents.alias("several_ways_in"),
        )
        .filter("is_parent")
        .drop("is_parent")
    )
    child_edges = aliases.join(parent_nodes, "reference_index").select(
        "parent_index",
        lit(True).alias("descends"),
        _level_name(),
        *parent_nodes.columns,
    )
    self_edges = parent_nodes.selectExpr("reference_index", "false", "NULL", "*")
    return (
        child_edges if repeat_folders else force_shuffle(child_edges).distinct()
    ).union(self_edges)


def _descend_one_level(
    paths: DataFrame, steps: DataFrame, depth: int, keep: bool
) -> DataFrame:
    """Extend paths of length `depth` into each subfolder. If `keep`, also retain the input paths."""
    # Stop at the first cycle, since a branching cycle would multiply its paths at every level.
    can_extend = f"size(levels) = {depth} AND NOT {_HAS_CYCLE}"
    if keep:
        descend_flags = f"if({can_extend}, array(false, true), array(false))"
        paths = paths.selectExpr("*", f"explode({descend_flags}) AS descends")
    else:
        paths = paths.filter(can_extend).selectExpr("*", "true AS descends")
    return paths.join(steps, ["parent_index", "descends"]).selectExpr(
        "reference_index AS parent_index",
        "if(descends, array_append(levels, name), levels) AS levels",
        "if(descends, array_append(ancestors, parent_index), ancestors) AS ancestors",
        "shared OR several_ways_in AS shared",
    )
