"""Set similarity join over size-banded tiles, with bitmap filtering and exact verification.

Sets that share keys form a *family*, and a family's sets in the same size band form a *group*.
Groups are partitioned into *cells* of bounded size, and a *tile* is a pair of cells from the same
or adjacent bands that share a key. A task processes one tile at a time, so family size is unbounded.

Connected components do not need every edge. Large families are therefore first compared within
random cells, which connects most of their sets into large components called *cores*. Sets in the
same core are not compared again, so the cost of a near-duplicate family is roughly linear in its
size rather than quadratic.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from poolgauge.llm.arrays import Ragged
from poolgauge.llm.components import connected_components
from poolgauge.llm.steps import with_join_hint, release, step
from poolgauge.llm.workers import map_groups
from poolgauge.operators.skew import force_shuffle
from poolgauge.sources.scratch import StagedResult

# Approximate cell capacity in shingles and in sets. Whichever limit is reached first applies.
CELL_SHINGLES = 1 << 20
CELL_SETS = 512

_BITS_PER_SHINGLE = 4
_BROAD_SHARE = 1 / 16

# Make bands slightly wider than the maximum size ratio of similar sets, so that rounding cannot
# place a similar pair two bands apart.
_BAND_MARGIN = 1.05

_LINK_COLUMNS = [
    "source",
    "target",
    "doc_id",
    "other_id",
    "intersection_size",
    "union_size",
]


def find_similarity_edges(
    sets: DataFrame, postings: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return the pairs of `sets` that share a key and have Jaccard similarity of at least `percent`.

    `postings` has one row per `key` and `set_id`, with the set's `size`, the key's lowest `set_id`
    as `anchor`, and `may_lead`: whether the set can be the smaller one in a pair whose first shared
    key is this one. If `spanning` is true, pairs that are already connected are skipped.

    Each edge has both set IDs (`source`, `target`) and document IDs (`doc_id`, `other_id`).
    """
    postings = step(postings)
    families = step(
        postings.rows.groupBy("set_id", "size").agg(
            F.min("anchor").alias("family"), bool_or("may_lead").alias("may_lead")
        )
    )
    members = families.rows.withColumn("core", lit(None).cast("long"))
    edge_dfs = []
    if spanning and (random_cells := step(_assign_random_cells(families.rows))).count:
        edge_dfs.append(
            step(_compare_tiles(sets, random_cells, percent, spanning)).rows
        )
        members = _with_large_components(families.rows, edge_dfs[0])
    members = step(_assign_groups(members, percent))
    assignments = step(
        _replicate_to_tiles(_find_candidate_groups(postings.rows, members))
    )
    edge_dfs.append(step(_compare_tiles(sets, assignments, percent, spanning)).rows)
    release(postings, families, members, assignments)
    return reduce(DataFrame.union, edge_dfs)


def compare_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Return the similarity edges between a tile's two cells, or within it if it has only one."""
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    shingles = list(sets)
    sizes = sets.lengths
    bitmaps = parity_bitmaps(sets)
    cells = tile["cell"].to_numpy()
    other_cells = tile["other_cell"].to_numpy()
    candidate_ends = np.searchsorted(sizes * percent, sizes * 100, "right")
    components, edges = np.arange(len(sets)), []

    def meets_threshold(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return overlap * (100 + percent) >= total * percent

    for i in range(len(sets) - 1):
        candidates = np.arange(i + 1, candidate_ends[i])
        eligible = (cells[candidates] == other_cells[i]) & (
            components[candidates] != components[i]
        )
        candidates = candidates[eligible]
        totals = sizes[i] + sizes[candidates]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            1, dtype=np.int64
        )
        for j in candidates[meets_threshold((totals - hamming) // 2, totals)]:
            if components[j] == components[i]:
                continue
            overlap, total = (
                _intersection_size(shingles[i], shingles[j]),
                sizes[i] + sizes[j],
            )
            if meets_threshold(overlap, total):
                edges.append((i, j, overlap, total - overlap))
                if spanning:
                    components[components == components[j]] = components[i]

    left, right, overlaps, unions = np.array(edges, np.int64).reshape(-1, 4).T
    endpoints = [
        tile[name].take(side) for name in ("set_id", "doc_id") for side in (left, right)
    ]
    return pa.table([*endpoints, overlaps, unions], _LINK_COLUMNS)


def parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words in which each hash toggles one bit.

    Shared hashes toggle the same bits, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference.
    """
    num_words = -(-int(sets.lengths.max()) * _BITS_PER_SHINGLE // 64)
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    bits = np.uint64(1) << (sets.values & 63).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps, sets.row_numbers * num_words + (sets.values >> 6) % num_words, bits
    )
    return bitmaps.reshape(len(sets), num_words)


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )


def _with_cell_counts(members: DataFrame) -> DataFrame:
    """Add the number of `sets` in each `group` and the number of `cells` needed to hold them."""
    load = greatest(count("*") / CELL_SETS, F.sum("size") / CELL_SHINGLES)
    groups = members.groupBy("group").agg(
        count("*").alias("sets"), ceil(load).alias("cells")
    )
    return members.join(force_shuffle(groups), "group")


def _assign_random_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each large family into cells twice, with different salts so cells overlap."""
    large = _with_cell_counts(members.withColumnRenamed("family", "group")).filter(
        "cells > 1"
    )
    salted = large.withColumn("deal", explode(lit([0, 1])))
    cell = xxhash64("group", "deal", pmod(xxhash64("set_id", "deal"), col("cells")))
    return salted.select("set_id", cell.alias("cell"), cell.alias("other_cell"))


def _assign_groups(members: DataFrame, percent: int) -> DataFrame:
    band = floor(log("size") / math.log(_BAND_MARGIN * 100 / percent))
    group = xxhash64(coalesce("core", "family"), isnull("core"), "band", "may_lead")
    return _with_cell_counts(
        members.withColumn("band", band).withColumn("group", group)
    )


def _with_large_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `core`: the set's component ID if it has over `CELL_SETS // 8` sets, otherwise null."""
    components = connected_components(edges)
    cores = components.rows.filter(col("size") > CELL_SETS // 8).select(
        "node", "component"
    )
    return members.join(
        with_join_hint(cores.toDF("set_id", "core"), components.count), "set_id", "left"
    )


def _find_candidate_groups(postings: DataFrame, members: StagedResult) -> DataFrame:
    """Pair each set with every group, including its own, that may contain a similar set.

    A whole group is paired with another if many of its sets contain a key that the two share.
    Otherwise only the sets with that key are, to avoid shuffling a large group for a few sets.
    """
    group_cols = ["group", "cells", "band", "may_lead", "core"]
    enriched = postings.select("key", "set_id").join(
        with_join_hint(members.rows, members.count), "set_id"
    )
    is_broad = (count("*") >= _BROAD_SHARE * F.max("sets")).alias("is_broad")
    with step(enriched.groupBy("key", *group_cols).agg(is_broad)) as group_keys:
        others = group_keys.select(
            "key", *(col(c).alias(f"other_{c}") for c in group_cols)
        )
        group_pairs = step(
            group_keys.join(others, "key")
            .filter("abs(band - other_band) <= 1 AND (may_lead OR other_may_lead)")
            .filter("(core = other_core) IS NOT TRUE")
            .selectExpr(
                "group", "if(is_broad, NULL, key) AS key", "other_group", "other_cells"
            )
            .distinct()
        )
    hinted_pairs = with_join_hint(group_pairs.rows, group_pairs.count)
    output_cols = ["set_id", "group", "cells", "other_group", "other_cells"]
    by_group = members.rows.join(hinted_pairs.filter("key IS NULL"), "group").select(
        output_cols
    )
    by_key = enriched.join(hinted_pairs, ["group", "key"]).select(output_cols)
    return by_group.union(by_key).distinct()


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each set once for every cell of its candidate groups."""
    bucket = pmod(xxhash64("set_id"), col("cells"))
    other_buckets = sequence(lit(0).cast("long"), col("other_cells") - 1)
    return candidates.withColumn("other_part", explode(other_buckets)).select(
        "set_id",
        xxhash64("group", bucket).alias("cell"),
        xxhash64("other_group", "other_part").alias("other_cell"),
    )


def _compare_tiles(
    sets: DataFrame, assignments: StagedResult, percent: int, spanning: bool
) -> DataFrame:
    payload = sets.select("set_id", "doc_id", "size", "shingles")
    tile_rows = payload.join(
        with_join_hint(assignments.rows, assignments.count), "set_id"
    )
    compare = partial(compare_tile, percent=percent, spanning=spanning)
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return map_groups(tile_rows, _canonical_pair("cell", "other_cell"), compare, schema)


def _canonical_pair(left: str, right: str) -> tuple[Column, Column]:
    return least(left, right), greatest(left, right)
