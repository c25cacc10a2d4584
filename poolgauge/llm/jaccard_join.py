"""Exact Jaccard similarity self-join of a corpus on word shingles.

Each document is represented by its set of distinct `shingle_words`-word shingles, with ASCII
letters lowercased. A shorter text forms a single shingle. The join prunes candidates in three
stages, none of which introduces false negatives:

1. Documents with too many shingles that occur nowhere else are dropped (`private_shingles`).
2. Identical sets are deduplicated, and the rest are joined only on their rarest shingles
   (prefix filtering, `shingle_sets`).
3. Candidates are compared in size-banded tiles. A popcount over two hashed bitmaps gives an upper
   bound on their overlap, and only pairs that pass are intersected as sorted arrays (`tiles`).
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnull, least, lit

from poolgauge.llm.expressions import min_required_overlap, validate_percent
from poolgauge.llm.private_shingles import count_exclusive_shingles
from poolgauge.llm.shingle_sets import ShingleSets, build_prefix_postings
from poolgauge.llm.shingles import SHINGLE_WORDS, shingle_sets
from poolgauge.llm.steps import left_join_as_struct, with_join_hint, step
from poolgauge.llm.tiles import find_similarity_edges
from poolgauge.llm.workers import map_column
from poolgauge.sources.scratch import StagedResult

SIMILARITY_PERCENT = 75


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets collapsed to one representative.

    `pairs` has `doc_id`, `other_id` (>= `doc_id`), `intersection_size` and `union_size`, for
    representatives only. `membership` maps each candidate `doc_id` to its `representative_id`.
    """

    pairs: DataFrame
    membership: DataFrame


def cluster_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

    A text that is null or has no words has an empty set and no matches. A row with a null id has no
    matches and a null component. Rows with the same id keep their own sets and share a component.
    Texts are never truncated. Empty input yields empty output.
    """
    sizes, components = _find_components(documents, percent, shingle_words)
    components_df = with_join_hint(
        components.rows.selectExpr("node AS doc_id", "component"), components.count
    )
    return sizes.rows.join(components_df, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep rows whose id is null or the minimum of their `cluster_near_duplicates` cluster."""
    sizes, components = _find_components(documents, percent, shingle_words)
    sizes.release()
    duplicates_df = components.rows.filter("node != component").select("node")
    joined_df, match_col = left_join_as_struct(
        documents,
        with_join_hint(duplicates_df, components.count),
        {"node": col("doc_id")},
    )
    return joined_df.filter(isnull(match_col)).drop(match_col)


def find_similar_pairs(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return all similar pairs underlying `cluster_near_duplicates`.

    A cluster of n near-duplicates can produce about n^2 / 2 pairs.
    """
    sizes, candidate_sets = _find_candidate_sets(documents, percent, shingle_words)
    postings = build_prefix_postings(candidate_sets.different, percent)
    edges = find_similarity_edges(
        candidate_sets.different, postings, percent, spanning=False
    )
    membership_df = step(candidate_sets.membership).rows
    sizes.release()
    candidate_sets.release()
    pairs_df = edges.select(
        least("doc_id", "other_id").alias("doc_id"),
        greatest("doc_id", "other_id").alias("other_id"),
        "intersection_size",
        "union_size",
    )
    return SimilarPairs(pairs_df, membership_df)


def _find_components(
    documents: DataFrame, percent: int, shingle_words: int
) -> tuple[StagedResult, StagedResult]:
    sizes, candidate_sets = _find_candidate_sets(documents, percent, shingle_words)
    postings = build_prefix_postings(candidate_sets.different, percent)
    edges = find_similarity_edges(
        candidate_sets.different, postings, percent, spanning=True
    )
    components = candidate_sets.components(edges)
    candidate_sets.release()
    return sizes, components


def _find_candidate_sets(
    documents: DataFrame, percent: int, shingle_words: int
) -> tuple[StagedResult, ShingleSets]:
    """Return the shingle count of every row, and the shingle sets that may have a match."""
    validate_percent(percent)

    def count_shingles(texts: pa.Array) -> Iterator[pa.Array]:
        return (pa.array(sets.lengths) for sets in shingle_sets(texts, shingle_words))

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    n_shingles = map_column("text", count_shingles, "long").alias("n_shingles")
    sizes = step(texts_df.select("doc_id", n_shingles))

    valid_df = texts_df.filter("doc_id IS NOT NULL")
    counts_df = sizes.rows.unionByName(
        count_exclusive_shingles(valid_df, shingle_words), True
    )
    size = F.max("n_shingles")
    n_exclusive = coalesce(F.sum("n_private"), lit(0))
    # Counts cannot be attributed to individual rows that share an id, so all such rows are kept.
    is_candidate = (count("n_shingles") > 1) | (
        size - n_exclusive >= min_required_overlap(size, percent)
    )
    flagged_df = counts_df.groupBy("doc_id").agg(
        (is_candidate & (size > 0)).alias("may_link")
    )
    candidates = step(flagged_df.filter("may_link").select("doc_id"))
    with candidates as ids_df:
        candidate_texts_df = valid_df.join(
            with_join_hint(ids_df, candidates.count), "doc_id", "left_semi"
        )
        return sizes, ShingleSets(candidate_texts_df, shingle_words)
