"""Materialized shingle sets of near-duplicate candidates, with identical sets deduplicated."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from poolgauge.llm.components import connected_components
from poolgauge.llm.expressions import min_required_overlap, meets_jaccard_threshold
from poolgauge.llm.shingles import shingle_sets
from poolgauge.llm.steps import with_join_hint, release, step
from poolgauge.llm.workers import map_column
from poolgauge.operators.skew import force_shuffle
from poolgauge.sources.scratch import StagedResult

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


class ShingleSets:
    """Shingle sets of `documents`. Identical sets are represented by the lowest `doc_id`."""

    def __init__(self, documents: DataFrame, shingle_words: int):
        def compute_sorted_shingles(texts: pa.Array) -> Iterator[pa.Array]:
            return (sets.to_lists() for sets in shingle_sets(texts, shingle_words))

        shingled = documents.select(
            "doc_id",
            xxhash64("text").alias("text_key"),
            map_column("text", compute_sorted_shingles, "array<long>").alias(
                "shingles"
            ),
        )
        self._all = step(
            shingled.select(
                "*",
                monotonically_increasing_id().alias("set_id"),
                F.size("shingles").alias("size"),
                *(
                    xxhash64(lit(name), "shingles").alias(name)
                    for name in _DIGEST_COLUMNS
                ),
            )
        )
        self._firsts = step(
            self._all.rows.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                min_by("set_id", "doc_id").alias("set_id"),
                F.min("doc_id").alias("representative_id"),
            )
        )

    @property
    def different(self) -> DataFrame:
        """One row per distinct set, with `set_id`, `size`, `shingles`, `doc_id` and `text_key`."""
        distinct_ids = with_join_hint(
            self._firsts.rows.select("set_id"), self._firsts.count
        )
        return self._all.rows.join(distinct_ids, "set_id", "left_semi")

    @property
    def membership(self) -> DataFrame:
        """Mapping from each `doc_id` to the `representative_id` of its set."""
        lookup = with_join_hint(self._firsts.rows.drop("set_id"), self._firsts.count)
        return self._all.rows.join(lookup, _DIGEST_COLUMNS).select(
            "doc_id", "representative_id"
        )

    def components(self, similar_pairs: DataFrame) -> StagedResult:
        """Find connected components of documents linked by identical sets or `similar_pairs`."""
        edges = similar_pairs.select("doc_id", "other_id").union(self.membership)
        return connected_components(edges.toDF("source", "target"))

    def release(self) -> None:
        """Free the storage used by the staged sets."""
        release(self._all, self._firsts)


def build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build prefix-filter postings for `tiles.find_similarity_edges`.

    Any two `sets` that meet the similarity threshold share a key: with shingles ordered by
    ascending document frequency, their first shared shingle must be followed by enough others in
    both sets. Boilerplate common to many documents sorts last, so it generates no keys.
    """
    size, suffix_length = col("size"), col("rest")
    exploded = sets.select("set_id", "size", explode("shingles").alias("key"))
    shared_keys = (
        exploded.groupBy("key")
        .agg(count("*").alias("holders"), F.min("set_id").alias("anchor"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "key")
    return (
        exploded.join(force_shuffle(shared_keys), "key")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(suffix_length >= min_required_overlap(size, percent))
        .withColumn(
            "may_lead", meets_jaccard_threshold(suffix_length, size, size, percent)
        )
        .select("key", "anchor", "set_id", "size", "may_lead")
    )
