"""MinHash fingerprints and near-duplicate clustering with locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from poolgauge.functions import ColumnOrName
from poolgauge.llm.arrays import Ragged, iter_slices
from poolgauge.llm.expressions import let, validate_percent
from poolgauge.llm.shingle_sets import ShingleSets, build_prefix_postings
from poolgauge.llm.shingles import (
    GOLDEN_RATIO_64,
    SHINGLE_WORDS,
    SLICE_BYTES,
    mix64,
    shingle_hashes,
)
from poolgauge.llm.steps import left_join_as_struct, with_join_hint, release, step
from poolgauge.llm.tiles import find_similarity_edges
from poolgauge.llm.workers import map_column_scalar
from poolgauge.sources.scratch import StagedResult

# Buckets with more documents than this use prefix filtering instead of pairwise comparison.
LARGE_BUCKET_SIZE = 16

_SLOT_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash with `bands * rows_per_band` slots, each holding a minimum hash of a text's shingles.

    Two texts with Jaccard similarity s match in a slot with probability s, and in at least one band
    with probability 1 - (1 - s^rows_per_band)^bands. With the defaults, the false negative rate at
    s = 0.75 is five pairs per million.
    """

    bands: int = 32
    rows_per_band: int = 4
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    @property
    def slots(self) -> int:
        """The number of hash permutations."""
        return self.bands * self.rows_per_band

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text, whatever its length, as four bytes per slot.

        The result depends only on the text's words, with ASCII letters lowercased. Null texts,
        empty texts and texts without words all get the fingerprint with every bit set.
        """

        def minhash(texts: pa.Array) -> pa.Array:
            chunks = [
                self.signatures(chunk).ravel()
                for chunk in iter_slices(texts, SLICE_BYTES)
            ]
            offsets = np.arange(len(texts) + 1) * self.slots
            return Ragged(np.concatenate(chunks, dtype=">u4"), offsets).to_binary()

        return map_column_scalar(text, minhash, "binary")

    def likeness(self, first: ColumnOrName, second: ColumnOrName) -> Column:
        """Estimate Jaccard similarity as the fraction of slots in which two fingerprints match."""

        def count_matching_slots(pair: Column) -> Column:
            left, right = (
                _split_fingerprint(pair[side], self.slots, _SLOT_BYTES)
                for side in range(2)
            )
            return size(array_remove(zip_with(left, right, lambda a, b: a == b), False))

        return let(array(first, second), count_matching_slots) / self.slots

    def with_classes(self, documents: DataFrame, percent: int = 75) -> DataFrame:
        """Add `class_id`: the minimum `doc_id` in the row's connected component of near duplicates.

        Documents that match in a band are candidates, and are linked if the exact Jaccard
        similarity of their shingles is at least `percent`. No bucket is capped or skipped.

        Null texts and texts without words are never linked. A null id gets a null class, and rows
        with the same id get the same class. All rows are kept; empty input gives an empty result.
        """
        validate_percent(percent)
        texts = documents.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        texts = texts.withColumn("text_key", xxhash64("text"))
        with step(
            texts.select("text_key", self._band_keys("text").alias("keys"))
        ) as band_keys:
            buckets = _find_shared_buckets(band_keys)
        candidates = step(
            buckets.rows.groupBy("text_key").agg(F.max("crowded").alias("crowded"))
        )

        def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
            return df.join(
                with_join_hint(keys_df, candidates.count), "text_key", "left_semi"
            )

        sets = ShingleSets(semi_join(texts, candidates.rows), self.shingle_words)
        prefix_postings = build_prefix_postings(
            semi_join(sets.different, candidates.rows.filter("crowded")), percent
        )
        bucket_postings = sets.different.join(
            buckets.rows.filter("NOT crowded"), "text_key"
        )
        anchor = F.min("set_id").over(Window.partitionBy("key"))
        bucket_postings = bucket_postings.withColumns(
            {"anchor": anchor, "may_lead": lit(True)}
        )
        postings = prefix_postings.union(
            bucket_postings.select(prefix_postings.columns)
        )
        edges = find_similarity_edges(sets.different, postings, percent, spanning=True)
        components = sets.components(edges)
        sets.release()
        release(buckets, candidates)

        lookup = with_join_hint(components.rows, components.count)
        joined, match_col = left_join_as_struct(
            documents, lookup, {"node": col("doc_id")}
        )
        class_id = coalesce(col(match_col)["component"], "doc_id")
        return joined.withColumn("class_id", class_id).drop(match_col)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute the signature matrix, with one row per text and one column per slot.

        The permutations are x -> a * x + b modulo 2^64 with odd a. Taking the high 32 bits makes
        them a universal hash family (Dietzfelbinger, 1996).
        """
        shingles = shingle_hashes(texts, self.shingle_words)
        non_empty = np.flatnonzero(shingles.lengths)
        starts = shingles.offsets[non_empty]
        permuted = np.empty_like(shingles.values)
        seeds = np.arange(
            1, 2 * self.slots + 1, dtype=np.uint64
        ) * GOLDEN_RATIO_64 + np.uint64(self.seed)
        min_hashes = np.empty((self.slots, len(non_empty)), np.uint64)
        for slot, (multiplier, increment) in enumerate(mix64(seeds).reshape(-1, 2)):
            np.multiply(shingles.values, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=min_hashes[slot])
        signatures = np.full(
            (len(texts), self.slots), np.iinfo(np.uint32).max, np.uint32
        )
        signatures[non_empty] = min_hashes.T >> 32
        return signatures

    def _band_keys(self, text: ColumnOrName) -> Column:
        width = self.rows_per_band * _SLOT_BYTES
        bands = let(
            self.fingerprint(text),
            lambda value: _split_fingerprint(value, self.bands, width),
        )
        return transform(bands, lambda band, index: xxhash64(index, band))


def _find_shared_buckets(band_keys: DataFrame) -> StagedResult:
    """Return each `text_key` with those of its band keys that also occur in other rows."""
    entries = band_keys.select("text_key", explode("keys").alias("key"))
    shared_keys = step(entries.groupBy("key").count().filter("count > 1"))
    with shared_keys as buckets:
        is_large = (col("count") > LARGE_BUCKET_SIZE).alias("crowded")
        members = entries.join(with_join_hint(buckets, shared_keys.count), "key")
        return step(members.select("text_key", "key", is_large).distinct())


def _split_fingerprint(fingerprint: Column, count: int, width: int) -> Column:
    indices = sequence(lit(0), lit(count - 1))
    return transform(
        indices, lambda index: substring(fingerprint, index * width + 1, width)
    )
