"""Prune documents that have too many exclusive shingles to be similar to any other document.

This applies to most documents in a corpus, whose shingle sets then need not be stored or joined.
The filter never drops a similar pair, because it counts only shingles proven to occur nowhere else.
A lower bound is sufficient, so only half of the hash range is shuffled, in packed blocks. Shingles
are deduplicated within each batch before the shuffle, so none becomes a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolgauge.llm.arrays import get_lengths, lengths_to_offsets, iter_row_ranges
from poolgauge.llm.blocks import Batches, shuffle_blocks, pack_blocks, unpack_blocks
from poolgauge.llm.shingles import shingle_sets
from poolgauge.llm.steps import estimate_num_partitions
from poolgauge.llm.workers import map_batches

# Bytes of text per shingle-counting task, and per batch of packed shingles.
_TEXT_BYTES_PER_PARTITION = 24 << 20
_BATCH_BYTES = 16 << 20

# Sentinel owner for shingles found in several documents. A document with this id is never pruned.
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


def count_exclusive_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute `n_private` per `doc_id`: a lower bound on the shingles that occur in no other row.

    Documents with a count of zero are omitted. `doc_id` must not be null.
    """
    partitions = estimate_num_partitions(documents, _TEXT_BYTES_PER_PARTITION)
    emit_owners = partial(_emit_shingle_owners, shingle_words=shingle_words)
    by_shingle = shuffle_blocks(
        documents.select("doc_id", "text"), emit_owners, 2, partitions
    )
    by_owner = shuffle_blocks(by_shingle, _count_exclusive_in_partition, 2, partitions)
    return map_batches(by_owner, _sum_counts_by_document, "doc_id long, n_private long")


def _emit_shingle_owners(
    batches: Batches, shingle_words: int, partitions: int
) -> Batches:
    """Yield each batch's distinct shingles with the id of the document that owns them."""
    for batch in batches:
        for start, stop in iter_row_ranges(
            lengths_to_offsets(get_lengths(batch["text"])), _BATCH_BYTES
        ):
            sets = shingle_sets(batch["text"][start:stop], shingle_words)
            sampled_sets = [chunk.keep(chunk.values < 0) for chunk in sets]
            lengths = np.concatenate([chunk.lengths for chunk in sampled_sets])
            owners = np.repeat(
                batch["doc_id"][start:stop].to_numpy().astype(np.int64), lengths
            )
            shingles = np.concatenate([chunk.values for chunk in sampled_sets])
            shingles, owners = _resolve_owners(shingles, owners)
            yield pack_blocks(shingles, [shingles, owners], partitions)


def _count_exclusive_in_partition(blocks: Batches, partitions: int) -> Batches:
    """Count the shingles in this partition that are exclusive to each document."""
    _, owners = _resolve_owners(*unpack_blocks(blocks, np.int64, np.int64))
    owners, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    yield pack_blocks(owners, [owners, counts], partitions)


def _sum_counts_by_document(blocks: Batches) -> Batches:
    owners, counts = unpack_blocks(blocks, np.int64, np.int64)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    totals = np.bincount(owner_indices, counts).astype(np.int64)
    yield pa.record_batch([owners, totals], ["doc_id", "n_private"])


def _resolve_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, assigning `_MULTIPLE_OWNERS` to those that occur more than once."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    starts = np.flatnonzero(is_run_start[:-1])
    return shingles[starts], np.where(
        is_run_start[starts + 1], owners[order[starts]], _MULTIPLE_OWNERS
    )
