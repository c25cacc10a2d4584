"""Shuffle numeric columns as one packed row per partition instead of one row per value."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poolgauge.llm.arrays import Ragged, lengths_to_offsets
from poolgauge.llm.shingles import mix64
from poolgauge.llm.workers import map_batches

Batches = Iterator[pa.RecordBatch]


def shuffle_blocks(
    df: DataFrame,
    make_blocks: Callable[..., Batches],
    num_columns: int,
    min_partitions: int,
) -> DataFrame:
    """Shuffle packed blocks to their target partitions.

    `make_blocks(batches, partitions=...)` must yield record batches built by `pack_blocks`.
    """
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(min_partitions, default_partitions)
    schema = ", ".join(
        ["partition int", *(f"{name} binary" for name in _column_names(num_columns))]
    )
    blocks_df = map_batches(df, partial(make_blocks, partitions=partitions), schema)
    return blocks_df.repartitionById(partitions, "partition")


def pack_blocks(
    keys: np.ndarray, columns: Sequence[np.ndarray], partitions: int
) -> pa.RecordBatch:
    """Hash-partition `columns` by `keys` and pack one block per non-empty partition."""
    partition_ids = (mix64(keys.astype(np.uint64)) % partitions).astype(
        np.min_scalar_type(partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    counts = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(counts)
    blocks = (
        Ragged(column[order], lengths_to_offsets(counts[nonempty_ids])).to_binary()
        for column in columns
    )
    return pa.record_batch(
        [nonempty_ids.astype(np.int32), *blocks],
        ["partition", *_column_names(len(columns))],
    )


def unpack_blocks(blocks: Batches, *dtypes: type) -> list[np.ndarray]:
    """Concatenate a partition's blocks into one NumPy array per column."""
    buffers = [bytearray() for _ in dtypes]
    for batch in blocks:
        for buffer, column in zip(buffers, batch.columns[1:], strict=True):
            buffer += Ragged.of_bytes(column).values.data
    return list(map(np.frombuffer, buffers, dtypes))


def _column_names(num_columns: int) -> list[str]:
    return [f"column_{i}" for i in range(num_columns)]
