"""Helpers for materializing intermediate results in shared storage and joining them back."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from poolgauge.sources.scratch import StagedResult, stage

# Broadcast limit for rows with a few numeric columns: about 150 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def step(rows: DataFrame, plain: bool = False, **metrics: Column) -> StagedResult:
    """Write `rows` under `spark.checkpoint.dir`, and have Spark free the shuffles behind them.

    Otherwise shuffle files stay until a garbage collection, and those of all steps add up.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows, plain, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist `rows` to executor disk, which is far cheaper than Parquet for long arrays.

    Lineage is preserved, so the partitions of a lost executor are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def release(*steps: StagedResult) -> None:
    """Free the storage of staged results that are no longer needed."""
    for staged in steps:
        staged.release()


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured `row_count` is small enough. Assumes narrow `rows`."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def left_join_as_struct(
    documents: DataFrame, facts: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join `facts` as a nullable struct column; return the result and that column's name.

    `join_keys` maps columns of `facts` to expressions on `documents`, compared with null-safe
    equality. The generated column name is unique, so it cannot collide with those of `documents`.
    """
    name = f"facts_{uuid.uuid4().hex}"
    conditions = [col(name)[key].eqNullSafe(expr) for key, expr in join_keys.items()]
    return (
        documents.join(facts.select(struct("*").alias(name)), conditions, "left"),
        name,
    )


def estimate_num_partitions(documents: DataFrame, bytes_per_partition: int) -> int:
    """Return enough partitions to use every core and average at most `bytes_per_partition` of text."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, -(-total_bytes // bytes_per_partition))
