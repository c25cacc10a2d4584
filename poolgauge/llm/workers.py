"""Helpers for running this package's array code in Spark's Python workers."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import poolgauge
from poolgauge.functions import ColumnOrName
from poolgauge.sources.filesystem import Location


def map_column(
    column: ColumnOrName,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply `func` to Arrow batches of `column`. It may return a batch's results in chunks."""
    _add_library_to_worker_path(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)
            # Workers are reused across tasks, so Arrow's pooled memory would stay allocated.
            pa.default_memory_pool().release_unused()

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)(column)


def map_column_scalar(
    column: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like `map_column`, with one result per batch. Several such UDFs can share a Python worker."""
    _add_library_to_worker_path(SparkSession.active())
    return arrow_udf(func, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    _add_library_to_worker_path(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to `PYTHONPATH` so local workers can import it even if it is not installed.

    Remote workers get it from `--py-files` or from their own installation.
    """
    environment = spark.sparkContext.environment
    paths = list(filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)))
    library_root = str(Path(poolgauge.__file__).resolve().parents[1])
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so executors do not need access to the file."""
    return spark.sparkContext.broadcast(Location(spark, path).read_text())
