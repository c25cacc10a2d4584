"""Shared scratch space for intermediate results.

Iterative jobs materialize each step as Parquet under `spark.checkpoint.dir`. This truncates the
lineage, tolerates executor loss, and gives Spark accurate size statistics, so it broadcasts an
intermediate result only when that result is small.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from poolgauge.sources.filesystem import Location

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

# Directories created by this process. Nothing else is ever deleted.
_owned_folders: set[str] = set()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    scratch_dir = f"{_scratch_root(spark)}/poolgauge-{label}-{uuid.uuid4().hex}"
    _owned_folders.add(scratch_dir)
    return scratch_dir


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only after their results have been consumed."""
    for scratch_dir in list(_owned_folders):
        _release_folder(spark, scratch_dir)


@dataclass(frozen=True)
class StagedResult:
    """An intermediate result in scratch space, with the metrics observed while writing it.

    As a context manager, it returns its DataFrame on entry and deletes the staged files on exit.
    """

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: str

    def release(self) -> None:
        """Delete the staged files. `rows` cannot be read afterwards."""
        _release_folder(self.rows.sparkSession, self.folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def stage(rows: DataFrame, plain: bool = False, **metrics: Column) -> StagedResult:
    """Write `rows` to scratch space, computing the row count and `metrics` in the same pass.

    `plain` disables Parquet dictionary encoding and statistics, which only add overhead for hashes.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "step")
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    writer = rows.observe(
        observation, F.count(lit(1)).alias("rows"), *metric_columns
    ).write
    if plain:
        writer = writer.options(**_PLAIN_PARQUET_OPTIONS)
    writer.parquet(scratch_dir)
    observed = observation.get
    row_count = observed.pop("rows")
    return StagedResult(
        spark.read.schema(rows.schema).parquet(scratch_dir),
        row_count,
        observed,
        scratch_dir,
    )


def _release_folder(spark: SparkSession, scratch_dir: str) -> None:
    if scratch_dir in _owned_folders:
        _owned_folders.remove(scratch_dir)
        Location(spark, scratch_dir).remove()


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="poolgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
