"""Atomic snapshots of the live sources into the history tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from poolgauge.functions.times import wall_clock_literal
from poolgauge.operators.inventory import resolve_files
from poolgauge.operators.quality import find_orphan_rows, find_key_violations
from poolgauge.schemas import FILE_SNAPSHOTS
from poolgauge.session import run_concurrently
from poolgauge.sources.history import History
from poolgauge.sources.scratch import StagedResult, stage
from poolgauge.sources.tables import LiveSources

_RECORDED_FILE_COLUMNS = [name for name in FILE_SNAPSHOTS.names if name != "snap_id"]


class InvalidSourcesError(ValueError):
    """Raised when the live sources fail validation."""


def take_snapshot(
    history: History, sources: LiveSources, run_time: datetime | None = None
) -> int:
    """Write the pools and resolved files as a new snapshot at `run_time` (default: now).

    Returns the snapshot ID. If the job fails, its partial writes are not visible to readers, and
    the next attempt reuses the ID and overwrites them.
    """
    run_time = run_time or datetime.now()
    with build_validated_file_rows(sources) as files:
        snap_id = next_snapshot_id(history.snapshots.read())
        write_run_rows(history, snap_id, sources.pools, files)
    history.snapshots.append(build_run_header(history.spark, snap_id, run_time))
    return snap_id


def get_scheduled_times(
    created_at: datetime,
    runs: int,
    initial_delay: timedelta = timedelta(hours=1),
    interval: timedelta = timedelta(hours=24),
) -> list[datetime]:
    """Return the first `runs` execution times of a collection schedule."""
    return [created_at + initial_delay + i * interval for i in range(runs)]


def next_snapshot_id(snapshots: DataFrame) -> int:
    """Return the highest snapshot ID plus one, or 1 if there are no snapshots."""
    return (snapshots.agg(F.max("snap_id")).first()[0] or 0) + 1


def with_snapshot_id(df: DataFrame, snap_id: int) -> DataFrame:
    """Add a constant `snap_id` column."""
    return df.withColumn("snap_id", lit(snap_id).cast("long"))


def build_run_header(
    spark: SparkSession, snap_id: int, run_time: datetime
) -> DataFrame:
    """Build the header row holding a run's snapshot ID and timestamp."""
    return with_snapshot_id(spark.range(1, numPartitions=1), snap_id).select(
        "snap_id", wall_clock_literal(run_time).alias("snap_timestamp")
    )


def build_validated_file_rows(sources: LiveSources) -> StagedResult:
    """Validate the sources and return the staged file rows, without modifying the history."""
    _, _, staged_files = run_concurrently(
        sources.pools.sparkSession,
        lambda: _validate_pools(sources.pools),
        lambda: _require_non_empty(sources.files, "the file list is empty"),
        lambda: stage(resolve_files(sources).select(_RECORDED_FILE_COLUMNS)),
    )
    if not staged_files.count:
        raise InvalidSourcesError("no file name can be reached from the top of a pool")
    return staged_files


def write_run_rows(
    history: History, snap_id: int, pools: DataFrame, files: DataFrame
) -> None:
    """Overwrite a run's pool and file partitions. They are uncommitted until it has a header."""
    snap_ids = [snap_id]
    run_concurrently(
        history.spark,
        lambda: history.pool_snapshots.replace(
            with_snapshot_id(pools, snap_id), snap_ids
        ),
        lambda: history.file_snapshots.replace(
            with_snapshot_id(files, snap_id), snap_ids
        ),
    )
    orphans = find_orphan_rows(
        history.file_snapshots.read(snap_ids),
        history.pool_snapshots.read(snap_ids),
        ["group_number"],
    )
    _require_empty(
        orphans.select("group_number"), "files lie in a pool that was not recorded"
    )


def _validate_pools(pools: DataFrame) -> None:
    _require_non_empty(pools, "the pool list is empty")
    violations = find_key_violations(pools, ["group_number"]).unionByName(
        find_key_violations(pools, ["name"], nullable=True), allowMissingColumns=True
    )
    _require_empty(
        violations, "pool numbers must be filled, and numbers and names unique"
    )


def _require_non_empty(df: DataFrame, message: str) -> None:
    if df.isEmpty():
        raise InvalidSourcesError(message)


def _require_empty(df: DataFrame, message: str) -> None:
    if sample_row := df.first():
        raise InvalidSourcesError(f"{message}: {sample_row.asDict()}")
