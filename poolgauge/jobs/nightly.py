"""Nightly job that takes a snapshot, then publishes all reports and the forecast."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from poolgauge.functions.sizes import space_used
from poolgauge.functions.times import wall_clock_literal
from poolgauge.jobs import exports
from poolgauge.jobs.collect import take_snapshot
from poolgauge.sources.filesystem import Location
from poolgauge.sources.history import History
from poolgauge.sources.tables import LiveSources


def run_nightly(
    sources: LiveSources,
    history_dir: str,
    output_dir: str,
    run_time: datetime,
    compressed: bool = True,
) -> DataFrame:
    """Take a snapshot at `run_time`, publish all outputs from the history and return a summary.

    `run_time` is the idempotency key. After a failure at any point, retrying with the same time
    and directories completes the outputs without taking a duplicate snapshot. See
    `exports.report_paths` for the output locations.

    Every run exports the full history, which is many times larger as plain text than as stored.
    The CSV files are therefore gzipped unless `compressed` is False.
    """
    history = History(sources.pools.sparkSession, history_dir)
    snap_id = _get_or_create_snapshot(history, sources, output_dir, run_time)
    snapshots = history.snapshots.read()
    pools = history.pool_snapshots.read()
    files = history.file_snapshots.read()
    exports.publish_reports(pools, files, snapshots, output_dir, compressed=compressed)
    return build_run_summary(history.pools(), snap_id)


def build_run_summary(pools: DataFrame, snap_id: int) -> DataFrame:
    """Return each pool in a run with its change in used space since its previous reading."""
    previous = (
        pools.filter(col("snap_id") < snap_id)
        .groupBy("name")
        .agg(
            F.max("snap_id").alias("previous_snap_id"),
            max_by(space_used(), "snap_id").alias("previous_used"),
        )
    )
    return (
        pools.filter(col("snap_id") == snap_id)
        .join(previous, "name", "left")
        .select(
            "name",
            "snap_id",
            "total_mb",
            "usable_file_mb",
            space_used().alias("space_used"),
            "previous_snap_id",
            (space_used() - col("previous_used")).alias("change_mb"),
        )
    )


def _get_or_create_snapshot(
    history: History, sources: LiveSources, output_dir: str, run_time: datetime
) -> int:
    # The marker distinguishes a retry of this job from an unrelated run with the same timestamp.
    def get_marker(snap_id: int) -> Location:
        return Location(
            history.spark, f"{output_dir}/_runs/{run_time:%Y%m%dT%H%M%S.%f}-{snap_id}"
        )

    snapshots = history.snapshots.read()
    matching_id = when(
        col("snap_timestamp") == wall_clock_literal(run_time), col("snap_id")
    )
    existing_id, max_id = snapshots.agg(F.max(matching_id), F.max("snap_id")).first()
    if existing_id is not None and get_marker(existing_id).exists():
        return existing_id
    next_marker = get_marker((max_id or 0) + 1)
    if not next_marker.exists():
        next_marker.create()
    return take_snapshot(history, sources, run_time)
