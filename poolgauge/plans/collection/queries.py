"""Queries that run collection against a scratch history and return the stored results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolgauge.jobs import collect
from poolgauge.jobs.nightly import run_nightly
from poolgauge.operators.quality import column_profile
from poolgauge.plans.inputs import (
    DEFAULT_AS_OF,
    create_empty_history,
    create_scratch_history,
)
from poolgauge.sources.scratch import create_scratch_folder
from poolgauge.sources.tables import Tables


def create_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed history tables, load the stored history, and profile their columns."""
    tables = Tables(spark, data_dir)
    history = create_empty_history(spark).create()
    history.load(
        tables.snapshots, tables.pool_snapshots, tables.file_snapshots
    ).create()
    return column_profile(
        {name: table.read() for name, table in history.tables.items()}
    )


def take_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Take a snapshot of the live sources and return its stored file rows."""
    history = create_scratch_history(spark, data_dir)
    snap_id = collect.take_snapshot(history, Tables(spark, data_dir).live, as_of)
    return history.snapshots.read().join(
        history.file_snapshots.read([snap_id]), "snap_id"
    )


def scheduled_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    num_runs: int = 3,
) -> DataFrame:
    """Return a new history's pool rows after `num_runs` daily runs scheduled from `as_of`."""
    history = create_empty_history(spark).create()
    for run_time in collect.get_scheduled_times(as_of, num_runs):
        collect.take_snapshot(history, Tables(spark, data_dir).live, run_time)
    return history.snapshots.read().join(history.pool_snapshots.read(), "snap_id")


def nightly_capacity_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Take a snapshot, publish the reports and the forecast, and return the run summary."""
    history = create_scratch_history(spark, data_dir)
    output_dir = create_scratch_folder(spark, "nightly")
    return run_nightly(Tables(spark, data_dir).live, history.folder, output_dir, as_of)
