"""Queries that modify scratch copies of the stored tables and read back the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from poolgauge.jobs import merges, upkeep
from poolgauge.plans.inputs import create_empty_history
from poolgauge.schemas import SRC_POOL
from poolgauge.sources.scratch import create_scratch_folder
from poolgauge.sources.tables import Tables


def merge_pool_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the pool rows. Late corrections replace earlier values."""
    tables = Tables(spark, data_dir)
    history = create_empty_history(spark).load(tables.snapshots, tables.pool_snapshots)
    merged_df = merges.merge_pool_feed(
        history, tables.pool_feed, f"{history.folder}/quarantine"
    )
    return merged_df.select("snap_id", *SRC_POOL.names, "outcome")


def refresh_daily_pool_report(
    spark: SparkSession, data_dir: str, num_pending: int = 3
) -> DataFrame:
    """Incrementally refresh the daily pool report with the latest `num_pending` snapshots."""
    tables = Tables(spark, data_dir)
    pools = tables.pool_snapshots
    snapshots = tables.snapshots.filter(isnotnull("snap_timestamp"))
    pending_ids = sorted(
        row.snap_id for row in snapshots.orderBy(desc("snap_id")).take(num_pending)
    )
    report = merges.StoredDailyPoolReport(spark, create_scratch_folder(spark, "report"))
    report.rebuild(pools, snapshots.filter(~col("snap_id").isin(pending_ids)))
    for snap_id in pending_ids:
        report.apply(pools, snapshots, snap_id)
    return report.table.read()


def merge_file_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live files into the file register, flagging changes since the last snapshot."""
    tables = Tables(spark, data_dir)
    register = merges.FileRegister(spark, create_scratch_folder(spark, "register"))
    register.seed(tables.file_snapshots, tables.snapshots)
    register.merge(tables.src_file)
    return register.table.read()


def thin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history to one snapshot per day and return the outcome for each snapshot."""
    tables = Tables(spark, data_dir)
    return upkeep.thin_history(
        tables.snapshots,
        tables.pool_snapshots,
        tables.file_snapshots,
        create_empty_history(spark),
    )
