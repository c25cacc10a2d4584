"""History table maintenance: run statistics, downsampling and compaction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from poolgauge.operators.quality import count_rows_per_run
from poolgauge.operators.readings import join_daily_runs, latest_run_per_day
from poolgauge.session import run_concurrently
from poolgauge.sources.history import History
from poolgauge.sources.outputs import RETAINED_VERSIONS


def list_runs(history: History) -> DataFrame:
    """Return each completed run with its `pool_rows` and `file_rows` counts."""
    snapshots = history.snapshots.read()
    counts = count_rows_per_run(
        pool_rows=history.pool_snapshots.read(), file_rows=history.file_snapshots.read()
    )
    return snapshots.join(counts, "snap_id", "left").fillna(0)


def compute_run_totals(history: History) -> DataFrame:
    """Return row counts and size totals per completed run, for reconciling a copy or rewrite."""

    def aggregate_by_run(df: DataFrame, count_alias: str, size_col: str) -> DataFrame:
        total_size = F.sum(col(size_col).cast("decimal(38, 0)")).alias(size_col)
        return df.groupBy("snap_id").agg(count("*").alias(count_alias), total_size)

    snapshots = history.snapshots.read()
    pools = aggregate_by_run(
        history.pool_snapshots.read(), "pool_rows", "usable_file_mb"
    )
    files = aggregate_by_run(history.file_snapshots.read(), "file_rows", "bytes")
    runs = (
        snapshots.join(pools, "snap_id", "left")
        .join(files, "snap_id", "left")
        .fillna(0)
    )
    return runs.select(
        *snapshots.columns, "pool_rows", "file_rows", "usable_file_mb", "bytes"
    )


def thin_history(
    snapshots: DataFrame, pools: DataFrame, files: DataFrame, target: History
) -> DataFrame:
    """Copy each day's last run into the empty history `target`, without modifying the input.

    Returns each input run's `outcome` (`kept`, `superseded` or `headerless`) and its row counts
    before and after downsampling. Both histories produce identical daily reports.
    """
    daily_runs = latest_run_per_day(snapshots)
    target.load(
        daily_runs,
        join_daily_runs(pools, daily_runs),
        join_daily_runs(files, daily_runs),
    )
    tables = {
        "pool_rows": pools,
        "file_rows": files,
        "pool_rows_after": target.pool_snapshots.read(),
        "file_rows_after": target.file_snapshots.read(),
    }
    outcome = (
        when(col("headers_after") > 0, "kept")
        .when(col("headers") > 0, "superseded")
        .otherwise("headerless")
    )
    counts = count_rows_per_run(
        headers=snapshots, headers_after=target.snapshots.read(), **tables
    )
    return counts.select("snap_id", outcome.alias("outcome"), *tables)


def compact_history(history: History, retain: int = RETAINED_VERSIONS) -> list[str]:
    """Compact each table's small files into fewer files clustered by run, preserving all rows.

    Deletes superseded versions written by this process, except for the latest `retain`.
    Returns the remaining superseded paths, which are safe to delete once in-flight queries
    have finished.
    """
    tables = history.tables.values()
    run_concurrently(
        history.spark, *(partial(table.compact, retain) for table in tables)
    )
    return [path for table in tables for path in table.superseded()]
