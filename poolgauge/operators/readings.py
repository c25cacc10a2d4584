"""Build time series from stored rows by selecting runs and their pool readings.

A pool's series is keyed by name. A name occurs once per run, so series length is bounded by the
number of runs, regardless of the number of pools. Windows partitioned by name are therefore safe
at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from poolgauge.functions.sizes import space_used
from poolgauge.functions.times import to_calendar_date
from poolgauge.operators.skew import force_shuffle


def pool_history(
    pools: DataFrame, snapshots: DataFrame | None, **time_cols: Column
) -> DataFrame:
    """Join pool rows to their run's timestamp. Rows without a snapshot header are dropped.

    `time_cols` adds columns derived from `snap_timestamp`. Date arithmetic dominates the cost of
    most queries, so it is done once per run, before the join. If `snapshots` is None, the pool rows
    must carry their own timestamp. Spark broadcasts the headers only if they are small enough.
    """
    if snapshots is None:
        return pools.withColumns(time_cols)
    return pools.join(snapshots.withColumns(time_cols), "snap_id")


def latest_run_per_day(snapshots: DataFrame) -> DataFrame:
    """Return the header of the latest run for each calendar day, with `snap_day` added.

    Latest means highest `snap_id`, not latest timestamp. Runs with a null timestamp form one group.
    """
    return (
        snapshots.withColumn("snap_day", to_calendar_date("snap_timestamp"))
        .withColumn("highest", F.max("snap_id").over(Window.partitionBy("snap_day")))
        .filter("snap_id = highest")
        .drop("highest")
    )


def latest_dated_run_per_day(snapshots: DataFrame) -> DataFrame:
    """Return `latest_run_per_day`, excluding runs with a null timestamp."""
    return latest_run_per_day(snapshots.filter(col("snap_timestamp").isNotNull()))


def join_daily_runs(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter fact rows to `runs` and add the run columns.

    `runs` is collected to the driver and broadcast, so it should have at most a row or two per
    calendar day. The ids are pushed down to the scan, pruning all other runs' partitions and row
    groups.
    """
    runs_table = runs.toArrow()
    snap_ids_sql = ", ".join(
        f"{snap_id}L" for snap_id in runs_table["snap_id"].to_pylist()
    )
    headers = broadcast(runs.sparkSession.createDataFrame(runs_table, runs.schema))
    return facts.filter(f"snap_id IN ({snap_ids_sql or 'NULL'})").join(
        headers, "snap_id"
    )


def daily_readings(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return named pools' rows from each day's latest run, with `snap_day` and `space_used`.

    Rows with a null `space_used` are dropped.
    """
    return (
        join_daily_runs(pools, latest_dated_run_per_day(snapshots))
        .withColumn("space_used", space_used())
        .filter("name IS NOT NULL AND space_used IS NOT NULL")
    )


def complete_readings(history: DataFrame) -> DataFrame:
    """Add `space_used` and drop readings with a null name, timestamp or `space_used`."""
    return history.withColumn("space_used", space_used()).filter(
        "name IS NOT NULL AND snap_timestamp IS NOT NULL AND space_used IS NOT NULL"
    )


def history_bounds(history: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the min and max timestamp across all pools, or grouped by `group_cols`."""
    return history.groupBy(*group_cols).agg(
        F.min("snap_timestamp").alias("min_timestamp"),
        F.max("snap_timestamp").alias("max_timestamp"),
    )


def with_time_bounds(history: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the `history_bounds` columns to every row. Global bounds do not shuffle the rows."""
    bounds = history_bounds(history, group_cols)
    if group_cols:
        return history.join(force_shuffle(bounds), list(group_cols), "left")
    return history.withColumns(
        {bound: bounds.select(bound).scalar() for bound in bounds.columns}
    )


def endpoint_readings(history: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the readings at either of their `history_bounds`, flagged `is_first` and `is_last`."""
    timestamp = col("snap_timestamp")
    return (
        with_time_bounds(history, group_cols)
        .select(
            *history.columns,
            (timestamp == col("min_timestamp")).alias("is_first"),
            (timestamp == col("max_timestamp")).alias("is_last"),
        )
        .filter("is_first OR is_last")
    )


def filter_pool(history: DataFrame, name: str) -> DataFrame:
    """Return the rows whose pool name exactly matches `name`."""
    return history.filter(col("name") == name)


def sort_series(history: DataFrame, time_col: str = "snap_timestamp") -> DataFrame:
    """Order by pool name and time, nulls last."""
    return history.orderBy(asc_nulls_last("name"), asc_nulls_last(time_col))
