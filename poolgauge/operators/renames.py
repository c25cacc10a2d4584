"""Track pools across renames, which would otherwise split their time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    min_by,
    when,
)

from poolgauge.operators.forecast import one_year_forecast
from poolgauge.operators.readings import pool_history
from poolgauge.sources.scratch import stage


def pool_renames(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each pool name with `renamed_to`, `renamed_at` and its resolved `current_name`.

    A was renamed to B if, under the same pool number, A's last reading overall is immediately
    followed by B's first, and no other reading shares that number in either run. Swapping numbers
    is not a rename. Readings with a null name or timestamp are ignored.
    """
    readings = _named_readings(pools, snapshots)
    run_ranges = stage(
        readings.groupBy("name").agg(
            F.min("snap_id").alias("first_run"),
            F.max("snap_id").alias("last_run"),
            min_by("snap_timestamp", "snap_id").alias("first_read_at"),
        )
    ).rows
    last_runs = run_ranges.selectExpr("name", "last_run AS snap_id")
    first_runs = run_ranges.selectExpr(
        "name AS renamed_to", "first_run AS next_run", "first_read_at AS renamed_at"
    )
    renames = stage(
        _detect_name_changes(readings)
        .join(last_runs, ["name", "snap_id"])
        .join(first_runs, ["renamed_to", "next_run"])
        .select("name", "renamed_to", "renamed_at")
    ).rows
    name_mapping = run_ranges.select("name").join(
        _resolve_rename_chains(renames), "name", "left"
    )
    return name_mapping.withColumn("current_name", coalesce("current_name", "name"))


def forecast_across_renames(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return `pool_renames` with each merged series' `series_readings` and one-year forecast."""
    name_mapping = stage(pool_renames(pools, snapshots)).rows
    resolved_pools = pools.join(name_mapping.select("name", "current_name"), "name")
    forecasts = one_year_forecast(
        resolved_pools, _timestamped_snapshots(snapshots), series=["current_name"]
    )
    return name_mapping.join(forecasts, "current_name").select(
        *name_mapping.columns, col("rows").alias("series_readings"), "forecasted_space"
    )


def _timestamped_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(isnotnull("snap_timestamp"))


def _named_readings(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    return pool_history(
        pools.filter(isnotnull("name")), _timestamped_snapshots(snapshots)
    )


def _detect_name_changes(readings: DataFrame) -> DataFrame:
    """Find name changes between a pool number's consecutive runs, each with exactly one reading."""
    # Aggregating to one row per run keeps window partitions small even if many pools share a number.
    unique_name = when(count("*") == 1, any_value("name")).alias("name")
    run_window = Window.partitionBy("group_number").orderBy("snap_id")
    return (
        readings.groupBy("group_number", "snap_id")
        .agg(unique_name)
        .withColumn("renamed_to", lead("name").over(run_window))
        .withColumn("next_run", lead("snap_id").over(run_window))
        .filter("name != renamed_to")
    )


def _resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Resolve `current_name` by pointer jumping: a chain of n renames takes log n iterations."""
    chains = renames.withColumn("current_name", col("renamed_to"))
    while True:
        next_hops = chains.selectExpr("name AS current_name", "current_name AS further")
        staged = stage(
            chains.join(next_hops, "current_name", "left"), moved=count("further")
        )
        resolved_name = coalesce("further", "current_name").alias("current_name")
        chains = staged.rows.select(*renames.columns, resolved_name)
        if not staged.metrics["moved"]:
            return chains
