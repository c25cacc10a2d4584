"""Intermediate queries used by the inventory, the daily reports and the forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from poolgauge.functions import paths, times
from poolgauge.functions.sizes import space_used
from poolgauge.operators import forecast, hierarchy, inventory, readings
from poolgauge.operators.file_states import of_growth_types
from poolgauge.plans.inputs import read_pools_and_snapshots, read_history
from poolgauge.schemas import FILE_KEY, POOL_HISTORY
from poolgauge.sources.tables import Tables


def scan_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live pools as a snapshot would record them."""
    return Tables(spark, data_dir).src_pool


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live files with columns renamed to match the history schema."""
    return inventory.current_files(Tables(spark, data_dir).src_file)


def scan_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alias catalog with flags for traversal roots and file name entries."""
    flag_columns = {
        "is_top": hierarchy.is_top(),
        "is_file_name": hierarchy.is_file_name(),
    }
    return Tables(spark, data_dir).src_alias.withColumns(flag_columns)


def join_alias_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aliases that belong to a known pool, with the pool name added."""
    tables = Tables(spark, data_dir)
    return inventory.with_pool_name(tables.src_alias, tables.src_pool)


def join_alias_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every file alias, including unreachable ones, to the file it references."""
    tables = Tables(spark, data_dir)
    file_aliases_df = tables.src_alias.filter(hierarchy.is_file_name())
    return inventory.join_aliases_to_files(file_aliases_df, tables.src_file).select(
        "name", "parent_index", *FILE_KEY, "bytes", "space_allocated", "file_type"
    )


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored path with the report columns derived from it."""
    db_name = paths.path_db_name("full_path")
    return (
        Tables(spark, data_dir)
        .file_snapshots.select("full_path")
        .distinct()
        .select(
            "full_path",
            paths.path_pool_name("full_path").alias("pool_name"),
            db_name.alias("db_name"),
            paths.default_db_name(db_name).alias("reported_db_name"),
            paths.spreadsheet_safe_path("full_path").alias("exported_path"),
        )
    )


def filter_growth_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the file snapshots to the file types used for growth tracking."""
    return of_growth_types(Tables(spark, data_dir).file_snapshots)


def join_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool rows from each day's latest snapshot, with the selected day and run."""
    tables = Tables(spark, data_dir)
    return readings.join_daily_runs(
        tables.pool_snapshots, readings.latest_run_per_day(tables.snapshots)
    )


def pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized time series used by all forecasts, sorted by name and time."""
    history_df = read_history(spark, data_dir).select(POOL_HISTORY.names)
    return readings.sort_series(history_df).withColumn("space_used", space_used())


def history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading timestamps across all pools."""
    return readings.history_bounds(read_history(spark, data_dir))


def endpoint_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at the start and end of the history. A pool's fill date requires both."""
    endpoint_labels = array(
        when(col("is_first"), "first"), when(col("is_last"), "last")
    )
    return readings.endpoint_readings(read_history(spark, data_dir)).select(
        *POOL_HISTORY.names, explode(array_compact(endpoint_labels)).alias("endpoint")
    )


def join_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to each pool's fill date calculation."""
    return forecast.endpoint_growth(
        *read_pools_and_snapshots(spark, data_dir), keep=["snap_id"]
    ).select(
        "name",
        col("opening.used").alias("first_used"),
        col("closing.used").alias("last_used"),
        "days_measured",
        "closing.total_mb",
        "closing.usable_file_mb",
    )


def reading_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return the time columns that reports and forecasts derive from each reading's timestamp."""
    timestamp = col("snap_timestamp")
    time_columns = {
        "snap_day": times.to_calendar_date(timestamp),
        "snaptime": times.timestamp_text(timestamp),
        "epoch_second": times.epoch_seconds(timestamp, zone),
        "local_day_epoch": times.epoch_from_parts(timestamp, zone),
        "twelve_months_later": times.add_months_sticky(timestamp, 12),
        "one_year_later": times.add_years(timestamp),
    }
    history_df = readings.pool_history(
        *read_pools_and_snapshots(spark, data_dir), **time_columns
    )
    return history_df.select("name", "snap_id", *time_columns)


def union_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union every pool's readings and projections into one timeline."""
    return forecast.usage_timeline(*read_pools_and_snapshots(spark, data_dir))


def timeline_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline with its global time bounds, for plotting all pools on one axis."""
    return readings.with_time_bounds(union_timeline(spark, data_dir))


def distinct_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily timeline for all pools, including those excluded from the capacity report."""
    return forecast.timeline_by_day(union_timeline(spark, data_dir))
