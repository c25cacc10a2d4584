"""Time series queries on pool usage and snapshot coverage."""

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import coverage, series
from poolgauge.plans.inputs import (
    read_pools_and_snapshots,
    read_daily_readings,
    read_history,
)


def pool_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series per pool, with the daily change and a 7-day moving average."""
    return series.pool_daily_series(read_daily_readings(spark, data_dir))


def monthly_pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's monthly opening, closing and peak usage."""
    return series.monthly_pool_summary(*read_pools_and_snapshots(spark, data_dir))


def fleet_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily capacity, usage and low-space pool counts, by redundancy and overall."""
    return series.fleet_capacity_rollup(read_daily_readings(spark, data_dir))


def pool_configuration_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's periods of constant group number, redundancy and size."""
    return series.pool_configuration_periods(read_history(spark, data_dir))


def low_space_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a pool had under 10% of its capacity left."""
    return series.low_space_episodes(read_history(spark, data_dir))


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a pool's daily change in usage is an outlier."""
    return series.usage_anomalies(read_daily_readings(spark, data_dir))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pool's next expected snapshot times under the daily and five-minute schedules."""
    return coverage.snapshot_calendar(read_history(spark, data_dir))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per calendar day, whether collection ran and the daily report's pool count."""
    return coverage.snapshot_coverage(*read_pools_and_snapshots(spark, data_dir))


def pool_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a pool is missing its daily snapshot."""
    return coverage.pool_reading_gaps(*read_pools_and_snapshots(spark, data_dir))
