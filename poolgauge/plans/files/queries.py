"""Queries on space usage and growth by file and database."""

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import databases, file_history
from poolgauge.plans.inputs import read_files_and_snapshots
from poolgauge.sources.scratch import create_scratch_folder


def growth_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily space usage per database for the five file types that drive growth."""
    return databases.growth_by_file_type(*read_files_and_snapshots(spark, data_dir))


def database_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each database's space usage 3, 6 and 12 months ahead."""
    return databases.database_forecast(*read_files_and_snapshots(spark, data_dir))


def database_pool_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the databases in each pool by current space usage."""
    return databases.database_pool_shares(*read_files_and_snapshots(spark, data_dir))


def database_byte_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each database's time-weighted space usage per month."""
    return databases.database_byte_days(*read_files_and_snapshots(spark, data_dir))


def shared_pool_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of pools linked by shared databases."""
    return databases.shared_pool_groups(*read_files_and_snapshots(spark, data_dir))


def file_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files created, dropped, grown and shrunk per pool between file snapshot days."""
    return file_history.file_churn(*read_files_and_snapshots(spark, data_dir))


def file_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each file was first seen, last seen and dropped, and its peak size."""
    return file_history.file_lifetimes(*read_files_and_snapshots(spark, data_dir))


def top_growing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files by growth in each pool."""
    return file_history.top_growing_files(*read_files_and_snapshots(spark, data_dir))
