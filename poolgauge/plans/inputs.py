"""Shared inputs for the named queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators.readings import daily_readings, pool_history
from poolgauge.sources.history import History
from poolgauge.sources.scratch import create_scratch_folder
from poolgauge.sources.tables import Tables

# The live tables have no snapshot timestamp. Queries that need one default to this fixed value so
# that results are deterministic for a given data directory.
DEFAULT_AS_OF = datetime(2024, 3, 15)


def read_pools_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored pool rows and the snapshot headers."""
    tables = Tables(spark, data_dir)
    return tables.pool_snapshots, tables.snapshots


def read_files_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored file rows and the snapshot headers."""
    tables = Tables(spark, data_dir)
    return tables.file_snapshots, tables.snapshots


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pool rows with their snapshot timestamps."""
    return pool_history(*read_pools_and_snapshots(spark, data_dir))


def read_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pool usage at each day's last snapshot, excluding rows with a null name or usage."""
    return daily_readings(*read_pools_and_snapshots(spark, data_dir))


def create_empty_history(spark: SparkSession) -> History:
    """Create an empty history in a new scratch directory."""
    return History(spark, create_scratch_folder(spark, "history"))


def create_scratch_history(spark: SparkSession, data_dir: str) -> History:
    """Create a scratch history that extends the stored one without modifying the input."""
    return create_empty_history(spark).continue_from(data_dir)
