"""Queries that report constraint violations and inconsistencies in the stored data."""

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import quality
from poolgauge.sources.tables import Tables


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and incomplete keys in the history and the feed."""
    tables = Tables(spark, data_dir)
    return quality.check_unique_keys(
        tables.snapshots, tables.pool_snapshots, tables.file_snapshots, tables.pool_feed
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned history rows that reference a missing pool row or snapshot header."""
    tables = Tables(spark, data_dir)
    return quality.check_foreign_keys(
        tables.snapshots, tables.pool_snapshots, tables.file_snapshots
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with invalid sizes or strings over the length limit, per snapshot."""
    tables = Tables(spark, data_dir)
    return quality.check_value_rules(tables.pool_snapshots, tables.file_snapshots)


def path_convention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored paths that violate the pool/database/type convention."""
    return quality.path_convention_audit(Tables(spark, data_dir).file_snapshots)


def multi_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files listed more than once in a snapshot, and the space a naive sum overcounts."""
    return quality.multi_name_files(Tables(spark, data_dir).file_snapshots)


def pool_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pool's reported usage against the total size of its files."""
    tables = Tables(spark, data_dir)
    return quality.pool_file_reconciliation(
        tables.pool_snapshots, tables.file_snapshots
    )
