"""Queries on the current contents of the storage system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import hierarchy, inventory
from poolgauge.plans.inputs import DEFAULT_AS_OF
from poolgauge.sources.tables import Tables


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every current file alias with its full path, pool, database and sizes."""
    return inventory.file_inventory(Tables(spark, data_dir).live)


def resolve_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the alias catalog to full paths, including directories."""
    return hierarchy.resolve_paths(Tables(spark, data_dir).src_alias).select(
        "group_number",
        "reference_index",
        "file_number",
        "alias_directory",
        "depth",
        "path",
    )


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive file count and space usage of each directory."""
    return inventory.directory_usage(Tables(spark, data_dir).live)


def unreachable_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreachable aliases that the inventory omits, with the cause."""
    return hierarchy.unreachable_aliases(Tables(spark, data_dir).src_alias).select(
        "group_number",
        "name",
        "parent_index",
        "reference_index",
        "alias_directory",
        "cause",
    )


def catalog_file_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling aliases and orphaned files that use space but have no alias."""
    tables = Tables(spark, data_dir)
    return inventory.catalog_file_mismatches(tables.src_alias, tables.src_file)


def file_age_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each pool's current files by type and age."""
    tables = Tables(spark, data_dir)
    return inventory.file_age_profile(tables.src_file, tables.src_pool, as_of.date())
