"""Skew-safe helpers for sorting, joining, deduplicating and ranking data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
)

from poolgauge.functions import ColumnOrName

# Ranking uses log-scale buckets about 0.1% wide, so a bigint needs fewer than 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def sort_skew_safe(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort ascending with nulls last.

    A plain sort sends all rows with equal keys to one task. Breaking ties by input partition ID
    lets Spark distribute them, even when they are exact duplicates.
    """
    return (
        df.withColumn("_tie_break", spark_partition_id())
        .orderBy(*map(asc_nulls_last, keys), "_tie_break")
        .drop("_tie_break")
    )


def force_shuffle(df: DataFrame) -> DataFrame:
    """Insert a shuffle between an aggregation and a join on the same key.

    Adaptive query execution (AQE) splits a skewed join partition only if no upstream or downstream
    aggregation reuses the join's partitioning. Apply this to the smaller dataset: the aggregated
    input to a join, or the output of a selective join.
    """
    return df.hint("rebalance")


def find_missing_keys(
    df: DataFrame, reference_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct `key` values in `df` that are missing from `reference_df` (null-safe).

    Both sides are reduced to their keys before a single shuffle, and neither is broadcast.
    """
    return (
        reference_df.select(*key, lit(True).alias("_known"))
        .union(df.select(*key, lit(False)))
        .groupBy(*key)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark pushes the limit below the shuffle, so each task emits at most one row per key,
    regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def rank_descending(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the same group with a greater `value_col`.

    To avoid sorting a whole group in one task, equal values are aggregated, ranked within
    log-scale buckets, and offset by the row count of the higher buckets. `group_col` and
    `value_col` must not contain nulls. `df` is scanned several times, so materialize it first if
    it is expensive to compute.
    """
    value = col(value_col).cast("double")
    bucket = signum(value) * floor(log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    counts_df = (
        df.groupBy(group_col, value_col)
        .agg(count("*").alias("rows"))
        .withColumn("band", bucket)
    )

    def count_preceding_rows(partition_cols: list[str], order_col: str) -> Column:
        running_window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return F.sum("rows").over(running_window) - col("rows")

    bucket_offsets_df = (
        counts_df.groupBy(group_col, "band")
        .agg(F.sum("rows").alias("rows"))
        .select(
            group_col,
            "band",
            count_preceding_rows([group_col], "band").alias("in_higher_bands"),
        )
    )
    rank = (
        col("in_higher_bands")
        + count_preceding_rows([group_col, "band"], value_col)
        + 1
    )
    ranks_df = counts_df.join(bucket_offsets_df, [group_col, "band"]).select(
        group_col, value_col, rank.cast("int").alias(rank_col)
    )
    return df.join(ranks_df, [group_col, value_col]).select(*df.columns, rank_col)
