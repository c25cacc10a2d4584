"""Tests for performance at scale: column pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, desc, rank, spark_partition_id

from poolgauge.operators import forecast, skew
from poolgauge.plans.inputs import read_pools_and_snapshots
from tests.rows import collect_multiset, file_rows, make_file_row

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def executed_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key_expr = "if(id % 3 = 0, 0, id) AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS value"
    )


def test_linear_trend_prunes_columns_and_uses_partial_aggregation(
    spark, small_estate, executed_plan
):
    plan = executed_plan(
        forecast.linear_trend(*read_pools_and_snapshots(spark, small_estate))
    )
    assert (
        "struct<name:string,snap_id:bigint,total_mb:bigint,usable_file_mb:bigint>"
        in plan
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "partial_regr_slope" in plan


def test_capacity_forecast_sorts_timeline_once(spark, small_estate, executed_plan):
    plan = executed_plan(
        forecast.capacity_forecast(*read_pools_and_snapshots(spark, small_estate))
    )
    after_shuffle, before_shuffle = plan.split("Exchange rangepartitioning")
    assert after_shuffle.count("Sort [") == 1
    assert "Exchange" not in after_shuffle and "SortMergeJoin" not in before_shuffle


def test_capacity_forecast_scans_history_at_most_three_times(spark, small_estate):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pools_df, snapshots_df = read_pools_and_snapshots(spark, small_estate)
    forecast.capacity_forecast(
        pools_df.mapInArrow(count_rows, pools_df.schema), snapshots_df
    ).collect()
    assert rows_read.value <= 3 * pools_df.count()


def test_skew_safe_sort_spreads_hot_key_across_partitions(hot_rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes = collect_multiset(
        skew.sort_skew_safe(hot_rows, "key"), spark_partition_id()
    )
    assert max(partition_sizes.values()) < 7_000


def test_first_per_key_reduces_hot_key_before_shuffle(hot_rows, executed_plan):
    first_rows_df = skew.first_per_key(hot_rows, ["key"], asc("value"))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(first_rows_df).split("Exchange")[1],
    )
    assert collect_multiset(first_rows_df) == collect_multiset(
        hot_rows.groupBy("key").min("value")
    )


def test_join_with_aggregate_splits_skewed_partition(hot_rows, settings, executed_plan):
    settings(
        NO_BROADCAST_SETTINGS
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    counts_df = skew.force_shuffle(hot_rows.groupBy("key").count())
    assert "skew=true" in executed_plan(hot_rows.join(counts_df, "key"))


def test_bucketed_rank_matches_window_rank(spark):
    value_expr = "shiftright(xxhash64(id), int(id % 64)) AS value"
    df = spark.range(3000).selectExpr("id % 2 AS pool", value_expr)
    window_rank = rank().over(Window.partitionBy("pool").orderBy(desc("value")))
    assert collect_multiset(
        skew.rank_descending(df, "pool", "value", "rank")
    ) == collect_multiset(df.select("*", window_rank))
