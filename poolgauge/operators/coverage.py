"""Snapshot schedule coverage: upcoming snapshot times and missed collections."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from poolgauge.functions.times import to_calendar_date
from poolgauge.operators.readings import pool_history

CADENCES = {"daily": timedelta(hours=24), "five_minutes": timedelta(minutes=5)}


def snapshot_calendar(
    history: DataFrame, cadences: Mapping[str, timedelta] = CADENCES, steps: int = 5
) -> DataFrame:
    """Return each pool's next `steps` snapshot times after its latest reading, for each cadence."""
    schedules = [
        struct(lit(cadence).alias("cadence"), lit(interval).alias("every"))
        for cadence, interval in cadences.items()
    ]
    due_at = col("start") + col("every") * col("step")
    return (
        history.filter("name IS NOT NULL AND snap_timestamp IS NOT NULL")
        .groupBy("name")
        .agg(F.max("snap_timestamp").alias("start"))
        .select("name", "start", inline(array(schedules)))
        .withColumn("step", explode(sequence(lit(1), lit(steps))))
        .select("name", "cadence", "step", due_at.alias("due_at"))
    )


def snapshot_coverage(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the collection runs, pools seen and pools in the daily report for each calendar day.

    `out_of_order` flags days where the highest `snap_id` is not the latest run.
    """
    runs = snapshots.withColumn("snap_day", to_calendar_date("snap_timestamp")).filter(
        "snap_day IS NOT NULL"
    )
    runs_per_day = runs.groupBy("snap_day").agg(
        count("*").alias("runs"),
        F.max("snap_id").alias("daily_snap_id"),
        (F.max("snap_timestamp") > max_by("snap_timestamp", "snap_id")).alias(
            "out_of_order"
        ),
    )
    is_daily = col("snap_id") == F.max("snap_id").over(Window.partitionBy("snap_day"))
    pools_per_day = (
        pool_history(
            pools.filter(isnotnull("name")), runs.withColumn("is_daily", is_daily)
        )
        .groupBy("snap_day", "name")
        .agg(bool_or("is_daily").alias("reported"))
        .groupBy("snap_day")
        .agg(
            count("*").alias("pools_seen"), count_if("reported").alias("pools_reported")
        )
    )
    calendar = runs.agg(sequence(F.min("snap_day"), F.max("snap_day")).alias("days"))
    return (
        calendar.select(explode("days").alias("snap_day"))
        .join(runs_per_day, "snap_day", "left")
        .join(pools_per_day, "snap_day", "left")
        .fillna(
            {"runs": 0, "pools_seen": 0, "pools_reported": 0, "out_of_order": False}
        )
        .select(
            "snap_day",
            "runs",
            "daily_snap_id",
            "pools_seen",
            "pools_reported",
            "out_of_order",
        )
    )


def pool_reading_gaps(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the date ranges with no readings, from each pool's first day to the latest run day."""
    latest_day = snapshots.agg(to_calendar_date(F.max("snap_timestamp"))).scalar()
    next_day = lead("snap_day").over(Window.partitionBy("name").orderBy("snap_day"))
    gap_end = coalesce(date_sub("next_day", 1), latest_day)
    return (
        pool_history(pools, snapshots)
        .filter("name IS NOT NULL AND snap_timestamp IS NOT NULL")
        .select("name", to_calendar_date("snap_timestamp").alias("snap_day"))
        .withColumn("next_day", next_day)
        .withColumn("gap_end", gap_end)
        .filter("gap_end > snap_day")
        .select(
            "name",
            date_add("snap_day", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "snap_day").alias("missed_days"),
            isnull("next_day").alias("still_missing"),
        )
    )
