"""Incremental merges into stored tables, rewriting only the affected run or day partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, isnull, lit, when

from poolgauge.functions.times import to_calendar_date
from poolgauge.operators.feed import (
    newest_readings,
    filter_valid_messages,
    filter_invalid_messages,
)
from poolgauge.operators.file_states import (
    filter_latest_file_run,
    filter_identified_files,
)
from poolgauge.operators.readings import join_daily_runs, latest_dated_run_per_day
from poolgauge.schemas import (
    DATE,
    FILE_KEY,
    LONG,
    POOL_SIZE_FIELDS,
    READING_KEY,
    STRING,
    build_schema,
)
from poolgauge.session import run_concurrently
from poolgauge.sources.history import History
from poolgauge.sources.outputs import Table
from poolgauge.sources.publishing import publish
from poolgauge.sources.scratch import stage


def merge_pool_feed(
    history: History, feed: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the feed into the history, keeping the latest message for each reading key.

    Adds headers for new runs and quarantines messages missing a snapshot ID, timestamp or pool.
    Returns all stored pool rows with an `outcome` of `replaced`, `inserted` or `kept`.
    """
    table = history.pool_snapshots
    updates = stage(newest_readings(filter_valid_messages(feed))).rows
    snap_ids = table.partitions_in(updates)
    existing = table.read(snap_ids)
    merged = existing.join(updates, READING_KEY, "left_anti").unionByName(
        updates.to(table.schema)
    )
    run_concurrently(
        history.spark,
        lambda: table.replace(merged.hint("rebalance", "snap_id"), snap_ids),
        lambda: publish(filter_invalid_messages(feed), quarantine_path),
    )
    new_run_rows = updates.join(history.snapshots.read(), "snap_id", "left_anti")
    history.snapshots.append(newest_readings(new_run_rows, ["snap_id"]))

    update_keys = updates.select(*READING_KEY, lit("replaced").alias("outcome"))
    existing_keys = (
        existing.select(READING_KEY).distinct().join(update_keys, READING_KEY, "left")
    )
    current = table.read()
    is_affected = col("snap_id").isin(snap_ids)
    return (
        current.filter(is_affected)
        .join(existing_keys.fillna({"outcome": "kept"}), READING_KEY, "left")
        .fillna({"outcome": "inserted"})
        .unionByName(current.filter(~is_affected).withColumn("outcome", lit("kept")))
    )


class StoredDailyPoolReport:
    """Materialized daily pool report, updated incrementally one snapshot at a time."""

    SCHEMA = build_schema(snap_day=DATE, name=STRING, snap_id=LONG, **POOL_SIZE_FIELDS)
    RUNS = build_schema(snap_day=DATE, snap_id=LONG)

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/rows", self.SCHEMA, partition_by="snap_day")
        # Track each day's run in a separate table, because a run with no pools produces no rows.
        self.runs = Table(spark, f"{path}/runs", self.RUNS, partition_by="snap_day")

    def rebuild(self, pools: DataFrame, snapshots: DataFrame) -> None:
        """Fully refresh the report, skipping runs with a null timestamp."""
        daily_runs = latest_dated_run_per_day(snapshots)
        self.runs.overwrite(daily_runs)
        self.table.overwrite(join_daily_runs(pools, daily_runs))

    def apply(self, pools: DataFrame, snapshots: DataFrame, snap_id: int) -> None:
        """Overwrite the run's day partition, unless a later run was already applied for that day.

        To recover from a failure, apply the same run again.
        """
        in_run = col("snap_id") == snap_id
        run_df = snapshots.filter(in_run).withColumn(
            "snap_day", to_calendar_date("snap_timestamp")
        )
        header = run_df.first()
        if header is None or header.snap_day is None:
            return
        day = header.snap_day
        if self.runs.read([day]).filter(col("snap_id") > snap_id).isEmpty():
            self.runs.replace(run_df, [day])
            self.table.replace(
                pools.filter(in_run).withColumn("snap_day", lit(day)), [day]
            )


class FileRegister:
    """Table of all known files and their change state as of the latest merge."""

    SCHEMA = build_schema(
        **dict.fromkeys(FILE_KEY, LONG), old_space=LONG, new_space=LONG, state=STRING
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SCHEMA)

    def seed(self, files: DataFrame, snapshots: DataFrame) -> None:
        """Initialize the table from the latest completed run that contains files."""
        latest = filter_identified_files(
            filter_latest_file_run(files, snapshots)
        ).groupBy(FILE_KEY)
        max_space = F.max("space_allocated")
        initial_df = latest.agg(
            max_space.alias("old_space"), max_space.alias("new_space")
        )
        self.table.overwrite(initial_df.withColumn("state", lit("unchanged")))

    def merge(self, live_files: DataFrame) -> None:
        """Mark each file `created`, `dropped`, `resized` or `unchanged`. Drops are soft deletes."""
        was_live = col("state") != "dropped"
        existing_df = self.table.read().select(
            *FILE_KEY,
            when(was_live, col("new_space"))
            .otherwise(col("old_space"))
            .alias("old_space"),
            was_live.alias("was_live"),
        )
        live_df = live_files.groupBy(FILE_KEY).agg(
            F.max("space").alias("new_space"), lit(True).alias("is_live")
        )
        state = (
            when(isnull("is_live"), "dropped")
            .when(expr("was_live IS NOT TRUE"), "created")
            .when(equal_null("old_space", "new_space"), "unchanged")
            .otherwise("resized")
        )
        self.table.overwrite(
            existing_df.join(live_df, FILE_KEY, "full").withColumn("state", state)
        )
