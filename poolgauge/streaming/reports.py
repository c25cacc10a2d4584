"""Reports maintained incrementally from the pool feed and incoming file rows."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from poolgauge.functions.sizes import space_used
from poolgauge.functions.times import to_calendar_date
from poolgauge.operators.feed import (
    ARRIVAL_ORDER,
    newest_readings,
    filter_valid_messages,
)
from poolgauge.operators.file_states import (
    max_file_size,
    filter_identified_files,
    of_growth_types,
)
from poolgauge.operators.forecast import linear_trend
from poolgauge.operators.skew import first_per_key
from poolgauge.schemas import (
    DATE,
    DOUBLE,
    FILE_KEY,
    FILE_SNAPSHOTS,
    LONG,
    POOL_SIZE_FIELDS,
    READING_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from poolgauge.sources.scratch import stage
from poolgauge.streaming.job import StreamJob
from poolgauge.task_sizes import ROWS_PER_TASK, small_tasks


class DailySnapshots(StreamJob):
    """Maintains each day's latest snapshot ID. Late rows are counted but otherwise ignored.

    A row is late if it arrives after the `grace` period that follows the end of its day. Lateness
    is based on the row's own `arrived_at` rather than a watermark, so the result does not depend
    on batch boundaries. The state is one row per day.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.grace = grace
        schema = build_schema(
            snap_day=DATE, snap_id=LONG, on_time_rows=LONG, late_rows=LONG
        )
        merge_fn = _keep_latest_aggregate("snap_day", "on_time_rows + late_rows")
        self.days = self._folded_table("days", schema, merge_fn)

    def prepare(self, stream: DataFrame) -> DataFrame:
        snap_day = to_calendar_date("snap_timestamp")
        is_on_time = to_calendar_date(col("arrived_at") - self.grace) <= snap_day
        return (
            stream.filter("snap_id IS NOT NULL AND snap_timestamp IS NOT NULL")
            .groupBy(snap_day.alias("snap_day"))
            .agg(
                F.max(when(is_on_time, col("snap_id"))).alias("snap_id"),
                count_if(is_on_time).alias("on_time_rows"),
                count_if(~is_on_time).alias("late_rows"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.days.append(batch)

    def result(self) -> DataFrame:
        return self.days.read()


class PoolTrends(StreamJob):
    """Maintains each pool's linear trend over all delivered rows, with constant-size state per pool."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            name=STRING, readings=LONG, slope_mb_per_day=DOUBLE, intercept_mb=DOUBLE
        )
        self.trends = self._folded_table(
            "trends", schema, _keep_latest_aggregate("name", "readings")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return linear_trend(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.trends.append(batch)

    def result(self) -> DataFrame:
        return self.trends.read()


class LatestPoolState(StreamJob):
    """Maintains each pool's latest reading. A late row from an older run never overwrites it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.state = self._folded_table(
            "pools",
            build_schema(
                name=STRING,
                feed_id=LONG,
                arrived_at=TIMESTAMP_NTZ,
                snap_id=LONG,
                snap_timestamp=TIMESTAMP_NTZ,
                total_mb=LONG,
                usable_file_mb=LONG,
            ),
            partial(newest_readings, key=["name"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("name IS NOT NULL AND snap_id IS NOT NULL").to(
            self.state.schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.state.append(newest_readings(batch, ["name"]))

    def result(self) -> DataFrame:
        return (
            self.state.read().drop("arrived_at").withColumn("space_used", space_used())
        )


class DailyPoolReport(StreamJob):
    """Maintains the daily pool report, recomputing a day when a later run or a correction arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            snap_day=DATE,
            group_number=LONG,
            snap_id=LONG,
            name=STRING,
            **POOL_SIZE_FIELDS,
            arrived_at=TIMESTAMP_NTZ,
            feed_id=LONG,
        )
        self.report = self._table("report", schema, partition_by="snap_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid_messages(stream).withColumn(
            "snap_day", to_calendar_date("snap_timestamp")
        )
        return valid_df.to(self.report.schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.report.partitions_in(batch)
        candidates_df = self.report.read(affected_days).union(batch)
        latest_runs_df = candidates_df.groupBy("snap_day").agg(
            F.max("snap_id").alias("snap_id")
        )
        # The broadcast side has only one row per affected day.
        latest_run_readings_df = candidates_df.join(
            broadcast(latest_runs_df), latest_runs_df.columns
        )
        report_df = newest_readings(
            latest_run_readings_df, ["group_number", "snap_day"]
        )
        self.report.replace(report_df.hint("rebalance", "snap_day"), affected_days)

    def result(self) -> DataFrame:
        return self.report.read().drop(*ARRIVAL_ORDER)


class FileGrowth(StreamJob):
    """Maintains the file count and allocated space of the growth file types per run and pool.

    File sizes seen so far are stored per run, so a file is counted once even if its rows span
    batches. Each batch looks up its own files and writes only the deltas. A run's rows may arrive
    before its header, so all runs are aggregated and the result is limited to those in `snapshots`.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshots: DataFrame):
        super().__init__(spark, folder)
        self.snapshots = snapshots
        sizes_schema = build_schema(
            snap_id=LONG, **dict.fromkeys(FILE_KEY, LONG), space_allocated=LONG
        )
        totals_schema = build_schema(
            snap_id=LONG, group_number=LONG, files=LONG, space_allocated=LONG
        )
        self.sizes = self._table("sizes", sizes_schema, partition_by="snap_id")
        self.totals = self._folded_table("totals", totals_schema, _sum_per_pool)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_identified_files(of_growth_types(stream)).select(
            self.sizes.schema.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["snap_id", *FILE_KEY]
        pool = col("group_number")
        size = col("space_allocated")
        stats_exprs = count("*"), collect_set("snap_id"), F.min(pool), F.max(pool)
        row_count, snap_ids, min_pool, max_pool = batch.agg(*stats_exprs).first()
        existing_df = self.sizes.read(snap_ids).filter(pool.between(min_pool, max_pool))
        if row_count <= ROWS_PER_TASK:
            existing_df = existing_df.join(batch, key_cols, "left_semi")
        # Compare new and existing sizes in a single aggregation, which needs one shuffle and no sort.
        changes_df = (
            batch.withColumn("arrived", lit(True))
            .unionByName(
                existing_df.select(*key_cols, size.alias("known")),
                allowMissingColumns=True,
            )
            .groupBy(*key_cols)
            .agg(
                max_file_size().alias("space_allocated"),
                F.max("known").alias("known"),
                bool_or("arrived").alias("arrived"),
            )
            .filter(col("arrived") & (isnull("known") | (size > col("known"))))
            .drop("arrived")
        )
        with small_tasks(batch.sparkSession, row_count), stage(changes_df) as staged_df:
            delta_cols = {
                "files": isnull("known").cast("long"),
                "space_allocated": size - coalesce("known", lit(0)),
            }
            # Write the totals first, so that a replay after a crash still detects the same changes.
            self.totals.append(
                _sum_per_pool(staged_df.withColumns(delta_cols)),
                self._delivery(batch_id),
            )
            self.sizes.append(staged_df, self._delivery(batch_id))

    def result(self) -> DataFrame:
        completed_runs_df = self.totals.read().join(self.snapshots, "snap_id")
        return completed_runs_df.select(
            *READING_KEY, "snap_timestamp", "files", "space_allocated"
        )

    def _read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.schema(FILE_SNAPSHOTS).parquet(inbox)


def _keep_latest_aggregate(
    key: str, row_count_expr: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest version of each key's running aggregate.

    The latest version is the one with the highest row count.
    """
    return lambda versions_df: first_per_key(
        versions_df, [key], expr(row_count_expr).desc()
    )


def _sum_per_pool(changes: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("files", "space_allocated"))
    return changes.groupBy(READING_KEY).agg(*sum_exprs)
