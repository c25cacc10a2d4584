"""Streaming alerts derived from the pool feed."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lead, when

from poolgauge.functions.regression import predict_linear
from poolgauge.functions.sizes import is_low_on_space, is_online, space_used
from poolgauge.functions.times import (
    to_calendar_date,
    epoch_seconds,
    wall_clock_literal,
)
from poolgauge.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from poolgauge.sources.outputs import PartitionValue, Table
from poolgauge.streaming.job import StreamJob


class LowSpaceAlerts(StreamJob):
    """Maintains one alert per pool and day on which a reading showed less than 10% usable space.

    Subsequent readings update that day's alert. Late-arriving readings are included, and a
    correction never retracts an alert.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        messages_schema = build_schema(
            feed_id=LONG,
            name=STRING,
            alert_day=DATE,
            snap_timestamp=TIMESTAMP_NTZ,
            usable_file_mb=LONG,
        )
        alerts_schema = build_schema(
            name=STRING,
            alert_day=DATE,
            first_low_at=TIMESTAMP_NTZ,
            min_usable_mb=LONG,
            messages=LONG,
            severity=STRING,
        )
        self.messages = self._table(
            "low_messages", messages_schema, partition_by="alert_day"
        )
        self.alerts = self._table("alerts", alerts_schema, partition_by="alert_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        low_space_df = stream.filter(
            isnotnull("name") & isnotnull("snap_timestamp") & is_low_on_space()
        )
        return low_space_df.withColumn("alert_day", to_calendar_date("snap_timestamp"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = _append_new_messages(self.messages, batch)
        min_usable_mb = F.min("usable_file_mb")
        alerts_df = (
            self.messages.read(affected_days)
            .groupBy("name", "alert_day")
            .agg(
                F.min("snap_timestamp").alias("first_low_at"),
                min_usable_mb.alias("min_usable_mb"),
                count("*").alias("messages"),
                when(min_usable_mb <= 0, "full").otherwise("low").alias("severity"),
            )
        )
        self.alerts.replace(alerts_df, affected_days)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ForecastDeviations(StreamJob):
    """Flags readings that deviate from their pool's trend by more than `tolerance` times its size.

    `lines` holds the trend lines from `forecast.fit_usage_trends`. They are persisted on the first
    start, so every batch and every restart is evaluated against the same baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lines: DataFrame,
        tolerance: float = 0.05,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.fitted = lines
        self.lines = self._table("lines", lines.schema.toNullable())
        deviations_schema = build_schema(
            feed_id=LONG,
            name=STRING,
            snap_timestamp=TIMESTAMP_NTZ,
            space_used=LONG,
            expected_mb=DOUBLE,
            direction=STRING,
            snap_day=DATE,
        )
        self.flagged = self._table(
            "deviations", deviations_schema, partition_by="snap_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.lines.exists():
            self.lines.overwrite(self.fitted)
        expected_mb = predict_linear("line", epoch_seconds("snap_timestamp"))
        deviation = space_used() - expected_mb
        return (
            stream.join(self.lines.read(), "name")
            .filter(is_online() & (F.abs(deviation) > self.tolerance * col("total_mb")))
            .withColumns(
                {
                    "space_used": space_used(),
                    "expected_mb": expected_mb,
                    "direction": when(deviation > 0, "above").otherwise("below"),
                    "snap_day": to_calendar_date("snap_timestamp"),
                }
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _append_new_messages(self.flagged, batch)

    def result(self) -> DataFrame:
        return self.flagged.read().drop("snap_day")


class SilentPools(StreamJob):
    """Reports an alert for each gap in a pool's message arrivals that is longer than `timeout`.

    Every message counts regardless of processing order, and one that fills a gap retracts its
    alert. Ongoing gaps are evaluated at read time, so pools are reported even if the whole feed
    has stopped and no batch runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=12)
    ):
        super().__init__(spark, folder)
        self.patience = timeout
        schema = build_schema(
            name=STRING, last_heard_at=TIMESTAMP_NTZ, last_snap_id=LONG, day=DATE
        )
        self.heard = self._table("heard", schema, partition_by="day")
        self.unanswered = self._table("unanswered", schema, partition_by="day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(isnotnull("name"))
        return valid_df.select(
            "name", "arrived_at", "snap_id", to_calendar_date("arrived_at")
        ).toDF(*self.heard.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.heard.append(_deduplicate_arrivals(batch), once=self._delivery(batch_id))
        # A message only affects those that arrived within the timeout before it.
        day_offsets = [
            timedelta(days)
            for days in range(math.ceil(self.patience / timedelta(1)) + 1)
        ]
        affected_days = {
            day - offset
            for day in self.heard.partitions_in(batch)
            for offset in day_offsets
        }
        days_to_read = {day + offset for day in affected_days for offset in day_offsets}
        arrivals_df = _deduplicate_arrivals(self.heard.read(days_to_read))
        arrival_time = col("last_heard_at")
        next_arrival_time = lead(arrival_time).over(
            Window.partitionBy("name").orderBy(arrival_time)
        )
        gap_starts_df = (
            arrivals_df.withColumn(
                "answered", next_arrival_time <= arrival_time + self.patience
            )
            .filter("answered IS NOT TRUE")
            .filter(col("day").isin(affected_days))
        )
        self.unanswered.replace(gap_starts_df, affected_days)

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return the gaps that had exceeded the timeout at `as_of`, which defaults to now."""
        is_overdue = col("last_heard_at") + self.patience < wall_clock_literal(
            as_of or datetime.now()
        )
        return self.unanswered.read().filter(is_overdue).drop("day")


def _deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    grouped = arrivals_df.groupBy("name", "last_heard_at", "day")
    return grouped.agg(F.max("last_snap_id").alias("last_snap_id"))


def _append_new_messages(table: Table, batch: DataFrame) -> list[PartitionValue]:
    """Append the messages not yet in `table`, and return the batch's day partitions.

    A redelivery is an exact duplicate, so only its own day partition needs to be checked.
    """
    days = table.partitions_in(batch)
    if days:
        messages_df = batch.to(table.schema).distinct()
        table.append(messages_df.join(table.read(days), "feed_id", "left_anti"))
    return days
