"""Streaming jobs that ingest rows into the history with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, struct, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from poolgauge.operators.feed import (
    ARRIVAL_ORDER,
    deduplicate_by_first_arrival,
    filter_valid_messages,
    filter_invalid_messages,
)
from poolgauge.operators.report_lines import (
    rejected_lines,
    report_summary,
    report_tallies,
    valid_readings,
)
from poolgauge.schemas import (
    LONG,
    POOL_FEED,
    READING_KEY,
    SRC_POOL,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from poolgauge.session import run_concurrently
from poolgauge.sources.history import History
from poolgauge.sources.outputs import Table
from poolgauge.sources.report_files import assign_line_numbers, with_file_metadata
from poolgauge.sources.scratch import stage
from poolgauge.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingests the feed's pool readings into a history, keeping the first arrival of each.

    Redeliveries and corrections are ignored, and late readings are always accepted. Messages
    missing a run, timestamp or pool go to `quarantine`. The history is stored in the job's folder
    unless one is provided.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: History | None = None
    ):
        super().__init__(spark, folder)
        self.history = history or History(spark, folder)
        self.quarantine = self._table("quarantine", POOL_FEED)
        # This job also stores arrival metadata columns, which other readers do not see.
        pool_table = self.history.pool_snapshots
        schema_with_arrival = StructType(
            [*pool_table.schema, *(POOL_FEED[name] for name in ARRIVAL_ORDER)]
        )
        self.readings = Table(
            spark, pool_table.path, schema_with_arrival, pool_table.partition_by
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        idempotency_key = self._delivery(batch_id)
        run_concurrently(
            self.spark,
            lambda: self._store(filter_valid_messages(batch)),
            lambda: self.quarantine.append(
                filter_invalid_messages(batch), idempotency_key
            ),
        )

    def result(self) -> DataFrame:
        return self.history.pools().select("snap_id", *SRC_POOL.names)

    def _store(self, messages_df: DataFrame) -> None:
        existing_df = self.readings.read(self.readings.partitions_in(messages_df))
        arrival = struct(*ARRIVAL_ORDER)
        existing_arrivals_df = existing_df.select(*READING_KEY, arrival.alias("known"))
        is_new = isnull("known")
        # A correction may have been processed in an earlier batch than its original.
        is_original = isnotnull("known.feed_id") & (arrival < col("known"))
        staged_changes = stage(
            deduplicate_by_first_arrival(messages_df)
            .join(existing_arrivals_df, READING_KEY, "left")
            .filter(is_new | is_original),
            corrected_runs=collect_set(when(is_original, col("snap_id"))),
        )
        with staged_changes as changes_df:
            if corrected_runs := staged_changes.metrics["corrected_runs"]:
                originals_df = changes_df.filter(~is_new).select(existing_df.columns)
                unchanged_df = self.readings.read(corrected_runs).join(
                    originals_df, READING_KEY, "left_anti"
                )
                self.readings.replace(
                    unchanged_df.unionByName(originals_df), corrected_runs
                )
            self.readings.append(changes_df.filter(is_new).hint("rebalance", "snap_id"))
        # Derive headers from all messages, so a replay recovers from a crash between the two writes.
        headers_df = deduplicate_by_first_arrival(messages_df, ["snap_id"])
        snapshots_table = self.history.snapshots
        snapshots_table.append(
            headers_df.join(snapshots_table.read(), "snap_id", "left_anti")
        )


class ReportFileLoader(StreamJob):
    """Loads each report file in a watched folder into a history's flat table exactly once.

    The result summarizes what was loaded from every report seen, with its path as `report_id`.
    Counts and rejected lines are stored per file and combined at read time, so a report's part
    files may arrive in any order and across batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: History | None = None
    ):
        super().__init__(spark, folder)
        self.history = history or History(spark, folder)
        file_key_fields = dict(report_id=STRING, file_name=STRING)
        stats_fields = dict(
            lines=LONG,
            loaded_rows=LONG,
            first_time=TIMESTAMP_NTZ,
            last_time=TIMESTAMP_NTZ,
        )
        rejects_schema = build_schema(
            **file_key_fields, line_no=LONG, line_text=STRING, reason=STRING
        )
        self.tallies = self._table(
            "tallies", build_schema(**file_key_fields, name=STRING, **stats_fields)
        )
        self.quarantine = self._table("quarantine", rejects_schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def flatten_file_key(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed("report_id", "part").select("*", "part.*")

        idempotency_key = self._delivery(batch_id)
        keyed_df = batch.withColumn("report_id", struct("report_id", "file_name"))
        with assign_line_numbers(keyed_df) as lines_df:
            run_concurrently(
                self.spark,
                lambda: self.history.pool_history.append(
                    valid_readings(lines_df), idempotency_key
                ),
                lambda: self.quarantine.append(
                    flatten_file_key(rejected_lines(lines_df)), idempotency_key
                ),
                lambda: self.tallies.append(
                    flatten_file_key(report_tallies(lines_df)), idempotency_key
                ),
            )

    def result(self) -> DataFrame:
        return report_summary(self.tallies.read())

    def rejects(self) -> DataFrame:
        """Return the rejected lines, numbered across each report's part files received so far."""
        file_key = ["report_id", "file_name"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("report_id").orderBy("file_name")
        )
        line_counts_df = (
            self.tallies.read().groupBy(file_key).agg(F.sum("lines").alias("lines"))
        )
        offsets_df = line_counts_df.select(
            *file_key, (cumulative_lines - col("lines")).alias("offset")
        )
        rejects_df = self.quarantine.read().join(offsets_df, file_key)
        return rejects_df.selectExpr(
            "report_id", "offset + line_no AS line_no", "line_text", "reason"
        )

    def _read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return with_file_metadata(reader.text(inbox, lineSep="\n"))
