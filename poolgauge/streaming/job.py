"""Base classes shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from poolgauge.schemas import POOL_FEED
from poolgauge.sources.outputs import IdempotencyKey, PartitionValue, Table

# A job's tables are compacted after this many batches, which also cleans up superseded files.
MAX_UNCOMPACTED_CHANGES = 100


class MergeOnReadTable(Table):
    """A table to which each batch appends only its changes, which `merge_fn` merges at read time.

    Compaction persists the merged rows, so the full state is only rewritten once in many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, max_changes=MAX_UNCOMPACTED_CHANGES)
        self._fold = merge_fn

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        return self._fold(super().read(partitions))


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under `folder`.

    Spark replays the last batch after a failure, so `apply` must be idempotent. Jobs that accept
    arbitrarily late rows keep their state in tables partitioned by run or day rather than in the
    state store. The cost of a batch then scales with the partitions it touches, and executor
    state does not grow over time.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def watch(self, inbox: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the job's input stream, reading new files recursively from `inbox`.

        The job also accepts any other stream with the same columns, such as one parsed from Kafka.
        """
        # By default Spark skips files that are more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._read(reader, inbox)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running every `trigger_interval` or, if unset, with `availableNow`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_from_cache)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream).awaitTermination()

    def _apply_from_cache(self, batch: DataFrame, batch_id: int) -> None:
        """Cache the batch so the source is read only once, however often `apply` uses it."""
        try:
            if batch.persist().count():
                self.apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.schema(POOL_FEED).parquet(inbox)

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            partition_by,
            MAX_UNCOMPACTED_CHANGES,
        )

    def _folded_table(
        self, name: str, schema: StructType, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> Table:
        return MergeOnReadTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)

    def _delivery(self, batch_id: int) -> IdempotencyKey:
        # The query ID survives restarts but changes with a new checkpoint, where batch IDs reset to 0.
        return IdempotencyKey(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
