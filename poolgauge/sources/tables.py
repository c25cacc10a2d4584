"""Typed access to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poolgauge import schemas
from poolgauge.sources.outputs import Table


class LiveSources:
    """The current state of the storage system: its pools, files and alias catalog.

    The DataFrames may come from any source, such as JDBC, and are cast to the library's schemas.
    """

    def __init__(self, pools: DataFrame, files: DataFrame, aliases: DataFrame):
        self.pools = schemas.conform_to_schema(pools, schemas.SRC_POOL)
        self.files = schemas.conform_to_schema(files, schemas.SRC_FILE)
        self.aliases = schemas.conform_to_schema(aliases, schemas.SRC_ALIAS)


class Tables:
    """The tables in one directory, each read with its declared schema.

    Each table is a Parquet file or directory named `<name>.parquet`. The three history tables may
    also come from a `History` in that directory, so any report can run directly on collected data.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir.rstrip("/")

    @property
    def snapshots(self) -> DataFrame:
        """One header row per collection run."""
        return self._history_table("snapshots", schemas.SNAPSHOTS)

    @property
    def pool_snapshots(self) -> DataFrame:
        """One row per pool per run."""
        return self._history_table("pool_snapshots", schemas.POOL_SNAPSHOTS, "snap_id")

    @property
    def file_snapshots(self) -> DataFrame:
        """One row per file name per run, for runs that recorded files."""
        return self._history_table("file_snapshots", schemas.FILE_SNAPSHOTS, "snap_id")

    @property
    def src_pool(self) -> DataFrame:
        """The current pools."""
        return self._parquet("src_pool", schemas.SRC_POOL)

    @property
    def src_file(self) -> DataFrame:
        """The current files."""
        return self._parquet("src_file", schemas.SRC_FILE)

    @property
    def src_alias(self) -> DataFrame:
        """The current alias catalog, with one row per directory or file name."""
        return self._parquet("src_alias", schemas.SRC_ALIAS)

    @property
    def live(self) -> LiveSources:
        """The current pools, files and aliases as `LiveSources`."""
        return LiveSources(self.src_pool, self.src_file, self.src_alias)

    @property
    def pool_feed(self) -> DataFrame:
        """Raw pool readings, delivered at least once and so possibly duplicated."""
        return self._parquet("pool_feed", schemas.POOL_FEED)

    @property
    def report_lines(self) -> DataFrame:
        """The lines of the daily pool report files."""
        return self._parquet("report_lines", schemas.REPORT_LINES)

    def _history_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> DataFrame:
        table = Table(self.spark, f"{self.folder}/{name}", schema, partition_by)
        return table.read() if table.exists() else self._parquet(name, schema)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
