"""Storage for the history of collection runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolgauge import schemas
from poolgauge.session import run_concurrently
from poolgauge.sources.layout import Layout
from poolgauge.sources.outputs import Table
from poolgauge.task_sizes import small_tasks


class History:
    """Four tables in one directory: run headers, pool rows, file rows and denormalized pool history.

    Writing a run's header commits the run. Every writer stores the header last and every report
    joins to the headers, so rows from a partially written run are never visible.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir = base_dir.rstrip("/")
        self.snapshots = Table(spark, f"{base_dir}/snapshots", schemas.SNAPSHOTS)
        self.pool_snapshots = Table(
            spark,
            f"{base_dir}/pool_snapshots",
            schemas.POOL_SNAPSHOTS,
            partition_by="snap_id",
        )
        self.file_snapshots = Table(
            spark,
            f"{base_dir}/file_snapshots",
            schemas.FILE_SNAPSHOTS,
            partition_by="snap_id",
        )
        self.pool_history = Table(
            spark, f"{base_dir}/pool_history", schemas.POOL_HISTORY
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The four tables, keyed by name."""
        return {
            "snapshots": self.snapshots,
            "pool_snapshots": self.pool_snapshots,
            "file_snapshots": self.file_snapshots,
            "pool_history": self.pool_history,
        }

    def create(self, reset: bool = False) -> "History":
        """Create any missing tables. If `reset` is set, also truncate the existing ones."""
        tables = [
            table for table in self.tables.values() if reset or not table.exists()
        ]
        if reset:
            # Truncate the headers first so that no run is ever visible without its rows.
            tables.remove(self.snapshots)
            self.snapshots.clear()
        run_concurrently(self.spark, *(table.clear for table in tables))
        return self

    def load(
        self,
        snapshots_df: DataFrame,
        pools_df: DataFrame,
        files_df: DataFrame | None = None,
    ) -> "History":
        """Bulk load a history that has no runs yet. All runs are committed atomically."""
        self._require_no_runs()
        writes = [partial(self.pool_snapshots.overwrite, pools_df)]
        if files_df is not None:
            writes.append(partial(self.file_snapshots.overwrite, files_df))
        run_concurrently(self.spark, *writes)
        self.snapshots.overwrite(snapshots_df)
        return self

    def append_runs(
        self, snapshots_df: DataFrame, pools_df: DataFrame, files_df: DataFrame
    ) -> list[int]:
        """Atomically append the runs in `snapshots_df` that are not stored yet and return their IDs.

        Rows that do not belong to a new run are skipped, so the append is idempotent. Rows are
        shuffled only if each run would otherwise be written as many small files.
        """
        new_snapshots_df = snapshots_df.join(
            self.snapshots.read(), "snap_id", "left_anti"
        )

        def write_new_runs(table: Table, df: DataFrame) -> None:
            new_rows_df = df.filter(f"snap_id IN ({', '.join(map(str, new_snap_ids))})")
            if Layout.of(new_rows_df, "snap_id").scattered:
                new_rows_df = new_rows_df.hint("rebalance", "snap_id")
            table.replace(new_rows_df, new_snap_ids)

        if new_snap_ids := self.pool_snapshots.partitions_in(new_snapshots_df):
            with small_tasks(self.spark):
                run_concurrently(
                    self.spark,
                    partial(write_new_runs, self.pool_snapshots, pools_df),
                    partial(write_new_runs, self.file_snapshots, files_df),
                )
            self.snapshots.append(new_snapshots_df)
        return new_snap_ids

    def continue_from(self, archive_dir: str) -> "History":
        """Initialize a history that has no runs yet from the three Parquet tables in `archive_dir`.

        The tables are read in place and never modified, so no data is copied.
        """
        self._require_no_runs()
        for name in ("pool_snapshots", "file_snapshots", "snapshots"):
            self.tables[name].link(f"{archive_dir}/{name}.parquet")
        return self

    def pools(self) -> DataFrame:
        """Return the pool rows of committed runs."""
        return self._of_finished_runs(self.pool_snapshots)

    def files(self) -> DataFrame:
        """Return the file rows of committed runs."""
        return self._of_finished_runs(self.file_snapshots)

    def _require_no_runs(self) -> None:
        if self.snapshots.exists() and not self.snapshots.read().isEmpty():
            raise FileExistsError(f"the history at {self.folder} already holds runs")

    def _of_finished_runs(self, fact_table: Table) -> DataFrame:
        # List the headers first so that a run committed concurrently is excluded entirely.
        headers_df = self.snapshots.read()
        return (
            fact_table.read()
            .join(headers_df, "snap_id", "left_semi")
            .select(fact_table.schema.names)
        )
