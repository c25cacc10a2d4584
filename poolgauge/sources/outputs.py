"""File-based tables with atomic writes.

Spark's overwrite mode deletes the old data before the new data is committed, so a failed job loses
both and a table cannot be overwritten from itself. Here every write goes to its own directories
and is committed by an empty marker file, which is created last:

    pool_snapshots/
        _done/00000001-full-5c1f09ab
        00000001-full-5c1f09ab/
            rows/part-*.parquet
            changes/snap_id=472/write=00000001-replace-e2d47b30/part-*.parquet
            _done/00000001-replace-e2d47b30

Incremental changes are stored under the preceding full write, their *generation*. Reads list only
the latest generation, so a compacted table is as fast as a new one. Files are immutable, so a
DataFrame stays valid across the next write. Concurrent writers to one table are not supported.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from poolgauge.schemas import conform_to_schema
from poolgauge.sources.filesystem import Location
from poolgauge.sources.layout import Layout
from poolgauge.task_sizes import small_tasks

log = logging.getLogger(__name__)

FULL = "full"
LINK = "link"
APPEND = "append"
REPLACE = "replace"

# Number of superseded versions to retain for readers that may still be using them.
RETAINED_VERSIONS = 1

# Target number of rows per file when compacting without a shuffle.
ROWS_PER_FILE = 1_500_000

PartitionValue = int | date

# Generation directories and changes created by this process. Nothing else is ever deleted.
_owned_generations: set[str] = set()
_owned_changes: set["Write"] = set()


class IdempotencyKey(NamedTuple):
    """Identifies an append so it is applied only once. `number` must increase for each source."""

    source: str
    number: int = 0


class Write(NamedTuple):
    """Identifies a write. `attempt` isolates a retry from files left by a failed attempt."""

    number: str
    kind: str
    attempt: str
    tag: str = ""

    @property
    def name(self) -> str:
        """The name used for this write's commit marker and data directories."""
        return "-".join(filter(None, self))

    @classmethod
    def of(cls, path: str) -> "Write":
        """Parse a write from the path of its commit marker or data directory."""
        return cls(*path.rpartition("/")[2].removeprefix("write=").split("-", 3))

    @classmethod
    def after(cls, earlier: list["Write"], kind: str, tag: str = "") -> "Write":
        """Create a write with the next sequence number after the `earlier` writes."""
        number = int(earlier[-1].number) + 1 if earlier else 1
        return cls(f"{number:08d}", kind, uuid.uuid4().hex[:8], tag)


# Sentinel base for changes made before a table's first full write.
_EMPTY_WRITE = Write("00000000", "empty", "0")


class _Generation(NamedTuple):
    """A full write, its directory, and the changes committed since, oldest first."""

    base: Write
    folder: str
    changes: list[Write]


class Table:
    """A Parquet table with a fixed schema.

    `partition_by` must be a non-null integer or date column. Changes are partitioned by it and full
    writes are clustered by it, so the cost of reading or updating a run or day is roughly
    proportional to its size. If `max_changes` is set, the table auto-compacts after that many changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        max_changes: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        current = self._current()
        return current.base != _EMPTY_WRITE or bool(current.changes)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`. An unwritten table is empty."""
        if partitions is not None and not partitions:
            return self._no_rows()
        current = self._current()
        change_dirs = self._change_folders(current, partitions)
        change_dirs = {
            value: _folders_since_overwrite(dirs) for value, dirs in change_dirs.items()
        }
        scans = []
        if change_dirs:
            scans.append(
                self._scan(
                    chain(*change_dirs.values()), basePath=f"{current.folder}/changes"
                )
            )
        if current.base != _EMPTY_WRITE:
            base_df = self._scan([self._source_of(current)])
            replaced = [
                value
                for value in change_dirs
                if Write.of(change_dirs[value][0]).kind == REPLACE
            ]
            if replaced:
                base_df = base_df.filter(~col(self.partition_by).isin(replaced))
            if partitions:
                base_df = base_df.filter(col(self.partition_by).isin(list(partitions)))
            scans.append(base_df)
        return reduce(DataFrame.union, scans) if scans else self._no_rows()

    def overwrite(self, rows: DataFrame, retain: int = RETAINED_VERSIONS) -> None:
        """Overwrite the table with `rows`, which may be derived from this table."""
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by:
            rows = rows.hint("rebalance", self.partition_by).sortWithinPartitions(
                self.partition_by
            )
        with self._new_generation(FULL, retain) as generation_dir:
            rows.write.parquet(f"{generation_dir}/rows")

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.overwrite(self._no_rows())

    def link(self, parquet_path: str) -> None:
        """Overwrite the table with a link to existing Parquet data, which is never copied or modified."""
        source = Location(self.spark, parquet_path)
        absolute_path = source.file_system.resolvePath(source.hadoop_path).toString()
        with self._new_generation(LINK, RETAINED_VERSIONS) as generation_dir:
            Location(self.spark, f"{generation_dir}/source").create(absolute_path)

    def append(self, rows: DataFrame, once: IdempotencyKey | None = None) -> None:
        """Append `rows`, unless the idempotency key `once` has already been committed."""
        current = self._current()
        if not once or once.number > self._deliveries(current).get(once.source, -1):
            tag = f"{once.source}-{once.number}" if once else ""
            self._change(current, Write.after(current.changes, APPEND, tag), rows)

    def replace(self, rows: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite `partitions` with `rows`. Listed partitions with no matching rows become empty."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        if not partitions:
            return
        current = self._current()
        self._change(current, Write.after(current.changes, REPLACE), rows, partitions)
        for dirs in self._change_folders(self._current(), partitions).values():
            for expired_dir in set(dirs).difference(
                _folders_since_overwrite(dirs, RETAINED_VERSIONS)
            ):
                if Write.of(expired_dir) in _owned_changes:
                    Location(self.spark, expired_dir).remove()

    def compact(self, retain: int = RETAINED_VERSIONS) -> None:
        """Merge all changes into a full write with few files, keeping `retain` superseded versions."""
        if not self._current().changes:
            return
        if not self.partition_by:
            self.overwrite(self.read().hint("rebalance"), retain)
            return
        with small_tasks(self.spark):
            df = self.read()
            layout = Layout.of(df, self.partition_by)
            if layout.scattered:
                self.overwrite(df, retain)
                return
            # Rows are already clustered by partition value, so coalesce the files without a shuffle.
            coalesced_df = df.coalesce(layout.rows // ROWS_PER_FILE + 1)
            with self._new_generation(FULL, retain) as generation_dir:
                coalesced_df.sortWithinPartitions(self.partition_by).write.parquet(
                    f"{generation_dir}/rows"
                )

    def superseded(self) -> list[str]:
        """Return paths left by overwritten, replaced and failed writes, for a cleanup job to delete."""
        current = self._current()
        location = Location(self.spark, self.path)
        generations = location.find("[0-9]*-*-*") + location.find("_done/*")
        stale_paths = [
            f"{self.path}/{path}"
            for path in generations
            if _is_superseded_write(current.base, path)
        ]
        if current.changes:
            active_dirs = set(
                chain(
                    *map(
                        _folders_since_overwrite, self._change_folders(current).values()
                    )
                )
            )
            inactive_dirs = (
                path
                for path in self._all_changes(current.folder)
                if path not in active_dirs
            )
            stale_paths += [
                path
                for path in inactive_dirs
                if _is_superseded_write(current.changes[-1], path)
            ]
        return stale_paths

    def partitions_in(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the sorted distinct partition values in `rows`, collecting only one per run or day."""
        return sorted(
            row[0] for row in rows.select(self.partition_by).distinct().collect()
        )

    def _current(self) -> _Generation:
        base = max(self._published(self.path), default=_EMPTY_WRITE)
        generation_dir = f"{self.path}/{base.name}"
        return _Generation(base, generation_dir, self._published(generation_dir))

    def _published(self, directory: str) -> list[Write]:
        return list(map(Write.of, Location(self.spark, directory).find("_done/*")))

    def _publish(self, directory: str, write: Write) -> None:
        Location(self.spark, f"{directory}/_done/{write.name}").create()
        log.info("published %s in %s", write.name, self.path)

    def _deliveries(self, generation: _Generation) -> dict[str, int]:
        """Return the latest idempotency key number per source, including earlier generations."""
        inherited_file = Location(self.spark, f"{generation.folder}/deliveries.json")
        tags = (write.tag.rsplit("-", 1) for write in generation.changes if write.tag)
        latest = {source: int(number) for source, number in tags}
        return (
            json.loads(inherited_file.read_text()) | latest
            if inherited_file.exists()
            else latest
        )

    @contextmanager
    def _new_generation(self, kind: str, retain: int) -> Iterator[str]:
        previous = self._current()
        write = Write.after([previous.base], kind)
        generation_dir = f"{self.path}/{write.name}"
        _owned_generations.add(generation_dir)
        yield generation_dir
        if deliveries := self._deliveries(previous):
            Location(self.spark, f"{generation_dir}/deliveries.json").create(
                json.dumps(deliveries)
            )
        self._publish(self.path, write)
        retained_writes = [_EMPTY_WRITE, *self._published(self.path)][-1 - retain :]
        for name in Location(self.spark, self.path).find("[0-9]*-*-*"):
            if Write.of(name) not in retained_writes and self._is_wholly_own(
                f"{self.path}/{name}"
            ):
                Location(self.spark, f"{self.path}/{name}").remove()
                Location(self.spark, f"{self.path}/_done/{name}").remove()

    def _is_wholly_own(self, generation_dir: str) -> bool:
        return generation_dir in _owned_generations and _owned_changes.issuperset(
            map(Write.of, self._all_changes(generation_dir))
        )

    def _change(
        self,
        current: _Generation,
        write: Write,
        rows: DataFrame,
        replaced: Iterable[PartitionValue] = (),
    ) -> None:
        if not Location(self.spark, current.folder).exists():
            _owned_generations.add(current.folder)
        _owned_changes.add(write)
        rows = conform_to_schema(rows, self.schema)
        changes_dir = f"{current.folder}/changes"
        if self.partition_by:
            writer = rows.withColumn("write", lit(write.name)).write
            writer.parquet(
                changes_dir, mode="append", partitionBy=[self.partition_by, "write"]
            )
        else:
            rows.write.parquet(f"{changes_dir}/write={write.name}")
        for value in replaced:
            partition_dir = (
                f"{changes_dir}/{self.partition_by}={value}/write={write.name}"
            )
            Location(self.spark, partition_dir).make_folder()
        self._publish(current.folder, write)
        if self.max_changes and int(write.number) >= self.max_changes:
            self.compact()

    def _all_changes(
        self, generation_dir: str, partitions: Collection[PartitionValue] | None = None
    ) -> list[str]:
        value_glob = (
            "*"
            if partitions is None
            else "{" + ",".join(map(str, set(partitions))) + "}"
        )
        partition_glob = (
            f"{self.partition_by}={value_glob}/" if self.partition_by else ""
        )
        relative_paths = Location(self.spark, generation_dir).find(
            f"changes/{partition_glob}write=*"
        )
        return [f"{generation_dir}/{path}" for path in relative_paths]

    def _change_folders(
        self,
        generation: _Generation,
        partitions: Collection[PartitionValue] | None = None,
    ) -> dict[str, list[str]]:
        """Return the committed change directories for each partition, oldest first."""
        committed = set(generation.changes)
        dirs_by_partition = {}
        for change_dir in (
            self._all_changes(generation.folder, partitions) if committed else []
        ):
            if Write.of(change_dir) in committed:
                dirs_by_partition.setdefault(
                    change_dir.split("/")[-2].partition("=")[2], []
                ).append(change_dir)
        return dirs_by_partition

    def _source_of(self, generation: _Generation) -> str:
        if generation.base.kind == LINK:
            return Location(self.spark, f"{generation.folder}/source").read_text()
        return f"{generation.folder}/rows"

    def _scan(self, paths: Iterable[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*paths).select(self.schema.names)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).limit(0).select().to(self.schema)


def _folders_since_overwrite(folders: list[str], earlier: int = 0) -> list[str]:
    """Return a partition's directories from its latest overwrite onward, or `earlier` overwrites back."""
    overwrite_indices = [
        i for i, path in enumerate(folders) if Write.of(path).kind == REPLACE
    ]
    return (
        folders[overwrite_indices[-1 - earlier] :]
        if len(overwrite_indices) > earlier
        else folders
    )


def _is_superseded_write(committed: Write, path: str) -> bool:
    """Return whether `path` belongs to a different write that can no longer be in progress."""
    return Write.of(path) != committed and Write.of(path).number <= committed.number
