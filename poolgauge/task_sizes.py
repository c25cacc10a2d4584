"""Task sizing that scales the number of tasks with the input, keeping task size bounded.

Spark sizes tasks by compressed bytes. A history row takes about twenty times as much space in a
sort as it does in Parquet, so a default-sized task would hold gigabytes in memory or spill to disk.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

_MAX_BYTES_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Contexts may overlap across threads. The last to exit restores the settings saved by the first.
_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and gives each task at most about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Limit the task size for actions in this context, which shuffle up to `rows` rows.

    Each action also cleans up its shuffle files on completion, as they would otherwise accumulate
    until the next garbage collection. The session's settings are restored on exit.
    """
    with _lock:
        settings = _task_size_settings(spark, rows)
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in settings}
        )
        _apply_settings(spark, settings)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _task_size_settings(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return the config overrides, preserving session values that already give smaller tasks."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in _MAX_BYTES_SETTINGS.items()
    }
    sizes[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), estimate_task_count(spark, rows)
    )
    return {key: str(size) for key, size in sizes.items()} | {
        _SHUFFLE_CLEANUP_KEY: "true"
    }


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
