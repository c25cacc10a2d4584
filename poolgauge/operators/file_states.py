"""Deduplicate stored file records to one row per file and run.

The history stores one row per name, so a file with two names appears twice and a stale name
references no file. Summing the raw rows would overstate the space.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lag, lead, lit

from poolgauge.operators.readings import latest_dated_run_per_day
from poolgauge.operators.skew import first_per_key
from poolgauge.schemas import FILE_KEY

# File types whose space grows with database usage.
GROWTH_FILE_TYPES = ("ARCHIVELOG", "BACKUPSET", "DATAFILE", "FLASHBACK", "TEMPFILE")

# Deduplication keeps the first row per file and run, sorted ascending by these columns.
_DEDUP_ORDER = ("full_path", "db_name", "file_type", "space_allocated", "bytes")


def filter_identified_files(files: DataFrame) -> DataFrame:
    """Return rows with no nulls in the file key, which excludes stale names."""
    return files.filter(" AND ".join(f"{column} IS NOT NULL" for column in FILE_KEY))


def of_growth_types(
    files: DataFrame, types: Sequence[str] = GROWTH_FILE_TYPES
) -> DataFrame:
    """Return rows whose file type exactly matches one of `types`."""
    return files.filter(col("file_type").isin(*types))


def max_file_size() -> Column:
    """Return the file size aggregate: the maximum `space_allocated`, or 0 if all are null."""
    return coalesce(F.max("space_allocated"), lit(0))


def file_sizes(files: DataFrame) -> DataFrame:
    """Return one row per run and file, with its size as `space_allocated`."""
    grouped_files = filter_identified_files(files).groupBy("snap_id", *FILE_KEY)
    return grouped_files.agg(max_file_size().alias("space_allocated"))


def pool_file_totals(files: DataFrame) -> DataFrame:
    """Return the file count (`files`) and total `space_allocated` per run and pool."""
    return (
        file_sizes(files)
        .groupBy("snap_id", "group_number")
        .agg(
            count("*").alias("files"), F.sum("space_allocated").alias("space_allocated")
        )
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Keep one row per file and run, choosing the path that sorts first."""
    # `incarnation` comes first because it is nearly unique, so most comparisons short-circuit.
    key = ["incarnation", "file_number", "group_number", "snap_id"]
    return first_per_key(
        filter_identified_files(files), key, *map(asc_nulls_last, _DEDUP_ORDER)
    )


def file_runs(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshot headers of runs with file records."""
    return snapshots.join(files.select("snap_id").distinct(), "snap_id")


def file_days(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return daily runs with file records, adding the `previous_day` and `next_day` among them."""
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    day_window = Window.orderBy("snap_day")
    return file_runs(files, latest_dated_run_per_day(snapshots)).select(
        "snap_id",
        "snap_day",
        lag("snap_day").over(day_window).alias("previous_day"),
        lead("snap_day").over(day_window).alias("next_day"),
    )


def filter_latest_file_run(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest completed run with file records."""
    latest_snap_id = file_runs(files, snapshots).agg(F.max("snap_id")).scalar()
    return files.filter(col("snap_id") == latest_snap_id)
