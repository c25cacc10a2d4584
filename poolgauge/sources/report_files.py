"""Read report files as numbered lines.

Legacy report files mix CSV records with banners, footers and malformed lines, so they are read as
text and `operators.report_lines` validates each line separately. A report is either one file or,
as in the library's own exports, a directory of `part-*` files ordered by name.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from poolgauge.sources.scratch import StagedResult, stage

_SPLIT_KEY = ["report_id", "file_name", "split_start"]


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all report lines under `path` as `report_id` (a path), `line_no` and `line_text`."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return assign_line_numbers(with_file_metadata(text_df)).rows


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the report ID, file name and input split offset to a batch or streaming text source."""
    file_path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    parent_dir = left(file_path, length(file_path) - length(file_name) - 1)
    return text_df.select(
        when(file_name.startswith("part-"), parent_dir)
        .otherwise(file_path)
        .alias("report_id"),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(lines_df: DataFrame) -> StagedResult:
    """Assign 1-based line numbers within each report to the output of `with_file_metadata`.

    Spark reads a large file as several input splits. Line offsets are computed from per-split
    counts, so no file is sorted or collected into a single task. The input is staged so the files
    are read only once, since a second read could produce different splits.
    """
    staged = stage(lines_df.withColumn("position", monotonically_increasing_id()))
    preceding_splits_window = (
        Window.partitionBy("report_id")
        .orderBy("file_name", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("lines").over(preceding_splits_window), lit(0))
    offsets_df = (
        staged.rows.groupBy(_SPLIT_KEY)
        .agg(F.min("position").alias("first_position"), count("*").alias("lines"))
        .select(*_SPLIT_KEY, (lines_before + 1 - col("first_position")).alias("offset"))
    )
    numbered_df = staged.rows.join(offsets_df, _SPLIT_KEY, "left").select(
        "report_id", (col("position") + col("offset")).alias("line_no"), "line_text"
    )
    return replace(staged, rows=numbered_df)
