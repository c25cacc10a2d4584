"""Task-side I/O for binary file formats that Spark has no writer for.

Each task writes one file, named after its partition, to a temporary path and renames it when done.
A failed attempt leaves only a hidden file, and a retry overwrites its own output. Spark commits the
manifest last, which marks the directory as complete.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from poolgauge.llm.workers import map_batches
from poolgauge.sources.filesystem import Location

FileWriter = Callable[[Iterator[pa.RecordBatch], pa.NativeFile], tuple[int | None, ...]]


def write_files(
    df: DataFrame,
    output_dir: str,
    extension: str,
    writer: FileWriter,
    metric_cols: list[str],
) -> DataFrame:
    """Write one file per non-empty partition to a new `output_dir` and return the manifest.

    The manifest lists each `file` name, with the integers that `writer` returns as `metric_cols`.
    """
    spark = df.sparkSession
    location = Location(df.sparkSession, output_dir)
    if location.exists():
        raise FileExistsError(f"{output_dir} exists already")
    location.make_folder()
    uri = resolve_folder_uri(spark, output_dir)
    schema = pa.schema(
        [("file", pa.string()), *((name, pa.int64()) for name in metric_cols)]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        file_system, path = _resolve_filesystem(uri)
        file_name = f"part-{TaskContext.get().partitionId():07d}{extension}"
        temp_path = f"{path}/_{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as file:
            metrics = writer(chain([first_batch], batches), file)
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            [[value] for value in (file_name, *metrics)], schema=schema
        )

    manifest = map_batches(
        df, write_partition, from_arrow_schema(schema).simpleString()
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest, one row per file. Fails for an incomplete directory, which has none."""
    return spark.read.parquet(f"{directory}/manifest")


def resolve_folder_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of `directory`, so tasks resolve the same location as Spark."""
    location = Location(spark, directory)
    return (
        location.file_system.makeQualified(location.hadoop_path).toUri().toASCIIString()
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
