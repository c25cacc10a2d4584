"""Approximate aggregations using mergeable sketches, which use bounded memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from poolgauge.functions import ColumnOrName
from poolgauge.functions.paths import default_db_name
from poolgauge.functions.sizes import is_online
from poolgauge.functions.times import day_text
from poolgauge.operators.file_states import filter_identified_files
from poolgauge.schemas import FILE_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A theta sketch with 2^14 entries is exact up to that many files, with about 0.8% error beyond.
_SKETCH_SIZE_LOG2 = 14


def approx_file_size_quantiles(files: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 file sizes per snapshot and file type, after deduplication."""
    group_cols = ["snap_id", "file_type"]
    return (
        filter_identified_files(files)
        .filter("file_type IS NOT NULL AND bytes IS NOT NULL")
        .groupBy(*group_cols, *FILE_KEY)
        .agg(F.max("bytes").alias("bytes"))
        .groupBy(group_cols)
        .agg(count("*").alias("files"), _quantile_sketch("bytes"))
        .select(*group_cols, "files", *_quantile_columns("_bytes"))
    )


def approx_fleet_utilization(readings: DataFrame) -> DataFrame:
    """Estimate daily p50, p90 and p99 utilization across online pools."""
    return (
        readings.filter(is_online())
        .groupBy("snap_day")
        .agg(
            count("*").alias("pools"),
            _quantile_sketch(col("space_used") / col("total_mb")),
        )
        .select("snap_day", "pools", *_quantile_columns())
    )


def approx_distinct_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Estimate each database's distinct file count per month and overall (period `all`).

    The overall count merges the monthly sketches, so the input is scanned once. A theta sketch
    depends only on the set of files, so duplicates and row order do not affect the estimate.
    """
    snapshot_months_df = snapshots.filter(isnotnull("snap_timestamp")).select(
        "snap_id", substring(day_text("snap_timestamp"), 1, 7).alias("month")
    )
    return (
        filter_identified_files(files)
        .join(snapshot_months_df, "snap_id")
        .groupBy(default_db_name().alias("db_name"), "month")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64(*FILE_KEY), _SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("db_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_union_agg("sketch", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("approx_files", theta_sketch_estimate("sketch"))
        .drop("sketch")
    )


def _quantile_sketch(value: ColumnOrName) -> Column:
    probabilities = list(QUANTILES.values())
    return percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(
        "quantiles"
    )


def _quantile_columns(suffix: str = "") -> list[Column]:
    return [
        col("quantiles")[index].alias(name + suffix)
        for index, name in enumerate(QUANTILES)
    ]
