"""Track file creation, size changes and deletion across runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
)

from poolgauge.operators.file_states import (
    file_days,
    file_runs,
    file_sizes,
    filter_identified_files,
)
from poolgauge.operators.readings import join_daily_runs
from poolgauge.schemas import FILE_KEY

_DAYS_PER_MASK = 64


def file_churn(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Break down each pool's change between daily runs by files created, dropped, grown and shrunk.

    Each row is used in two comparisons: as the later side for its own day and the earlier side for
    the next day with file records. This replaces a full outer self-join with one aggregation.
    """
    comparison_sides = file_days(files, snapshots).selectExpr(
        "snap_id",
        "stack(2, previous_day, snap_day, true, snap_day, next_day, false)"
        " AS (previous_day, snap_day, is_later)",
    )

    def size_when(condition: Column) -> Column:
        max_size = F.max(when(condition, col("space_allocated")))
        return when(bool_or(condition), coalesce(max_size, lit(0)))

    old_size = col("earlier")
    new_size = col("later")
    change_kind = (
        when(old_size.isNull(), "created")
        .when(new_size.isNull(), "dropped")
        .when(new_size > old_size, "grown")
        .otherwise("shrunk")
    )
    delta = coalesce(new_size, lit(0)) - coalesce(old_size, lit(0))
    return (
        join_daily_runs(filter_identified_files(files), comparison_sides.dropna())
        .groupBy(*FILE_KEY, "previous_day", "snap_day")
        .agg(
            size_when(~col("is_later")).alias("earlier"),
            size_when(col("is_later")).alias("later"),
        )
        .filter(~old_size.eqNullSafe(new_size))
        .groupBy(
            "snap_day", "group_number", change_kind.alias("change_kind"), "previous_day"
        )
        .agg(count("*").alias("files"), F.sum(delta).alias("delta_bytes"))
    )


def file_lifetimes(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each file's first-seen, last-seen and deletion dates, and its peak size.

    Observed days are aggregated into bitmasks. This counts each day once regardless of duplicate
    rows, and reduces the second shuffle to one row per 64 days instead of one per day.
    """
    epoch_day = unix_date("snap_day")
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, _DAYS_PER_MASK)
    )
    day_buckets = (
        join_daily_runs(filter_identified_files(files), file_days(files, snapshots))
        .groupBy(*FILE_KEY, floor(epoch_day / _DAYS_PER_MASK))
        .agg(
            F.min("snap_day").alias("first_day"),
            F.max("snap_day").alias("last_day"),
            max_by("next_day", "snap_day").alias("next_day"),
            bit_or(day_bit).alias("seen"),
            bit_or(when(isnotnull("space_allocated"), day_bit).otherwise(0)).alias(
                "sized"
            ),
            F.max("space_allocated").alias("peak"),
        )
    )
    # A day with only null sizes counts as size 0.
    peak_size = greatest("peak", when(col("seen") != col("sized"), 0))
    return day_buckets.groupBy(FILE_KEY).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(bit_count("seen")).alias("days_seen"),
        max_by("next_day", "last_day").alias("gone_day"),
        F.max(peak_size).alias("peak_bytes"),
    )


def file_size_periods(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Collapse full per-run snapshots into periods of constant file size (SCD Type 2).

    A period spans `from_snap_id` (inclusive) to `until_snap_id` (exclusive, null while the period
    is open). It also closes when the file is missing from a run.
    """
    # An unpartitioned window is safe here: it has one header row per run with file records.
    run_window = Window.orderBy("snap_id")
    runs = file_runs(files, snapshots).select(
        "snap_id",
        row_number().over(run_window).alias("run_no"),
        lead("snap_id").over(run_window).alias("next_snap_id"),
    )
    size_window = Window.partitionBy(*FILE_KEY[::-1], "space_allocated").orderBy(
        "run_no"
    )
    return (
        file_sizes(files)
        .join(runs, "snap_id")
        .withColumn("period", col("run_no") - row_number().over(size_window))
        .groupBy(*FILE_KEY, "space_allocated", "period")
        .agg(
            F.min("snap_id").alias("from_snap_id"),
            max_by("next_snap_id", "snap_id").alias("until_snap_id"),
            count("*").alias("runs"),
        )
        .select(*FILE_KEY, "from_snap_id", "until_snap_id", "space_allocated", "runs")
    )


def top_growing_files(
    files: DataFrame, snapshots: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each pool's top files by growth since first seen, from the latest daily file run."""
    is_last_day = col("next_day").isNull()
    # Negate the day so that max() selects the earliest day, then that day's largest size.
    initial_size_key = struct(-unix_date("snap_day"), "space_allocated")
    latest_size = when(is_last_day, col("space_allocated"))
    # Spark applies the top-N limit within each task before shuffling by pool.
    growth_window = Window.partitionBy("group_number").orderBy(
        desc("growth_bytes"), "file_number", "incarnation"
    )
    return (
        join_daily_runs(filter_identified_files(files), file_days(files, snapshots))
        .groupBy(FILE_KEY[::-1])
        .agg(
            bool_or(is_last_day).alias("is_current"),
            F.min(when(is_last_day, col("full_path"))).alias("full_path"),
            coalesce(F.max(initial_size_key)["space_allocated"], lit(0)).alias(
                "first_bytes"
            ),
            coalesce(F.max(latest_size), lit(0)).alias("last_bytes"),
        )
        .withColumn("growth_bytes", col("last_bytes") - col("first_bytes"))
        .filter("is_current AND growth_bytes > 0")
        .select(
            "group_number",
            row_number().over(growth_window).alias("growth_rank"),
            "file_number",
            "incarnation",
            "full_path",
            "first_bytes",
            "last_bytes",
            "growth_bytes",
        )
        .filter(col("growth_rank") <= top_n)
    )
