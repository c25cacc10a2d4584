"""Pool time series: daily series, monthly summaries, state periods, episodes and anomalies.

`history` is the output of `readings.pool_history`, and `readings` is the output of
`readings.daily_readings`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    grouping,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_multiply,
    when,
)

from poolgauge.functions.sizes import is_low_on_space, is_online
from poolgauge.functions.times import to_calendar_date
from poolgauge.operators.readings import complete_readings, pool_history


def pool_daily_series(readings: DataFrame) -> DataFrame:
    """Build a gap-free daily series per pool, with the daily change and a 7-day moving average.

    Missing days are forward-filled from the most recent reading.
    """
    day_window = Window.partitionBy("name").orderBy("snap_day")
    days_to_next = coalesce(
        datediff(lead("snap_day").over(day_window), "snap_day"), lit(1)
    )
    filled_df = (
        readings.withColumn("days_held", days_to_next)
        .withColumn("age", explode(sequence(lit(0), col("days_held") - 1)))
        .select(
            "name",
            date_add("snap_day", "age").alias("snap_day"),
            "space_used",
            (col("age") > 0).alias("carried"),
        )
    )
    return filled_df.withColumns(
        {
            "change_mb": col("space_used") - lag("space_used").over(day_window),
            "avg_7d_mb": avg("space_used").over(
                day_window.rowsBetween(-6, Window.currentRow)
            ),
        }
    )


def monthly_pool_summary(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each pool's monthly opening, closing and peak usage, and month-over-month growth."""
    # The minimum of this struct is the highest usage, with ties broken by earliest timestamp.
    peak_sort_key = struct(bitwise_not("space_used"), "snap_timestamp")
    history = pool_history(
        pools, snapshots, month_start=trunc(to_calendar_date("snap_timestamp"), "month")
    )
    monthly_df = (
        complete_readings(history)
        .groupBy("name", "month_start")
        .agg(
            count("*").alias("readings"),
            min_by("space_used", "snap_id").alias("open_mb"),
            max_by("space_used", "snap_id").alias("close_mb"),
            F.max("space_used").alias("peak_mb"),
            F.min(peak_sort_key)["snap_timestamp"].alias("peak_at"),
        )
    )
    month_window = Window.partitionBy("name").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    growth = col("close_mb") - lag("close_mb").over(month_window)
    return monthly_df.withColumn("growth_mb", when(is_consecutive, growth))


def fleet_capacity_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate daily capacity, usage and low-space pool counts, by redundancy and overall."""
    return (
        readings.withColumnRenamed("type", "redundancy")
        .groupingSets(
            [["snap_day", "redundancy"], ["snap_day"]], "snap_day", "redundancy"
        )
        .agg(
            (grouping("redundancy") == 1).alias("is_total"),
            count("*").alias("pools"),
            count_if(is_low_on_space()).alias("low_pools"),
            *(
                F.sum(name).alias(name)
                for name in ("total_mb", "space_used", "usable_file_mb")
            ),
        )
        .select(
            "snap_day",
            "is_total",
            "redundancy",
            "pools",
            "total_mb",
            "space_used",
            "usable_file_mb",
            "low_pools",
        )
    )


def pool_configuration_periods(history: DataFrame) -> DataFrame:
    """Return each pool's periods of constant group number, redundancy and size.

    Offline readings are ignored.
    """
    config_cols = ["group_number", "type", "total_mb"]
    return _group_state_periods(history, config_cols).select(
        "name",
        "first_snap_id",
        *config_cols,
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        "readings",
        (col("total_mb") - lag("total_mb").over(_state_period_window())).alias(
            "added_mb"
        ),
    )


def low_space_episodes(history: DataFrame) -> DataFrame:
    """Return the periods when a pool had under 10% of its capacity left, with recovery times."""
    flagged_df = history.filter(isnotnull("usable_file_mb")).withColumn(
        "low", is_low_on_space()
    )
    return (
        _group_state_periods(
            flagged_df, ["low"], F.min("usable_file_mb").alias("min_usable_mb")
        )
        .filter("low")
        .select(
            "name",
            "first_snap_id",
            "started_at",
            col("ended_at").alias("recovered_at"),
            "readings",
            "min_usable_mb",
        )
    )


def usage_anomalies(readings: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Return the days on which a pool's daily change in usage is an outlier.

    An outlier is more than `mad_threshold` median absolute deviations (MAD, floored at 1 MB) from
    the median change. Using medians keeps outliers from inflating the threshold. Both are exact.
    """
    day_window = Window.partitionBy("name").orderBy("snap_day")
    is_consecutive = datediff("snap_day", lag("snap_day").over(day_window)) == 1
    change = when(
        is_consecutive, col("space_used") - lag("space_used").over(day_window)
    )
    abs_deviations = transform(
        "changes.change_mb", lambda mb: F.abs(mb - col("median_mb"))
    )
    threshold_mb = try_multiply(greatest("mad_mb", lit(1)), lit(mad_threshold))
    return (
        readings.withColumn("change_mb", change)
        .filter(isnotnull("change_mb"))
        .groupBy("name")
        # The collected list is bounded to one entry per calendar day.
        .agg(collect_list(struct("snap_day", "change_mb")).alias("changes"))
        .withColumn("median_mb", _lower_median(col("changes.change_mb")))
        .withColumn("mad_mb", _lower_median(abs_deviations))
        .select("name", inline("changes"), "median_mb", "mad_mb")
        .filter(F.abs(col("change_mb") - col("median_mb")) > threshold_mb)
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def _state_period_window() -> WindowSpec:
    return Window.partitionBy("name").orderBy("first_snap_id")


def _group_state_periods(
    history: DataFrame, state_cols: list[str], *aggs: Column
) -> DataFrame:
    """Group each pool's consecutive online readings with equal `state_cols` (gaps and islands)."""
    snapshot_window = Window.partitionBy("name").orderBy("snap_id")
    state = struct(*state_cols)
    return (
        history.filter(isnotnull("name") & isnotnull("snap_timestamp") & is_online())
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(snapshot_window)))
        .withColumn(
            "first_snap_id",
            F.max(when(col("changed"), col("snap_id"))).over(snapshot_window),
        )
        .groupBy("name", "first_snap_id", *state_cols)
        .agg(
            min_by("snap_timestamp", "snap_id").alias("started_at"),
            count("*").alias("readings"),
            *aggs,
        )
        .withColumn("ended_at", lead("started_at").over(_state_period_window()))
    )
