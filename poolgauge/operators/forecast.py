"""Linear forecasts of used space and pool fill dates.

`pools` has `name`, `total_mb` and `usable_file_mb`, and takes its timestamps from the headers in
`snapshots`. Without `snapshots` it is a flat history, such as loaded report files or the feed, with
its own `snap_timestamp` column. Where accepted, `series` lists the key columns that identify a pool
instead of `name`, and `ends_per` lists the site columns by which first and last times are grouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from poolgauge.functions.regression import fit_linear_regression, predict_linear
from poolgauge.functions.sizes import (
    is_online,
    space_available,
    space_used,
    truncate_number,
)
from poolgauge.functions.times import (
    SECONDS_PER_DAY,
    add_fractional_days,
    add_months_sticky,
    add_months_to_date,
    add_years,
    to_calendar_date,
    day_text,
    days_between,
    epoch_seconds,
    to_utc,
    truncate_to_seconds,
)
from poolgauge.operators.readings import (
    complete_readings,
    endpoint_readings,
    pool_history,
)
from poolgauge.sources.scratch import stage

HORIZON_MONTHS = (3, 6, 12)
BY_NAME = ("name",)

# Capacity planning treats growth (MB/day) and shortfall (MB) below this threshold as zero.
_NEGLIGIBLE_MB = 0.001


def fit_usage_trends(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    series: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Regress each pool's used space on whole epoch seconds, as `line`. Supports streaming."""
    history = pool_history(pools, snapshots, second=epoch_seconds("snap_timestamp"))
    return history.groupBy(*series).agg(_usage_regression())


def linear_trend(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    series: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Return each pool's slope in MB/day and intercept at the Unix epoch. Supports streaming."""
    return fit_usage_trends(pools, snapshots, series).select(
        *series,
        col("line.points").alias("readings"),
        (col("line.slope") * SECONDS_PER_DAY).alias("slope_mb_per_day"),
        predict_linear("line", lit(0)).alias("intercept_mb"),
    )


def horizon_forecast(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    months: Sequence[int] = HORIZON_MONTHS,
    zone: str = "UTC",
    series: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Forecast each pool's used space at each horizon, in one pass over its readings.

    A horizon is the maximum of the pool's shifted timestamps. This can differ from shifting its
    latest timestamp, since several month-end dates can map to the same day. `zone` is the history's
    time zone: `forecast_timestamp` is shifted in local time, while the regression is fitted and
    evaluated (at `target_epoch`) in UTC to avoid distortion from daylight saving time.
    """
    return _explode_projections(
        _fit_series(pools, snapshots, months, zone, series), series
    )


def one_year_forecast(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    series: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Forecast each pool one calendar year past its last reading; `rows` is its input row count."""
    snap_ts = col("snap_timestamp")
    epoch_cols = {
        "second": epoch_seconds(snap_ts),
        "year_later": epoch_seconds(add_years(snap_ts)),
    }
    return (
        pool_history(pools, snapshots, **epoch_cols)
        .groupBy(*series)
        .agg(
            count("*").alias("rows"),
            add_years(F.max(snap_ts)).alias("forecast_year"),
            predict_linear(_usage_regression(), F.max("year_later")).alias(
                "forecasted_space"
            ),
        )
    )


def endpoint_growth(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    keep: Sequence[str] = (),
    series: Sequence[str] = BY_NAME,
    ends_per: Sequence[str] = (),
) -> DataFrame:
    """Pair each pool's readings at the first and last timestamps, as `opening` and `closing`.

    The timestamps are those of the whole history, so pools that started late or were retired are
    excluded. Readings tied on either timestamp produce separate pairs if they differ in their sizes
    or in the `keep` columns.
    """
    reading = _endpoint_struct(*keep)
    days, growth = _growth_between(col("opening"), col("closing"))
    return (
        endpoint_readings(pool_history(pools, snapshots), ends_per)
        .dropna(subset=list(series))
        .groupBy(*series)
        # The sets stay small: at most one entry per run that started in the same microsecond.
        .agg(
            collect_set(when(col("is_first"), reading)).alias("opening"),
            collect_set(when(col("is_last"), reading)).alias("closing"),
        )
        .withColumn("opening", explode("opening"))
        .withColumn("closing", explode("closing"))
        .withColumns({"days_measured": days, "growth_mb": growth})
    )


def growth_rate(pools: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each pool's average daily growth between the endpoints, with their run IDs."""
    return endpoint_growth(pools, snapshots, keep=["snap_id"]).select(
        "name",
        col("opening.snap_id").alias("first_snap_id"),
        col("closing.snap_id").alias("last_snap_id"),
        "days_measured",
        "growth_mb",
        try_divide("growth_mb", "days_measured").alias("mb_per_day"),
    )


def fill_date(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    rate_offsets: Sequence[int] = (1,),
    series: Sequence[str] = BY_NAME,
    ends_per: Sequence[str] = (),
) -> DataFrame:
    """Estimate each pool's fill date from its average growth rate between the endpoints.

    Each offset (MB/day) is added to that rate; 1 yields a date even with zero growth. A shrinking
    pool's date is in the past. A date that cannot be computed is null and affects no other pool.
    """
    filled_date = _estimate_fill_date(
        col("opening"), col("closing"), col("rate_offset")
    )
    return (
        endpoint_growth(pools, snapshots, series=series, ends_per=ends_per)
        .withColumn("rate_offset", explode(lit(list(rate_offsets))))
        .select(
            *series,
            "rate_offset",
            col("closing.total_mb").alias("max_total_mb"),
            filled_date.alias("filled_date"),
        )
        .distinct()
    )


def backtest_fill_date(readings: DataFrame, rate_offset: int = 1) -> DataFrame:
    """Estimate the fill date as of each day, from that day's reading and the pool's first.

    `moved_days` is the change from the previous estimate. `error_days` is the estimate minus
    `actual_full_day`, the next day with no usable space left. `readings` must be daily readings;
    offline ones are skipped.
    """
    asc_window = Window.partitionBy("name").orderBy("snap_day")
    desc_window = Window.partitionBy("name").orderBy(desc("snap_day"))
    full_day = when(col("usable_file_mb") <= 0, col("snap_day"))
    return (
        readings.filter(is_online())
        .withColumn("actual_full_day", F.min(full_day).over(desc_window))
        .withColumn("opening", first(_endpoint_struct()).over(asc_window))
        .filter("snap_timestamp > opening.snap_timestamp")
        .withColumn(
            "filled_date",
            _estimate_fill_date(col("opening"), _endpoint_struct(), rate_offset),
        )
        .select(
            "name",
            "snap_day",
            "filled_date",
            datediff("filled_date", lag("filled_date").over(asc_window)).alias(
                "moved_days"
            ),
            "actual_full_day",
            datediff("filled_date", "actual_full_day").alias("error_days"),
        )
    )


def usage_timeline(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    months: Sequence[int] = HORIZON_MONTHS,
    zone: str = "UTC",
) -> DataFrame:
    """Union each pool's actual and projected usage, in whole MB."""
    actual = pool_history(pools, snapshots).select(
        "name", "snap_timestamp", space_used()
    )
    projected = horizon_forecast(pools, snapshots, months, zone).select(
        "name", "forecast_timestamp", truncate_number("forecasted_space")
    )
    return actual.union(projected).toDF("name", "snap_timestamp", "space_used")


def timeline_by_day(timeline: DataFrame) -> DataFrame:
    """Truncate a timeline's timestamps to days, deduplicate, and sort by name and day.

    A pool's rows stay in one partition, so a window by name needs no further shuffle or sort.
    All other columns are preserved and form part of the deduplication key.
    """
    dated_timeline = timeline.withColumn("snap_day", to_calendar_date("snap_timestamp"))
    value_cols = [
        column
        for column in timeline.columns
        if column not in ("name", "snap_timestamp")
    ]
    sort_cols = [asc_nulls_last("snap_day"), *value_cols]
    dedup_window = Window.partitionBy("name").orderBy(sort_cols)
    return (
        dated_timeline.select("name", "snap_day", *value_cols)
        .repartitionByRange("name")
        .withColumn(
            "is_new", rank().over(dedup_window) == row_number().over(dedup_window)
        )
        .filter("is_new")
        .drop("is_new")
        .sortWithinPartitions("name", *sort_cols)
    )


def capacity_forecast(
    pools: DataFrame,
    snapshots: DataFrame | None = None,
    months: Sequence[int] = HORIZON_MONTHS,
    zone: str = "UTC",
    rate_offset: int = 1,
) -> DataFrame:
    """Build the capacity report: daily actual and projected usage, available space and fill date.

    Only pools with readings at both endpoints of the history are included. Available space is
    relative to the pool's latest size. Dates are strings, and rows are sorted by name and day.

    The history is scanned three times: for the regression, range sampling and the timeline.
    """
    trends = stage(_fit_series(pools, snapshots, months, zone, BY_NAME)).rows
    first_ts = trends.agg(F.min("first_read_at")).scalar()
    last_ts = trends.agg(F.max("last_read_at")).scalar()
    projected = _explode_projections(trends, BY_NAME).select(
        "name",
        col("forecast_timestamp").alias("snap_timestamp"),
        truncate_number("forecasted_space").alias("space_used"),
    )

    # Emit an extra row per endpoint reading so that endpoints share the timeline's single shuffle.
    snap_ts = col("snap_timestamp")
    is_first = (snap_ts == first_ts).alias("is_first")
    is_last = (snap_ts == last_ts).alias("is_last")
    null_and_endpoint = array(lit(None), _endpoint_struct(is_first, is_last))
    endpoint = explode_outer(
        when((snap_ts == first_ts) | (snap_ts == last_ts), null_and_endpoint)
    )
    actual = pool_history(pools, snapshots).select(
        "name", snap_ts, space_used().alias("space_used"), endpoint.alias("end")
    )
    if snapshots is None:
        # A flat history can have unbounded duplicates, and all of a pool's rows go to one task.
        actual = actual.withColumn(
            "snap_timestamp", to_calendar_date(snap_ts).cast("timestamp_ntz")
        ).distinct()
    timeline = actual.unionByName(projected, allowMissingColumns=True).filter(
        isnotnull("name")
    )

    pool_window = Window.partitionBy("name")
    forecasts = _forecasts_by_start_reading(max(months), rate_offset)
    return (
        timeline_by_day(timeline)
        .withColumn(
            "openings",
            collect_list(expr("if(end.is_first, end, NULL)")).over(pool_window),
        )
        .withColumn("outlooks", collect_list(forecasts).over(pool_window))
        .filter(isnull("end"))
        .sortWithinPartitions("name", asc_nulls_last("snap_day"))
        .select(
            "name",
            "snap_day",
            "space_used",
            inline(array_distinct(flatten("outlooks"))),
        )
        .select(
            "name",
            day_text("snap_day").alias("s_timestamp"),
            "min_timestamp",
            "max_timestamp",
            "max_total_mb",
            space_available("max_total_mb", "space_used").alias("space_avail"),
            "space_used",
            "filled_date",
        )
    )


def forecast_exclusions(
    pools: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return the pools excluded from the capacity report, with their time range and `reason`.

    The reason is the first match among `unnamed`, `no_time`, `missing_at_end` and `started_late`.
    """
    time_ranges = (
        pool_history(pools, snapshots)
        .groupBy("name")
        .agg(
            count("*").alias("readings"),
            F.min("snap_timestamp").alias("first_read_at"),
            F.max("snap_timestamp").alias("last_read_at"),
        )
    )
    first_ts = col("first_read_at")
    last_ts = col("last_read_at")
    reason = (
        when(isnull("name"), "unnamed")
        .when(first_ts.isNull(), "no_time")
        .when(last_ts < time_ranges.agg(F.max(last_ts)).scalar(), "missing_at_end")
        .when(first_ts > time_ranges.agg(F.min(first_ts)).scalar(), "started_late")
    )
    return time_ranges.withColumn("reason", reason).filter(isnotnull("reason"))


def trend_capacity_plan(
    pools: DataFrame, snapshots: DataFrame, days_ahead: int = 365
) -> DataFrame:
    """Estimate each pool's days until full and shortfall after `days_ahead` days from its trend.

    Offline readings are excluded from the fit.
    """
    as_of_epoch = epoch_seconds("as_of")
    mb_per_day = col("line.slope") * SECONDS_PER_DAY
    free_mb = greatest(col("total_mb") - predict_linear("line", as_of_epoch), lit(0.0))
    shortfall = predict_linear(
        "line", as_of_epoch + days_ahead * SECONDS_PER_DAY
    ) - col("total_mb")
    return (
        complete_readings(
            pool_history(pools, snapshots, second=epoch_seconds("snap_timestamp"))
        )
        .filter(is_online())
        .groupBy("name")
        .agg(
            _usage_regression(),
            truncate_to_seconds(max_by("snap_timestamp", "snap_id")).alias("as_of"),
            max_by("total_mb", "snap_id").alias("total_mb"),
        )
        .filter(mb_per_day.isNotNull())
        .select(
            "name",
            "as_of",
            "total_mb",
            when(mb_per_day > _NEGLIGIBLE_MB, free_mb / mb_per_day).alias(
                "days_to_full"
            ),
            when(shortfall >= _NEGLIGIBLE_MB, shortfall)
            .otherwise(0.0)
            .alias("shortfall_mb"),
        )
    )


def _usage_regression() -> Column:
    return fit_linear_regression(space_used(), "second").alias("line")


def _fit_series(
    pools: DataFrame,
    snapshots: DataFrame | None,
    months: Sequence[int],
    zone: str,
    series: Sequence[str],
) -> DataFrame:
    """Compute each pool's regression line, forecast horizons and time range in a single pass."""
    timestamps = {"local": col("snap_timestamp"), "utc": to_utc("snap_timestamp", zone)}
    shifted_cols = {
        f"{prefix}_{months_ahead}": add_months_sticky(timestamp, months_ahead)
        for prefix, timestamp in timestamps.items()
        for months_ahead in months
    }
    horizons = [
        struct(
            lit(months_ahead).alias("months"),
            truncate_to_seconds(F.max(f"local_{months_ahead}")).alias(
                "forecast_timestamp"
            ),
            epoch_seconds(F.max(f"utc_{months_ahead}")).alias("target_epoch"),
        )
        for months_ahead in months
    ]
    return (
        pool_history(
            pools, snapshots, second=epoch_seconds(timestamps["utc"]), **shifted_cols
        )
        .groupBy(*series)
        .agg(
            _usage_regression(),
            array(horizons).alias("horizons"),
            F.min("snap_timestamp").alias("first_read_at"),
            F.max("snap_timestamp").alias("last_read_at"),
        )
    )


def _explode_projections(trends: DataFrame, series: Sequence[str]) -> DataFrame:
    return (
        trends.select(*series, inline("horizons"), "line")
        .withColumn("forecasted_space", predict_linear("line", "target_epoch"))
        .drop("line")
    )


def _forecasts_by_start_reading(months_ahead: int, rate_offset: int) -> Column:
    """Build the report fields for a closing `end` reading paired with each of the `openings`."""
    closing = col("end")

    def build_forecast(opening: Column) -> Column:
        # Every reported pool has readings at both endpoints and adding months preserves date order,
        # so the report's date range follows from the endpoints without rescanning the timeline.
        last_horizon = add_months_to_date(
            to_calendar_date(closing["snap_timestamp"]), months_ahead
        )
        return struct(
            day_text(opening["snap_timestamp"]).alias("min_timestamp"),
            day_text(last_horizon).alias("max_timestamp"),
            closing["total_mb"].alias("max_total_mb"),
            day_text(_estimate_fill_date(opening, closing, rate_offset)).alias(
                "filled_date"
            ),
        )

    return when(closing["is_last"], transform("openings", build_forecast))


def _endpoint_struct(*extra_cols: Column | str) -> Column:
    used = space_used().alias("used")
    return struct("snap_timestamp", "total_mb", "usable_file_mb", used, *extra_cols)


def _growth_between(opening: Column, closing: Column) -> tuple[Column, Column]:
    """Return the elapsed calendar days and growth in MB between two endpoint readings."""
    days = days_between(closing["snap_timestamp"], opening["snap_timestamp"])
    return days, closing["used"] - opening["used"]


def _estimate_fill_date(
    opening: Column, closing: Column, rate_offset: Column | int
) -> Column:
    days, growth = _growth_between(opening, closing)
    days = when(days != 0, days.cast("long"))
    # Multiply the offset by days instead of dividing the growth, so a zero divisor is exactly zero.
    days_left = try_divide(
        closing["usable_file_mb"].cast("double") * days, growth + rate_offset * days
    )
    return add_fractional_days(to_calendar_date(closing["snap_timestamp"]), days_left)
