"""Trend analysis for pools whose growth is poorly described by a single linear fit.

`readings` is the output of `readings.daily_readings`, with at most one row per pool and day.
"""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    collect_list,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    max_by,
    pandas_udf,
    regr_slope,
    regr_sxx,
    regr_sxy,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from poolgauge.functions.regression import fit_linear_regression, predict_linear
from poolgauge.functions.sizes import zero_if_below
from poolgauge.functions.times import add_months_to_date
from poolgauge.operators.forecast import HORIZON_MONTHS
from poolgauge.task_sizes import estimate_task_count


def rolling_trend(readings: DataFrame, days: int = 30) -> DataFrame:
    """Compute the pool's growth in MB per day at each reading, over the trailing `days` days."""
    trailing_window = (
        Window.partitionBy("name")
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        _repartition_by_pool(readings)
        .select(
            "name",
            "snap_day",
            F.count("*").over(trailing_window).alias("readings"),
            regr_slope("space_used", "day")
            .over(trailing_window)
            .alias("slope_mb_per_day"),
        )
        .withColumn("slope_mb_per_day", zero_if_below(col("slope_mb_per_day"), 1e-6))
    )


def forecast_backtest(readings: DataFrame, test_days: int = 90) -> DataFrame:
    """Backtest a linear fit against a no-growth baseline, holding out the last `test_days` days."""
    cutoff = readings.agg(date_sub(F.max("snap_day"), test_days)).scalar()
    pool_window = Window.partitionBy("name")
    training_day = when(col("is_training"), col("day"))
    error = predict_linear("line", "day") - col("space_used")

    def mean(value: Column) -> Column:
        return zero_if_below(avg(value), 1e-3)

    return (
        _repartition_by_pool(readings)
        .withColumn("is_training", col("snap_day") <= cutoff)
        .withColumns(
            {
                "line": fit_linear_regression(
                    "space_used", training_day, over=pool_window
                ),
                "last_known": max_by("space_used", training_day).over(pool_window),
            }
        )
        .where("NOT is_training AND line.points >= 2")
        .groupBy("name")
        .agg(
            F.max("line.points").alias("train_days"),
            F.count("*").alias("test_days"),
            mean(error).alias("bias_mb"),
            mean(F.abs(error)).alias("mae_mb"),
            mean(F.abs(col("last_known") - col("space_used"))).alias("naive_mae_mb"),
        )
    )


def forecast_intervals(
    readings: DataFrame,
    months: Sequence[int] = HORIZON_MONTHS,
    standard_errors: float = 1.96,
) -> DataFrame:
    """Forecast each pool's usage with a prediction interval (95% by default)."""
    # Sum the squared residuals directly. The sum-of-squares shortcut suffers from catastrophic
    # cancellation for large pools with small residuals.
    residual = col("space_used") - predict_linear("line", "day")
    fits_df = (
        _repartition_by_pool(readings)
        .withColumn(
            "line",
            fit_linear_regression("space_used", "day", over=Window.partitionBy("name")),
        )
        .where("line.points >= 3")
        .groupBy("name")
        .agg(
            any_value("line").alias("line"),
            F.max("snap_day").alias("last_day"),
            F.sum(residual**2).alias("squared_residuals"),
            F.sum((col("day") - col("line.mean_x")) ** 2).alias("day_spread"),
        )
    )
    num_points = col("line.points")
    target_day = unix_date("forecast_day")
    leverage = 1 / num_points + (target_day - col("line.mean_x")) ** 2 / col(
        "day_spread"
    )
    margin = standard_errors * sqrt(
        col("squared_residuals") / (num_points - 2) * (1 + leverage)
    )
    forecast = predict_linear("line", target_day)
    return (
        fits_df.withColumn("months", explode(lit(list(months))))
        .withColumn("forecast_day", add_months_to_date("last_day", col("months")))
        .select(
            "name",
            "months",
            "forecast_day",
            forecast.alias("forecast_mb"),
            (forecast - margin).alias("lower_mb"),
            (forecast + margin).alias("upper_mb"),
        )
    )


def weekday_forecast(readings: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Forecast past each pool's last reading using a shared slope and an intercept per weekday.

    The least-squares slope comes from the pooled within-weekday covariances, so it takes two
    aggregations and no matrix algebra. A pool needs at least two readings for every weekday.
    """
    centroid = struct(avg("day").alias("mean_x"), avg("space_used").alias("mean_y"))
    weekday_stats_df = (
        _with_day_number(readings)
        .groupBy("name", weekday("snap_day").alias("weekday"))
        .agg(
            F.count("*").alias("readings"),
            F.max("snap_day").alias("last_day"),
            regr_sxy("space_used", "day").alias("sxy"),
            regr_sxx("space_used", "day").alias("sxx"),
            centroid.alias("mid"),
        )
        .where("readings >= 2")
    )
    models_df = (
        weekday_stats_df.groupBy("name")
        .agg(
            F.max("last_day").alias("last_day"),
            (F.sum("sxy") / F.sum("sxx")).alias("slope"),
            map_from_entries(collect_list(struct("weekday", "mid"))).alias("mids"),
        )
        .where(F.size("mids") == 7)
    )
    forecast_days = sequence(date_add("last_day", 1), date_add("last_day", days_ahead))
    weekday_fit = col("mids")[weekday("forecast_day")].withField("slope", col("slope"))
    return models_df.withColumn("forecast_day", explode(forecast_days)).select(
        "name",
        "forecast_day",
        predict_linear(weekday_fit, unix_date("forecast_day")).alias("forecast_mb"),
    )


def trend_change_point(readings: DataFrame, min_segment_size: int = 14) -> DataFrame:
    """Find each pool's best change point for a two-segment linear fit, with both slopes.

    Forward and backward running regressions compute the cost of every split in two passes. Each
    segment needs at least `min_segment_size` readings. Ties go to the earliest split.
    """
    pool_window = Window.partitionBy("name")
    before_window = pool_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = pool_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Detrend first to keep the sums small. This does not change the cost of any split.
    splits_df = (
        _repartition_by_pool(readings)
        .withColumn(
            "line", fit_linear_regression("space_used", "day", over=pool_window)
        )
        .withColumn("rest", col("space_used") - predict_linear("line", "day"))
        .withColumns(
            {"before": _running_fit(before_window), "after": _running_fit(after_window)}
        )
        .where(least("before.points", "after.points") >= min_segment_size)
    )
    split = struct(
        (col("before.cost") + col("after.cost")).alias("cost"),
        col("line.points").alias("readings"),
        col("snap_day").alias("change_day"),
        (col("line.slope") + col("before.slope")).alias("slope_before"),
        (col("line.slope") + col("after.slope")).alias("slope_after"),
    )
    best_split_df = splits_df.groupBy("name").agg(F.min(split).alias("best"))
    return best_split_df.select("name", "best.*").drop("cost")


def robust_trend(readings: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Estimate each pool's Theil-Sen growth rate: the median pairwise slope of its readings.

    The estimate is robust to spikes and offline readings. Its quantile among all pairwise slopes
    is verified to be within `tolerance` of 0.5, without enumerating the pairs.
    """
    return (
        _repartition_by_pool(readings)
        .groupBy("name")
        .agg(
            F.count("*").alias("readings"),
            sort_array(collect_list(struct("day", "space_used"))).alias("series"),
        )
        .where("readings >= 2")
        .select(
            "name",
            "readings",
            _median_slope_udf(tolerance)("series.day", "series.space_used").alias(
                "slope_mb_per_day"
            ),
        )
    )


def _with_day_number(readings: DataFrame) -> DataFrame:
    return readings.select(
        "name", "snap_day", unix_date("snap_day").alias("day"), "space_used"
    )


def _repartition_by_pool(readings: DataFrame) -> DataFrame:
    # Repartition first to keep derived columns out of the shuffle. Shuffle size then understates
    # the memory that downstream windows need, so derive the partition count from the row count.
    num_partitions = estimate_task_count(readings.sparkSession, readings.count())
    return _with_day_number(readings.repartition(num_partitions, "name"))


def _running_fit(window: WindowSpec) -> Column:
    num_points = F.count("*").over(window)
    covariance = covar_pop("rest", "day").over(window)
    slope = try_divide(covariance, var_pop("day").over(window))
    cost = num_points * (var_pop("rest").over(window) - slope * covariance)
    return struct(num_points.alias("points"), slope.alias("slope"), cost.alias("cost"))


def _median_slope_udf(tolerance: float) -> Callable[..., Column]:
    """Build a UDF that estimates the median slope from random pairs and verifies its exact rank.

    The helpers are nested so they are serialized with the UDF and executors do not need to import
    this library.
    """

    def max_tail_count(days: np.ndarray, usage: np.ndarray, rise: int, run: int) -> int:
        # A pair's slope exceeds rise/run exactly when its later reading has the larger residual
        # from a line of that slope, so counting steeper and flatter pairs is inversion counting.
        max_magnitude = (
            np.abs(usage * float(run)).max() + np.abs(days * float(rise)).max()
        )
        exact_dtype = np.int64 if max_magnitude < 2**62 else object
        residuals = usage.astype(exact_dtype) * run - days.astype(exact_dtype) * rise
        _, ranks, tie_counts = np.unique(
            residuals, return_inverse=True, return_counts=True
        )
        size = len(ranks)
        indices = np.arange(len(ranks))
        num_steeper = 0
        # As in merge sort, count each pair at the level where it spans the two halves of a block.
        for level in range((size - 1).bit_length()):
            block = indices >> (level + 1)
            is_right = (indices >> level) % 2 == 1
            keys = block * size + ranks
            lower_counts = np.sort(keys[~is_right]).searchsorted(keys[is_right]) - (
                block[is_right] << level
            )
            num_steeper += int(lower_counts.sum())
        num_untied = (size * size - int((tie_counts * tie_counts).sum())) // 2
        return max(num_steeper, num_untied - num_steeper)

    def estimate_slope(days: np.ndarray, usage: np.ndarray) -> float:
        size = len(days)
        tail_limit = (0.5 + tolerance) * size * (size - 1) / 2
        rng = np.random.default_rng(size)
        for attempt in count(1):
            first_idx = rng.integers(size, size=2048 * attempt)
            second_idx = (first_idx + rng.integers(1, size, size=len(first_idx))) % size
            start = np.minimum(first_idx, second_idx)
            end = np.maximum(first_idx, second_idx)
            rises = usage[end] - usage[start]
            runs = days[end] - days[start]
            median_idx = np.argpartition(rises / runs, len(first_idx) // 2)[
                len(first_idx) // 2
            ]
            rise = int(rises[median_idx])
            run = int(runs[median_idx])
            if max_tail_count(days, usage, rise, run) <= tail_limit:
                return rise / run

    @pandas_udf("double")
    def median_slope(days: pd.Series, usage: pd.Series) -> pd.Series:
        return pd.Series(map(estimate_slope, days, usage), dtype="float64")

    return median_slope
