"""Models trained across all pools.

`readings` is the output of `readings.daily_readings`; offline readings are excluded. The two
predictive models hold out the most recent days, train only on earlier data, and return the actual
outcome alongside each prediction. Fitted parameters are rounded so that results do not depend on
the order of distributed floating-point sums.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    exp,
    floor,
    get,
    greatest,
    lag,
    lit,
    map_from_entries,
    map_values,
    max_by,
    median,
    min_by,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    tanh,
    transform,
    unix_date,
    weekday,
)

from poolgauge.functions.sizes import is_low_on_space, is_online
from poolgauge.sources.scratch import stage

# Residuals below this fraction of a pool's size are noise and get no additional sample weight.
_NOISE_SHARE = 0.002

# Utilization above which a pool is low on space.
_LOW_SPACE_UTILIZATION = 0.9

_POOLS_PER_TASK = 500_000


def learned_usage_forecast(
    readings: DataFrame, days: int = 28, min_readings: int = 60
) -> DataFrame:
    """Predict each pool's usage over the last `days` days from the preceding history.

    The change from the last known usage is a weighted sum of the pool's recent trend, its weekly
    seasonality and mean reversion after an outlier in the last reading. The weights are fitted on
    all earlier periods of all pools.
    """
    period_readings = _assign_periods(readings, held_back=days, length=2 * days)
    pool_features = stage(_build_pool_features(period_readings)).rows
    actuals = period_readings.select(
        "name", "snap_day", "space_used", "period", "day_in_period"
    )

    def weekday_offset(date_col: str) -> Column:
        return coalesce(col("pattern")[weekday(date_col)], lit(0.0))

    effects = [
        col("slope") * datediff("snap_day", "last_day"),
        weekday_offset("snap_day") - weekday_offset("last_day"),
        col("level") + weekday_offset("last_day") - col("last_used"),
    ]
    examples = (
        actuals.filter((col("period") < 0) & (col("day_in_period") < days))
        .withColumn("period", col("period") - 1)
        .join(pool_features, ["name", "period"])
    )
    weights = _fit_effect_weights(examples, effects)
    latest_features = pool_features.filter(
        col("is_latest") & (col("known_readings") >= min_readings)
    )
    return (
        actuals.filter("period = 0")
        .join(latest_features, "name")
        .select(
            "name",
            "snap_day",
            col("space_used").alias("actual_mb"),
            col("last_used").alias("baseline_mb"),
            (col("last_used") + _weighted_sum(effects, weights)).alias("predicted_mb"),
        )
    )


def low_space_risk(readings: DataFrame, days: int = 60) -> DataFrame:
    """Estimate the probability that a pool healthy `days` days ago has since run low on space.

    Trains a logistic regression on all earlier periods. The features measure how close a pool's
    recent and projected peaks came to the threshold; the label is whether it ran low in the next
    period.
    """
    period_readings = _assign_periods(readings, held_back=days, length=days)
    healthy_pools = stage(
        _build_pool_features(period_readings).filter("NOT last_was_low")
    ).rows
    labels = period_readings.groupBy("name", "period").agg(
        bool_or(is_low_on_space()).alias("went_low")
    )

    days_ahead = 2 * days - 1 - col("last_day_in_period")
    weekly_peak = col("level") + array_max(map_values("pattern"))
    projected_peak = weekly_peak + greatest("slope", lit(0.0)) * days_ahead

    def scaled_excess(utilization: Column, scale: float) -> Column:
        return tanh((utilization - _LOW_SPACE_UTILIZATION) / scale)

    features = [
        scaled_excess(projected_peak / col("last_total"), scale=0.02),
        scaled_excess(projected_peak / col("last_total"), scale=0.3),
        scaled_excess(col("peak_utilization"), scale=0.3),
    ]
    training_labels = labels.filter("period < 0").withColumn(
        "period", col("period") - 1
    )
    weights, intercept = _fit_logistic_regression(
        healthy_pools.join(training_labels, ["name", "period"]), features
    )
    risk = 1 / (1 + exp(-intercept - _weighted_sum(features, weights)))
    return (
        healthy_pools.filter("is_latest")
        .join(labels.filter("period = 0"), "name")
        .select("name", "went_low", risk.alias("risk"))
    )


def pool_usage_clusters(
    readings: DataFrame, clusters: int = 5, min_readings: int = 30
) -> DataFrame:
    """Cluster pools with k-means on standardized utilization, growth and volatility.

    Clusters are numbered in ascending order of mean utilization.
    """
    daily_window = Window.partitionBy("name").orderBy("snap_day")
    feature_cols = ["mean_util", "util_change", "volatility"]
    pools = stage(
        readings.filter(is_online())
        .withColumn("util", col("space_used") / col("total_mb"))
        .withColumn("step", F.abs(col("util") - lag("util").over(daily_window)))
        .groupBy("name")
        .agg(
            count("*").alias("readings"),
            avg("util").alias("mean_util"),
            (max_by("util", "snap_day") - min_by("util", "snap_day")).alias(
                "util_change"
            ),
            avg("step").alias("volatility"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings"),
        means=array(*map(avg, feature_cols)),
        spreads=array(*map(stddev_pop, feature_cols)),
    )
    if not pools.count:
        return pools.rows.withColumn("cluster_id", lit(0))

    z_scores = [
        (
            (col(feature) - _round_significant(mean)) / _round_significant(stddev)
            if stddev > 1e-12
            else lit(0.0)
        )
        for feature, mean, stddev in zip(
            feature_cols, pools.metrics["means"], pools.metrics["spreads"]
        )
    ]
    # K-means initialization samples rows by position, so partitioning and row order must depend
    # only on the data.
    feature_vectors = (
        pools.rows.repartition(2 + pools.count // _POOLS_PER_TASK, "name")
        .sortWithinPartitions("name")
        .select(_assemble_features(z_scores))
    )
    raw_centers = KMeans(k=clusters, seed=1).fit(feature_vectors).clusterCenters()
    centers = sorted(
        [_round_significant(value) for value in center] for center in raw_centers
    )
    distances = array(
        [sum((z - c) ** 2 for z, c in zip(z_scores, center)) for center in centers]
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return pools.rows.withColumn("cluster_id", nearest_cluster.cast("int"))


def _assign_periods(readings: DataFrame, held_back: int, length: int) -> DataFrame:
    """Bucket online readings into periods of `length` days. Period 0 starts with the holdout."""
    online_readings = readings.filter(is_online())
    latest_day = online_readings.agg(F.max("snap_day")).first()[0] or date.max
    day_offset = datediff("snap_day", lit(latest_day)) + held_back - 1
    return online_readings.withColumns(
        {
            "period": floor(day_offset / length),
            "day_in_period": pmod(day_offset, length),
        }
    )


def _build_pool_features(period_readings: DataFrame) -> DataFrame:
    """Compute each pool's features as of the end of each period before the holdout.

    `slope` is the daily growth, `pattern` the seasonal offset per weekday, and `level` the
    deseasonalized usage on the last day. All are medians, so they are robust to jumps and spikes.
    """
    daily_window = Window.partitionBy("name").orderBy(unix_date("snap_day"))
    used = col("space_used")
    weekday_window = Window.partitionBy("name", "period", "weekday")
    deseasonalized = struct("snap_day", (used - col("offset")).alias("mb"))
    period_stats = (
        period_readings.filter("period < 0")
        .withColumns(
            {
                "weekday": weekday("snap_day"),
                "week_change": used
                - F.max(used).over(daily_window.rangeBetween(-7, -7)),
                "above_week": used - avg(used).over(daily_window.rangeBetween(-6, 0)),
            }
        )
        .withColumn("offset", median("above_week").over(weekday_window))
        .groupBy("name", "period")
        .agg(
            count("*").alias("readings"),
            F.max("snap_day").alias("last_day"),
            F.max("day_in_period").alias("last_day_in_period"),
            max_by(used, "snap_day").alias("last_used"),
            max_by("total_mb", "snap_day").alias("last_total"),
            max_by(is_low_on_space(), "snap_day").alias("last_was_low"),
            F.max(used / col("total_mb")).alias("peak_utilization"),
            coalesce(median("week_change") / 7, lit(0.0)).alias("slope"),
            map_from_entries(collect_set(struct("weekday", "offset"))).alias("pattern"),
            collect_list(deseasonalized).alias("days"),
        )
    )
    recent_levels = transform(
        F.slice(sort_array("days", asc=False), 1, 3),
        lambda day: day["mb"] + col("slope") * datediff("last_day", day["snap_day"]),
    )
    pool_window = Window.partitionBy("name")
    return period_stats.withColumns(
        {
            "level": coalesce(get(sort_array(recent_levels), 1), get(recent_levels, 0)),
            "is_latest": col("period") == F.max("period").over(pool_window),
            "known_readings": F.sum("readings").over(pool_window),
        }
    ).drop("days")


def _fit_effect_weights(examples: DataFrame, effects: Sequence[Column]) -> list[float]:
    """Run one reweighted least squares step toward least absolute error, from weights of 1."""
    initial_weights = [1.0] * len(effects)
    pool_size = col("last_total")
    residual = (
        col("space_used") - col("last_used") - _weighted_sum(effects, initial_weights)
    ) / pool_size
    training = stage(
        examples.select(
            _assemble_features([effect / pool_size for effect in effects]),
            residual.alias("label"),
            (1 / greatest(F.abs(residual), lit(_NOISE_SHARE))).alias("weight"),
        ),
        spread=stddev_pop("label"),
    )
    if not training.metrics["spread"]:
        return initial_weights
    ridge = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal", regParam=1e-6
    )
    corrections = ridge.fit(training.rows).coefficients
    training.release()
    return [_round_significant(1 + correction) for correction in corrections]


def _fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column]
) -> tuple[list[float], float]:
    training = stage(
        examples.select(
            _assemble_features(features), col("went_low").cast("double").alias("label")
        ),
        spread=stddev_pop("label"),
    )
    if not training.metrics["spread"]:
        # Fall back to equal weights when the training data does not contain both classes.
        return [1.0] * len(features), 0.0
    model = LogisticRegression(regParam=1e-3).fit(training.rows)
    training.release()
    return [
        _round_significant(weight) for weight in model.coefficients
    ], _round_significant(model.intercept)


def _assemble_features(values: Sequence[Column]) -> Column:
    return array_to_vector(array(*values)).alias("features")


def _weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(value * weight for value, weight in zip(values, weights))


def _round_significant(value: float) -> float:
    return float(f"{value:.5g}")
