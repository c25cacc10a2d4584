"""Queries that forecast each pool's usage and when it will reach capacity."""

from pyspark.sql import DataFrame, SparkSession
from poolgauge.operators import forecast, renames
from poolgauge.plans.inputs import read_pools_and_snapshots, read_daily_readings
from poolgauge.sources.scratch import create_scratch_folder


def forecast_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pools excluded from the capacity forecast, with the reason."""
    return forecast.forecast_exclusions(*read_pools_and_snapshots(spark, data_dir))


def horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast usage 3, 6 and 12 months ahead, including late-added and retired pools."""
    return forecast.horizon_forecast(*read_pools_and_snapshots(spark, data_dir)).drop(
        "target_epoch"
    )


def horizon_forecast_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Run the horizon forecast on a history recorded in a time zone with daylight saving time."""
    return forecast.horizon_forecast(
        *read_pools_and_snapshots(spark, data_dir), zone=zone
    )


def one_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pool's usage one year after its last reading."""
    return forecast.one_year_forecast(*read_pools_and_snapshots(spark, data_dir)).drop(
        "rows"
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each pool's usage across all its snapshots."""
    return forecast.linear_trend(*read_pools_and_snapshots(spark, data_dir))


def fill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict when each pool reaches capacity, with and without an extra 1 MB of daily growth."""
    return forecast.fill_date(
        *read_pools_and_snapshots(spark, data_dir), rate_offsets=(1, 0)
    )


def fill_date_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fill date prediction as of each past day, reporting its drift and error."""
    return forecast.backtest_fill_date(read_daily_readings(spark, data_dir))


def pool_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pool renames, with a one-year forecast from each pool's history under all its names."""
    return renames.forecast_across_renames(*read_pools_and_snapshots(spark, data_dir))


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's average daily growth between the start and end of the history."""
    return forecast.growth_rate(*read_pools_and_snapshots(spark, data_dir))


def trend_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pool's time until full and the extra capacity needed for the next year."""
    return forecast.trend_capacity_plan(*read_pools_and_snapshots(spark, data_dir))
