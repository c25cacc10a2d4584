"""Queries for non-linear growth patterns and the uncertainty of the linear forecast."""

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import trends
from poolgauge.plans.inputs import read_daily_readings


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's growth rate over a trailing 30-day window to detect acceleration."""
    return trends.rolling_trend(read_daily_readings(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast against the last 90 days."""
    return trends.forecast_backtest(read_daily_readings(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3, 6 and 12 month projections with their 95% prediction intervals."""
    return trends.forecast_intervals(read_daily_readings(spark, data_dir))


def weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pool's next two weeks from its trend and weekly seasonality."""
    return trends.weekday_forecast(read_daily_readings(spark, data_dir))


def trend_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each pool's growth change point, with the rates before and after."""
    return trends.trend_change_point(read_daily_readings(spark, data_dir))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pool's growth rate, robust to outliers such as spikes and offline readings."""
    return trends.robust_trend(read_daily_readings(spark, data_dir))
