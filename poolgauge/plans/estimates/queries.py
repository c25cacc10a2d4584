"""Queries based on approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from poolgauge.operators import models, sketches
from poolgauge.plans.inputs import read_daily_readings
from poolgauge.sources.tables import Tables


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 file sizes per snapshot and file type."""
    return sketches.approx_file_size_quantiles(Tables(spark, data_dir).file_snapshots)


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each database's distinct file count per month and overall."""
    tables = Tables(spark, data_dir)
    return sketches.approx_distinct_files(tables.file_snapshots, tables.snapshots)


def approx_fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p90 and p99 utilization across online pools."""
    return sketches.approx_fleet_utilization(read_daily_readings(spark, data_dir))


def learned_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last four weeks of usage with a model trained on all pools' earlier readings."""
    return models.learned_usage_forecast(read_daily_readings(spark, data_dir))


def low_space_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a healthy pool running low within 60 days, with the actual outcome."""
    return models.low_space_risk(read_daily_readings(spark, data_dir))


def pool_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pools by utilization, growth and volatility."""
    return models.pool_usage_clusters(read_daily_readings(spark, data_dir))
