"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, unix_date, when

from poolgauge.operators import models
from poolgauge.plans.inputs import read_daily_readings
from tests.rows import collect_multiset, make_daily_readings, collect_rows

FEATURE_COLUMNS = ["mean_util", "util_change", "volatility"]


@pytest.fixture(scope="module")
def readings(spark, large_estate):
    return read_daily_readings(spark, large_estate)


def split_train_holdout(readings_df, holdout_days: int):
    """Sort online readings by day and split off the last `holdout_days` days as the holdout set."""
    pdf = (
        readings_df.where("total_mb > 0")
        .withColumn("day", unix_date("snap_day"))
        .toPandas()
    )
    pdf = pdf.assign(low=pdf.usable_file_mb * 10 < pdf.total_mb).sort_values("day")
    is_train = pdf.day <= pdf.day.max() - holdout_days
    return pdf[is_train], pdf[~is_train]


def with_altered_holdout(readings_df, holdout_days: int):
    """Make every pool full in the holdout period and repartition, preserving training values."""
    latest_day = readings_df.agg(F.max("snap_day")).first()[0]
    is_holdout = datediff(lit(latest_day), "snap_day") < holdout_days
    usable_mb = when(is_holdout, 0).otherwise(col("usable_file_mb"))
    overrides = {"usable_file_mb": usable_mb, "space_used": col("total_mb") - usable_mb}
    return readings_df.withColumns(overrides).repartition(3)


@pytest.mark.parametrize("estate", ["medium_estate", "large_estate"])
def test_learned_forecast_outperforms_naive_baseline(spark, request, estate):
    readings_df = read_daily_readings(spark, request.getfixturevalue(estate))
    pdf = (
        models.learned_usage_forecast(readings_df)
        .join(readings_df, ["name", "snap_day"])
        .toPandas()
    )
    model_error, baseline_error = (
        (abs(prediction - pdf.actual_mb) / pdf.total_mb).mean()
        for prediction in (pdf.predicted_mb, pdf.baseline_mb)
    )
    assert pdf.name.nunique() >= 40
    assert model_error <= 0.8 * baseline_error


def test_learned_forecast_has_no_holdout_leakage(spark, medium_estate):
    readings_df = read_daily_readings(spark, medium_estate)
    original_predictions, altered_predictions = (
        collect_multiset(
            models.learned_usage_forecast(df), "name", "snap_day", "predicted_mb"
        )
        for df in (readings_df, with_altered_holdout(readings_df, 28))
    )
    assert original_predictions == altered_predictions


def test_risk_model_ranks_low_space_pools_highest_without_leakage(readings):
    pdf = models.low_space_risk(readings).toPandas()
    num_low = pdf.went_low.sum()
    num_healthy = (~pdf.went_low).sum()
    roc_auc = (pdf.risk.rank()[pdf.went_low].mean() - (num_low + 1) / 2) / num_healthy
    assert min(num_low, num_healthy) >= 20
    assert roc_auc >= 0.85

    altered_risk_df = models.low_space_risk(with_altered_holdout(readings, 60))
    assert dict(collect_rows(altered_risk_df, "name", "risk")) == dict(
        zip(pdf.name, pdf.risk)
    )


def test_models_predict_with_insufficient_training_history(spark):
    readings_df = make_daily_readings(
        spark, grows=range(5000, 9400, 50), flat=[100] * 88
    )
    for row in models.learned_usage_forecast(readings_df).collect():
        assert row.predicted_mb == pytest.approx(row.actual_mb, abs=1)
    risks = dict(collect_rows(models.low_space_risk(readings_df), "name", "risk"))
    assert risks["flat"] < 0.5 < risks["grows"]


@pytest.mark.parametrize("estate", ["medium_estate", "large_estate"])
def test_clusters_explain_half_of_variance_and_are_deterministic(
    spark, request, estate
):
    readings_df = read_daily_readings(spark, request.getfixturevalue(estate))
    pdf = (
        models.pool_usage_clusters(readings_df)
        .toPandas()
        .set_index("name")
        .sort_index()
    )
    z_scores = (pdf[FEATURE_COLUMNS] - pdf[FEATURE_COLUMNS].mean()) / pdf[
        FEATURE_COLUMNS
    ].std(ddof=0)
    residuals = z_scores - z_scores.groupby(pdf.cluster_id).transform("mean")
    assert set(pdf.cluster_id) <= set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.5 * (z_scores**2).to_numpy().sum()

    rerun_df = models.pool_usage_clusters(readings_df.repartition(3))
    assert (
        dict(collect_rows(rerun_df, "name", "cluster_id")) == pdf.cluster_id.to_dict()
    )


def test_identical_pools_share_a_cluster(spark):
    oscillating = [1000, None, 3000] * 15
    readings_df = make_daily_readings(
        spark, a=oscillating, b=oscillating, full=[9000] * 30, short=[1] * 29
    )
    by_pool = {
        name: values
        for name, *values in collect_rows(models.pool_usage_clusters(readings_df))
    }
    assert by_pool.keys() == {"a", "b", "full"}
    assert by_pool["a"] == by_pool["b"] == pytest.approx([0.2, 0.2, 0.2, 0])
    assert by_pool["full"] == pytest.approx([0.9, 0, 0, 1])
