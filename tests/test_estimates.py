"""Tests for sketches and trend estimators, checked against exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import unix_date

from poolgauge.operators import sketches, trends
from tests.rows import collect_multiset, make_daily_readings, headers, collect_rows


@pytest.fixture(params=["odd_estate", "medium_estate"])
def estate(request):
    return request.getfixturevalue(request.param)


def series_by_name(readings) -> dict[str, np.ndarray]:
    """Return each pool's (epoch day, space used) pairs, sorted by day."""
    pdf = readings.select(
        "name", unix_date("snap_day").alias("day"), "space_used"
    ).toPandas()
    by_pool = pdf.sort_values("day").groupby("name")
    return {name: series[["day", "space_used"]].to_numpy() for name, series in by_pool}


def assert_quantiles(estimates, values) -> None:
    values = np.asarray(values)
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= quantile + 0.005
        assert (values <= estimate).mean() >= quantile - 0.005


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    runs = headers(spark, {1: "2023-01-01"})
    num_files = 200_000
    files = spark.range(num_files).selectExpr(
        "1L AS snap_id",
        "1L AS group_number",
        "id AS file_number",
        "1L AS incarnation",
        "'sales' AS db_name",
        "'DATAFILE' AS file_type",
        "id * id AS bytes",
    )
    baseline = collect_multiset(
        sketches.approx_distinct_files(files, runs), "approx_files"
    )
    with_duplicates = files.union(files.where("file_number % 3 = 0")).repartition(5)
    assert (
        collect_multiset(
            sketches.approx_distinct_files(with_duplicates, runs), "approx_files"
        )
        == baseline
    )
    assert list(baseline) == [(pytest.approx(num_files, rel=0.05),)]

    ((*_, count, p50, p90, p99),) = collect_rows(
        sketches.approx_file_size_quantiles(with_duplicates)
    )
    assert count == num_files
    assert_quantiles([p50, p90, p99], np.arange(num_files) ** 2)


def test_robust_trend_ignores_outliers(spark):
    spiky = [0 if day % 9 == 0 else 100 + 3 * day for day in range(60)]
    readings = make_daily_readings(
        spark, spiky=spiky, flat=[5] * 9, pair=[1, None, 2], single=[1]
    )
    slopes = dict(
        collect_rows(trends.robust_trend(readings), "name", "slope_mb_per_day")
    )
    assert slopes == {"spiky": 3, "flat": 0, "pair": 0.5}


def test_change_point_is_numerically_stable_for_large_pools(spark):
    usage = [10**12 + (2 * day if day < 40 else 50 + 3 * day) for day in range(100)]
    (result,) = collect_rows(
        trends.trend_change_point(
            make_daily_readings(spark, huge=usage, short=range(27))
        )
    )
    assert result == (
        "huge",
        100,
        date(2023, 2, 10),
        pytest.approx(2, 1e-4),
        pytest.approx(3, 1e-4),
    )


def test_weekday_forecast_extrapolates_linear_trend_with_weekly_seasonality(spark):
    usage = [1000 + 4 * day + [0, 50, 7, -20, 0, 300, 9][day % 7] for day in range(44)]
    observed = [None if day in (3, 11) else mb for day, mb in enumerate(usage[:30])]
    forecast = trends.weekday_forecast(
        make_daily_readings(spark, weekly=observed, too_short=usage[:13])
    )
    predicted = [
        mb for (mb,) in collect_rows(forecast.orderBy("forecast_day"), "forecast_mb")
    ]
    assert predicted == pytest.approx(usage[30:])
