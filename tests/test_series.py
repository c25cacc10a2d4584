"""Tests for pool time series operators, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from poolgauge.operators import coverage, series, trends
from poolgauge.operators.readings import daily_readings, pool_history
from tests.rows import (
    at,
    collect_multiset,
    make_daily_readings,
    make_five_pool_history,
    headers,
    collect_rows,
    pool,
    pool_rows,
)


def january(day: int) -> date:
    return date(2023, 1, day)


def make_single_pool_history(spark, *sizes):
    """Build a daily pool history from January 1 using (total, usable) pairs; None skips a reading."""
    sizes_by_day = dict(enumerate(sizes, start=1))
    rows = [pool("DATA", day, *size) for day, size in sizes_by_day.items() if size]
    return pool_rows(spark, *rows), headers(
        spark, {day: str(january(day)) for day in sizes_by_day}
    )


def test_daily_series_forward_fills_missing_days(spark):
    filled_df = series.pool_daily_series(
        make_daily_readings(spark, DATA=[10, None, None, 30])
    ).drop("name")
    assert sorted(collect_rows(filled_df)) == [
        (january(1), 10, False, None, 10),
        (january(2), 10, True, 0, 10),
        (january(3), 10, True, 0, 10),
        (january(4), 30, False, 20, 15),
    ]


def test_monthly_growth_requires_previous_calendar_month(spark):
    snapshots_df = headers(
        spark, {1: "2023-01-20", 2: "2023-01-10", 3: "2023-02-01", 4: "2023-04-01"}
    )
    usable_by_snapshot = {1: 900, 2: 900, 3: 850, 4: 700}
    pools_df = pool_rows(
        spark,
        *(
            pool("DATA", snap_id, usable=mb)
            for snap_id, mb in usable_by_snapshot.items()
        )
    )
    assert sorted(
        collect_rows(
            series.monthly_pool_summary(pools_df, snapshots_df), "peak_at", "growth_mb"
        )
    ) == [
        (at("2023-01-10"), None),
        (at("2023-02-01"), 50),
        (at("2023-04-01"), None),
    ]


def test_rollup_distinguishes_grand_total_from_null_redundancy(spark):
    pools_df = pool_rows(spark, pool("A", 1, usable=-5), pool("B", 1) | {"type": None})
    rollup_df = series.fleet_capacity_rollup(
        daily_readings(pools_df, headers(spark, {1: "2023-01-01"}))
    )
    assert set(
        collect_rows(rollup_df, "is_total", "redundancy", "usable_file_mb", "low_pools")
    ) == {
        (False, "EXTERN", -5, 1),
        (False, None, 500, 0),
        (True, None, 495, 1),
    }


def test_offline_and_missing_readings_do_not_split_episodes_or_periods(spark):
    sizes = [(1000, 50), (0, 0), None, (1000, 20), (2000, 1020), (2000, 199)]
    history_df = pool_history(*make_single_pool_history(spark, *sizes))
    assert sorted(collect_rows(series.low_space_episodes(history_df).drop("name"))) == [
        (1, at("2023-01-01"), at("2023-01-05"), 2, 20),
        (6, at("2023-01-06"), None, 1, 199),
    ]
    periods_df = series.pool_configuration_periods(history_df)
    assert sorted(
        collect_rows(periods_df, "first_snap_id", "valid_to", "readings", "added_mb")
    ) == [
        (1, at("2023-01-05"), 2, None),
        (5, None, 2, 1000),
    ]


def test_anomalies_flag_spikes_but_not_growth_across_gaps(spark):
    used_mb = [0, 10, 22, 34, 48, 81, None, 900, 932]
    assert collect_rows(
        series.usage_anomalies(make_daily_readings(spark, DATA=used_mb))
    ) == [("DATA", january(6), 33, 12, 2)]


def test_gaps_are_detected_between_first_reading_and_latest_snapshot(spark):
    reading = (1000, 500)
    gaps_df = coverage.pool_reading_gaps(
        *make_single_pool_history(spark, None, reading, None, None, reading, None)
    )
    assert sorted(collect_rows(gaps_df.drop("name"))) == [
        (january(3), january(4), 2, False),
        (january(6), january(6), 1, True),
    ]


def test_coverage_includes_days_without_snapshots_and_unreported_pools(spark):
    coverage_by_day = {
        row[0]: row[1:]
        for row in collect_rows(
            coverage.snapshot_coverage(*make_five_pool_history(spark))
        )
    }
    assert len(coverage_by_day) == 31
    assert coverage_by_day[january(30)] == (0, None, 0, 0, False)
    assert coverage_by_day[date(2023, 2, 8)] == (2, 3, 4, 3, False)


def test_snapshot_calendar_uses_wall_clock_time_across_dst(spark):
    snapshots_df = headers(spark, {1: "2023-03-11 02:30:00.5"})
    history_df = pool_history(pool_rows(spark, pool("DATA", 1)), snapshots_df)
    calendar_df = coverage.snapshot_calendar(history_df, steps=1)
    assert dict(collect_rows(calendar_df, "cadence", "due_at")) == {
        "daily": at("2023-03-12 02:30:00.5"),
        "five_minutes": at("2023-03-11 02:35:00.5"),
    }


def test_rolling_trend_excludes_days_outside_window(spark):
    trend_df = trends.rolling_trend(
        make_daily_readings(spark, DATA=[0, 1, 2, None, 12, 17]), days=3
    )
    assert collect_rows(
        trend_df.orderBy("snap_day"), "readings", "slope_mb_per_day"
    ) == [
        (1, None),
        (2, 1),
        (3, 1),
        (2, 5),
        (2, 5),
    ]


def test_backtest_compares_linear_forecast_with_naive_baseline(spark):
    scores_df = trends.forecast_backtest(
        make_daily_readings(spark, DATA=[0, 10, 20, 26, 42]), test_days=2
    )
    assert collect_rows(scores_df) == [("DATA", 3, 2, 1, 3, 14)]


def test_prediction_interval_width_scales_with_residual_error(spark):
    readings_df = make_daily_readings(
        spark, scattered=[0, 3, 0], straight=[10**12, 10**12 + 1, 10**12 + 2]
    )
    intervals_df = trends.forecast_intervals(readings_df, months=[1], standard_errors=1)
    margin = (6 * (1 + 1 / 3 + 32**2 / 2)) ** 0.5
    assert sorted(collect_rows(intervals_df, "name", "lower_mb", "upper_mb")) == [
        ("scattered", pytest.approx(1 - margin), pytest.approx(1 + margin)),
        ("straight", 10**12 + 33, 10**12 + 33),
    ]
    assert collect_multiset(intervals_df, "forecast_day") == {(date(2023, 2, 3),): 2}
