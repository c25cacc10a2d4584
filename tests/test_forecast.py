"""Tests for forecasts and fill dates on a small history, with hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from poolgauge.operators import forecast
from poolgauge.operators.readings import pool_history
from tests.rows import (
    at,
    collect_multiset,
    make_five_pool_history,
    headers,
    collect_rows,
    pool,
    pool_rows,
)


@pytest.fixture(scope="module")
def history(spark):
    return make_five_pool_history(spark)


@pytest.fixture(scope="module")
def report(history):
    return forecast.capacity_forecast(*history).collect()


def test_report_includes_pools_present_at_both_endpoints_and_deduplicates_rows(report):
    assert Counter(row.name for row in report) == {"DATA": 7, "FRA": 6, "RECO": 7}


def test_excluded_pools_are_listed_with_reason(history):
    reasons = dict(
        collect_rows(forecast.forecast_exclusions(*history), "name", "reason")
    )
    assert reasons == {"ARCH": "started_late", "OLD": "missing_at_end"}


def test_report_is_ordered_by_name_and_day(report):
    keys = [(row.name, row.s_timestamp) for row in report]
    assert keys == sorted(keys)


def test_report_spans_first_reading_to_last_horizon(report):
    spans = {(row.min_timestamp, row.max_timestamp) for row in report}
    assert spans == {("2023-01-29", "2024-02-29")}


@pytest.mark.parametrize(
    ("name", "size", "projected", "filled"),
    [
        ("DATA", 12000, [2218, 3136, 4952], "2025-10-27"),
        ("FRA", 5000, [4000, 4000, 4000], "2025-11-24"),
        ("RECO", 2000, [-618, -1536, -3352], "2022-08-23"),
    ],
)
def test_report_projects_to_month_ends(report, name, size, projected, filled):
    rows = [row for row in report if row.name == name]
    assert [row.s_timestamp for row in rows[-3:]] == [
        "2023-05-31",
        "2023-08-31",
        "2024-02-29",
    ]
    assert [row.space_used for row in rows[-3:]] == projected
    assert {(row.max_total_mb, row.filled_date) for row in rows} == {(size, filled)}
    assert all(row.space_avail == size - row.space_used for row in rows)


def test_repartitioned_flat_history_produces_same_report(history, report):
    flat_history = pool_history(*history).drop("snap_id").repartition(5)
    assert collect_multiset(forecast.capacity_forecast(flat_history)) == Counter(
        map(tuple, report)
    )


def test_horizons_are_configurable(history):
    result = forecast.capacity_forecast(*history, months=[1]).filter("name = 'FRA'")
    assert collect_rows(result, "s_timestamp", "max_timestamp")[-2:] == [
        ("2023-02-28", "2023-03-31"),
        ("2023-03-31", "2023-03-31"),
    ]


def test_trend_and_one_year_forecast_include_all_pools(history):
    slopes = dict(
        collect_rows(forecast.linear_trend(*history), "name", "slope_mb_per_day")
    )
    assert slopes.keys() == {"DATA", "FRA", "RECO", "ARCH", "OLD"}
    assert (slopes["DATA"], slopes["FRA"], slopes["ARCH"]) == (
        pytest.approx(9.977522),
        0,
        None,
    )

    forecasts = {
        row.name: row for row in forecast.one_year_forecast(*history).collect()
    }
    assert forecasts.keys() == slopes.keys()
    assert forecasts["DATA"].forecast_year == at("2024-02-28 06:00")
    assert forecasts["DATA"].forecasted_space == pytest.approx(4942.655)


def test_growth_rate_is_measured_between_endpoints(history):
    rates = collect_multiset(
        forecast.growth_rate(*history), "name", "days_measured", "mb_per_day"
    )
    assert rates == Counter([("DATA", 30, 10), ("FRA", 30, 0), ("RECO", 30, -10)])


def test_horizon_takes_max_timestamp_after_adding_months(spark):
    runs = headers(spark, {1: "2024-01-30 23:00", 2: "2024-01-31 01:00"})
    pools = pool_rows(spark, pool("DATA", 1), pool("DATA", 2))
    horizon = forecast.horizon_forecast(pools, runs, months=[3])
    assert collect_rows(horizon, "forecast_timestamp") == [(at("2024-04-30 23:00"),)]


def test_uncomputable_fill_date_is_null_without_affecting_other_pools(spark):
    usable = {
        "shrinks 1 MB a day": (100, 110),
        "flat and vast": (4_000_000, 4_000_000),
        "unknown": (None, 100),
        "flat": (20, 20),
    }
    rows = [
        pool(name, snap_id, usable=usable[name][snap_id])
        for name in usable
        for snap_id in (0, 1)
    ]
    runs = headers(spark, {0: "2023-01-01 06:00", 1: "2023-01-11 06:00"})
    fill_dates = dict(
        collect_rows(
            forecast.fill_date(pool_rows(spark, *rows), runs), "name", "filled_date"
        )
    )
    assert fill_dates == dict.fromkeys(usable) | {"flat": date(2023, 1, 31)}

    same_day_runs = headers(spark, {0: "2023-01-01 06:00", 1: "2023-01-01 18:00"})
    assert collect_multiset(
        forecast.fill_date(pool_rows(spark, *rows), same_day_runs), "filled_date"
    ) == {(None,): 4}


def test_endpoints_ignore_runs_without_pools_and_keep_timestamp_ties(spark):
    runs = headers(
        spark, {1: "2022-01-01", 2: "2023-01-01", 3: "2023-01-05", 4: "2023-01-05"}
    )
    pools = pool_rows(spark, *(pool("DATA", snap_id) for snap_id in (2, 3, 4)))
    pairs = collect_multiset(
        forecast.growth_rate(pools, runs), "first_snap_id", "last_snap_id"
    )
    assert pairs == {(2, 3): 1, (2, 4): 1}


def test_capacity_plan_excludes_offline_readings(spark):
    runs = headers(spark, {1: "2023-01-01", 2: "2023-01-11", 3: "2023-01-12"})
    pools = pool_rows(
        spark,
        pool("DATA", 1, usable=900),
        pool("DATA", 2, usable=800),
        pool("DATA", 3, 0, 0),
    )
    (plan,) = forecast.trend_capacity_plan(pools, runs).collect()
    assert plan.as_of == at("2023-01-11")
    assert (plan.days_to_full, plan.shortfall_mb) == pytest.approx(
        (80, 200 + 3650 - 1000)
    )
