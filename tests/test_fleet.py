"""Tests for pool renames, multi-site history and forecast backtests, with hand-computed results."""

from datetime import date

import pytest

from poolgauge.jobs.collect import InvalidSourcesError
from poolgauge.jobs.fleet import FleetHistory
from poolgauge.operators.forecast import backtest_fill_date
from poolgauge.operators.readings import daily_readings
from poolgauge.operators.renames import forecast_across_renames
from tests.rows import at, frame, headers, collect_rows, pool, pool_rows

DAYS = {day: f"2023-01-{day:02}" for day in range(1, 8)}


def test_rename_chain_forms_one_series_and_number_swap_is_not_a_rename(spark):
    renamed = [
        pool(name, snap_id, usable=1000 - 10 * snap_id)
        for name, snap_id in zip("AABCD", (1, 2, 4, 5, 6))
    ]
    swapped = [
        pool(name, snap_id, number=n)
        for name, snap_id, n in zip("XYXY", (1, 1, 2, 2), (2, 3, 3, 2))
    ]
    shared_number = [
        pool(name, snap_id, number=4) for name, snap_id in zip("PQR", (1, 2, 2))
    ]
    result = forecast_across_renames(
        pool_rows(spark, *renamed, *swapped, *shared_number), headers(spark, DAYS)
    )
    expected_forecast = pytest.approx(10 * (6 + 365))
    assert sorted(collect_rows(result)) == [
        ("A", "B", at("2023-01-04"), "D", 5, expected_forecast),
        ("B", "C", at("2023-01-05"), "D", 5, expected_forecast),
        ("C", "D", at("2023-01-06"), "D", 5, expected_forecast),
        ("D", None, None, "D", 5, expected_forecast),
        *((name, None, None, name, 1, None) for name in "PQR"),
        *((name, None, None, name, 2, 500) for name in "XY"),
    ]


def test_same_pool_name_is_tracked_separately_per_site(spark, tmp_path):
    fleet = FleetHistory(spark, str(tmp_path), site=["region", "host"], pool=["name"])

    def make_readings(*rows: tuple):
        records = [
            dict(
                pool(name, snap_id, usable=usable),
                region="eu",
                host=host,
                snap_timestamp=at(DAYS[snap_id]),
            )
            for host, name, snap_id, usable in rows
        ]
        return frame(spark, fleet.table.schema, records)

    first_batch = make_readings(
        ("a", "DATA", 1, 109), ("a", "DATA", 2, 100), ("a", "LATE", 2, 1)
    )
    for batch in (
        first_batch,
        make_readings(("b", "DATA", 2, 20), ("b", "DATA", 5, 20)),
        first_batch,
    ):
        fleet.record(batch)
    with pytest.raises(InvalidSourcesError):
        fleet.record(make_readings(*[("a", "DATA", 3, 0)] * 2))

    assert fleet.table.read().count() == 5
    assert sorted(
        collect_rows(fleet.forecast(months=[1]).drop("region", "months"))
    ) == [
        ("a", "DATA", at("2023-02-02"), pytest.approx(900 + 9 * 31), date(2023, 1, 12)),
        ("a", "LATE", at("2023-02-02"), None, None),
        ("b", "DATA", at("2023-02-05"), 980, date(2023, 1, 25)),
    ]


def test_backtest_reports_fill_date_drift_and_error_against_actual(spark):
    usable_by_snap_id = {1: 109, 2: 100, 4: 112, 5: -7, 6: 109}
    rows = [
        pool("DATA", snap_id, usable=usable)
        for snap_id, usable in usable_by_snap_id.items()
    ]
    rows.append(pool("DATA", 3, total=0, usable=0))
    backtest = backtest_fill_date(
        daily_readings(pool_rows(spark, *rows), headers(spark, DAYS))
    )
    assert sorted(collect_rows(backtest.drop("name"))) == [
        (date(2023, 1, 2), date(2023, 1, 12), None, date(2023, 1, 5), 7),
        (date(2023, 1, 4), None, None, date(2023, 1, 5), None),
        (date(2023, 1, 5), date(2023, 1, 4), None, date(2023, 1, 5), -1),
        (date(2023, 1, 6), date(2023, 4, 25), 111, None, None),
    ]
