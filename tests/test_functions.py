"""Tests for column expressions, focusing on edge cases where they differ from Spark built-ins."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from poolgauge.functions import paths, sizes, times
from poolgauge.functions.regression import fit_linear_regression, predict_linear
from tests.rows import at, frame, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value.

    An all-null input row is also checked, and must produce `null_result`.
    """

    def assert_cases(func, input_types: str, cases: dict, null_result=None):
        dtypes = input_types.split()
        columns = [f"c{i}" for i in range(len(dtypes))]
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases] + [{}]
        df = frame(spark, ", ".join(map(" ".join, zip(columns, dtypes))), inputs)
        results = [value for (value,) in collect_rows(df, func(*columns))]
        assert results == [*cases.values(), null_result]

    return assert_cases


def test_add_months_preserves_month_end_and_time_of_day(check):
    cases = {
        (at("2023-02-28 06:00"), 3): at("2023-05-31 06:00"),
        (at("2024-02-28 06:00"), 3): at("2024-05-28 06:00"),
        (at("2023-11-29 23:59:59"), 3): at("2024-02-29 23:59:59"),
        (at("2023-08-30 01:00"), 6): at("2024-02-29 01:00"),
        (at("2022-12-12 02:30"), 3): at("2023-03-12 02:30"),
    }
    check(times.add_months_sticky, "timestamp_ntz int", cases)


def test_add_years_does_not_snap_to_month_end(check):
    cases = {
        at("2024-02-29 06:00:00.5"): at("2025-02-28 06:00:00.5"),
        at("2023-02-28 06:00"): at("2024-02-28 06:00"),
    }
    check(times.add_years, "timestamp_ntz", cases)


def test_epoch_seconds_floors_fractional_seconds(check):
    cases = {
        at("1970-01-02 00:00:01.999"): 86_401,
        at("1969-12-31 23:59:59.5"): -1,
        at("2023-03-12 02:30"): 1_678_588_200,
    }
    check(times.epoch_seconds, "timestamp_ntz", cases)


def test_to_utc_uses_pre_transition_offset_for_dst_gaps_and_overlaps(check):
    cases = {
        at("2023-03-26 02:30"): at("2023-03-26 01:30"),
        at("2023-10-29 02:30"): at("2023-10-29 00:30"),
    }
    check(lambda ts: times.to_utc(ts, "Europe/Berlin"), "timestamp_ntz", cases)


def test_epoch_from_parts_uses_local_date(check):
    cases = {
        at("1970-01-02 12:00"): 86_400 + 11 * 3600,
        at("1970-01-02 00:00"): 86_400 + 23 * 3600,
    }
    check(
        lambda ts: times.epoch_from_parts(ts, "Europe/Berlin"), "timestamp_ntz", cases
    )


def test_timestamps_format_as_wall_clock_time(check):
    session_dst_gap_cases = {at("2023-03-12 02:30:00.9"): "2023-03-12 02:30:00"}
    check(times.timestamp_text, "timestamp_ntz", session_dst_gap_cases)
    check(times.day_text, "timestamp_ntz", {at("0099-01-02 23:59"): "0099-01-02"})


def test_parse_timestamp_returns_null_for_invalid_or_incomplete_input(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01",
        "2023-01-01 00:00:00\n",
    ]
    cases = {"2023-03-12 02:30:00": at("2023-03-12 02:30"), **dict.fromkeys(invalid)}
    check(times.parse_timestamp, "string", cases)


def test_days_between_counts_calendar_days(check):
    cases = {(at("2023-01-02 00:01"), at("2023-01-01 23:59")): 1}
    check(times.days_between, "timestamp_ntz timestamp_ntz", cases)


def test_add_fractional_days_rounds_to_seconds_and_returns_null_out_of_range(check):
    day = date(2023, 1, 10)
    cases = {
        (day, 0.99): day,
        (day, 0.999999): date(2023, 1, 11),
        (day, -0.01): date(2023, 1, 9),
        (date(9999, 12, 30), 1.5): date.max,
        (date(9999, 12, 30), 2.0): None,
        (day, -1e6): None,
        (day, 1e300): None,
    }
    check(times.add_fractional_days, "date double", cases)


def test_truncate_number_rounds_toward_zero_and_tolerates_float_error(check):
    check(
        sizes.truncate_number,
        "double",
        {2.7: 2, -2.7: -2, 1899.99999999: 1900, 1e30: None},
    )


def test_low_on_space_is_strictly_below_ten_percent(check):
    cases = {
        (1000, 99): True,
        (1000, 100): False,
        (1001, 100): True,
        (5, 0): True,
        (0, -1): False,
        (2**63 - 1, 2**62): False,
    }
    check(sizes.is_low_on_space, "long long", cases)


def test_format_size_adds_thousands_separators(check):
    cases = {0: "0", -1_234_567: "-1,234,567", 2**63 - 1: "9,223,372,036,854,775,807"}
    check(sizes.format_size, "long", cases)


def test_pool_and_database_names_are_parsed_from_path(check):
    check(
        paths.full_path,
        "string string",
        {("DATA", "/A/b"): "+DATA/A/b"},
        null_result="+",
    )
    check(
        paths.path_pool_name,
        "string",
        {"+DATA/A/b": "DATA", "+/A/b": None, "+DATA": None},
    )
    check(
        paths.path_db_name,
        "string",
        {"+DATA/ÄRGER/b": "ärger", "+DATA/b": None, "+D//b": None},
    )
    check(
        paths.default_db_name,
        "string",
        {"sales": "sales", "": ""},
        null_result="Unknown",
    )


def test_spreadsheet_safe_path_strips_only_one_leading_plus(check):
    check(paths.spreadsheet_safe_path, "string", {"++A/b": "+A/b", "A/+b": "A/+b"})


def test_reports_first_path_convention_violation(check):
    cases = {
        ("+DATA/A/datafile/f", "DATAFILE"): None,
        ("+DATA/A/ANY/f", None): None,
        ("+/A/DATAFILE/f", "DATAFILE"): "no_pool",
        ("+DATA//DATAFILE/f", "DATAFILE"): "no_database",
        ("+DATA/A/f", "DATAFILE"): "no_type_folder",
        ("+DATA/A/ä/f", "Ä"): "wrong_type_folder",
    }
    check(paths.convention_breach, "string string", cases)


def test_linear_regression_requires_two_distinct_x_and_skips_nulls(spark):
    points = [
        *[("line", x, 3 * x + 7) for x in (1, 2, 5)],
        ("line", None, 1000),
        ("line", 1000, None),
        *[("flat", x, 10**15 + 1) for x in range(7)],
        *[("upright", 4, y) for y in (1, 2)],
    ]
    grouped = frame(spark, "key string, x long, y long", points).groupBy("key")
    predictions = dict(
        collect_rows(
            grouped.agg(predict_linear(fit_linear_regression("y", "x"), lit(10)))
        )
    )
    assert predictions == {
        "line": pytest.approx(37),
        "flat": 10**15 + 1,
        "upright": None,
    }
