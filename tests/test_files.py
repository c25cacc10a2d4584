"""Tests for file history, database usage and data quality checks, with hand-computed results."""

from datetime import date

import pytest

from poolgauge.operators import databases, file_history, quality
from tests.rows import (
    collect_multiset,
    file_rows,
    headers,
    collect_rows,
    pool,
    pool_rows,
    make_file_row,
)

FIRST = date(2023, 1, 30)
SECOND = date(2023, 2, 2)
THIRD = date(2023, 2, 3)


@pytest.fixture(scope="module")
def history(spark):
    """Return file rows for three runs, and snapshot headers that include a run with no files.

    File 1 has two aliases and grows. File 2 is missing from one run. File 3 is dropped and
    its file number is reused.
    """
    files = file_rows(
        spark,
        *(
            make_file_row(snap_id, 1, space)
            for snap_id, space in [(1, 10), (2, 10), (4, 15)]
        ),
        make_file_row(4, 1, 15, db_name="zoo", full_path="+DATA/ZOO/link"),
        *(make_file_row(snap_id, 2, 7) for snap_id in (1, 4)),
        make_file_row(1, 3, 100, file_type="ONLINELOG"),
        make_file_row(2, 3, None, incarnation=2),
        make_file_row(4, None, 999),
    )
    empty_run_date = "2023-02-01"
    return files, headers(
        spark, {1: str(FIRST), 2: str(SECOND), 3: empty_run_date, 4: str(THIRD)}
    )


def test_churn_sums_to_change_in_total_space(history):
    churn = file_history.file_churn(*history).drop("group_number")
    assert sorted(collect_rows(churn)) == [
        (SECOND, "created", FIRST, 1, 0),
        (SECOND, "dropped", FIRST, 2, -107),
        (THIRD, "created", SECOND, 1, 7),
        (THIRD, "dropped", SECOND, 1, 0),
        (THIRD, "grown", SECOND, 1, 5),
    ]


def test_reused_file_number_is_treated_as_new_file(history):
    assert sorted(
        collect_rows(file_history.file_lifetimes(*history).drop("group_number"))
    ) == [
        (1, 1, FIRST, THIRD, 3, None, 15),
        (2, 1, FIRST, THIRD, 2, None, 7),
        (3, 1, FIRST, FIRST, 1, SECOND, 100),
        (3, 2, SECOND, SECOND, 1, THIRD, 0),
    ]


def test_size_period_ends_when_file_is_resized_or_missing(history):
    periods = file_history.file_size_periods(*history).filter("file_number < 3")
    assert sorted(collect_rows(periods.drop("group_number", "incarnation"))) == [
        (1, 1, 4, 10, 2),
        (1, 4, None, 15, 1),
        (2, 1, 2, 7, 1),
        (2, 4, None, 7, 1),
    ]


def test_top_growing_files_excludes_files_without_growth(history):
    top_files = collect_rows(file_history.top_growing_files(*history))
    assert top_files == [(1, 1, 1, 1, "+DATA/SALES/DATAFILE/f1", 10, 15, 5)]


def test_multi_alias_file_is_attributed_to_database_of_min_path(history):
    growth = databases.growth_by_file_type(*history)
    assert sorted(
        collect_rows(growth, "snap_day", "db_name", "files", "space_allocated")
    ) == [
        (FIRST, "sales", 2, 17),
        (SECOND, "sales", 2, 10),
        (THIRD, "sales", 2, 22),
    ]
    multi_alias_files = quality.multi_name_files(history[0])
    assert collect_rows(multi_alias_files, "path_count", "overcounted_bytes") == [
        (2, 15)
    ]


def test_byte_days_forward_fill_usage_across_month_boundaries(history):
    assert sorted(collect_rows(databases.database_byte_days(*history))) == [
        ("sales", date(2023, 1, 1), 2, 2 * 117, 117),
        ("sales", date(2023, 2, 1), 3, 117 + 10 + 22, 117),
    ]


def test_pools_are_grouped_transitively_by_shared_databases(spark):
    pool_db_pairs = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, None), (7, None)]
    files = file_rows(
        spark,
        *(make_file_row(1, group_number=n, db_name=db) for n, db in pool_db_pairs),
    )
    assert sorted(
        collect_rows(databases.shared_pool_groups(files, headers(spark, {1: None})))
    ) == [
        (3, 3, 3, 2),
        (5, 3, 3, 2),
        (7, 7, 1, 0),
        (9, 3, 3, 2),
    ]


def test_partially_null_foreign_key_is_not_a_violation(spark):
    unmatched_rows = [
        make_file_row(1, group_number=None),
        *[make_file_row(1, group_number=2)] * 2,
    ]
    files = file_rows(
        spark, make_file_row(1), *unmatched_rows, make_file_row(9, group_number=None)
    )
    pools = pool_rows(spark, pool("DATA", 1), pool("TWIN", 1), pool("DATA", 8))
    violations = quality.check_foreign_keys(headers(spark, {1: None}), pools, files)
    assert collect_multiset(violations.drop("object_name")) == {
        ("file_pool", 1, 2): 2,
        ("file_snapshot", 9, None): 1,
        ("pool_snapshot", 8, 1): 1,
    }
