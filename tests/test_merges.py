"""Tests for merging new data into stored tables, including idempotency."""

from poolgauge.jobs import merges
from poolgauge.schemas import POOL_FEED, SRC_FILE
from poolgauge.sources.history import History
from tests.rows import (
    at,
    collect_multiset,
    file_rows,
    make_five_pool_history,
    frame,
    headers,
    collect_rows,
    make_feed_message,
    pool,
    pool_rows,
    make_file_row,
)


def test_latest_message_replaces_all_rows_with_same_key(spark, tmp_path):
    existing_df = pool_rows(
        spark, pool("DATA", 1), pool("TWIN", 1), pool("FRA", 1, number=2)
    )
    history = History(spark, f"{tmp_path}/history").load(
        headers(spark, {1: "2023-01-01"}), existing_df
    )
    messages = [
        make_feed_message(9, 1, "2023-01-01 00:05", usable=1),
        make_feed_message(2, 1, "2023-01-01 00:05", arrived="2023-01-03", usable=None),
        *[make_feed_message(3, 2, "2023-01-02", usable=7)] * 2,
        make_feed_message(4, 2, "2023-01-02", name="FRA", number=2),
        make_feed_message(5, None, "2023-01-02"),
    ]
    feed_df = frame(spark, POOL_FEED, messages)
    quarantine_path = f"{tmp_path}/quarantine"

    merged_df = merges.merge_pool_feed(history, feed_df, quarantine_path)
    assert sorted(
        collect_rows(merged_df, "snap_id", "name", "usable_file_mb", "outcome")
    ) == [
        (1, "DATA", None, "replaced"),
        (1, "FRA", 500, "kept"),
        (2, "DATA", 7, "inserted"),
        (2, "FRA", 500, "inserted"),
    ]
    rerun_df = merges.merge_pool_feed(history, feed_df, quarantine_path)
    assert collect_multiset(rerun_df.drop("outcome")) == collect_multiset(
        merged_df.drop("outcome")
    )
    assert dict(collect_rows(history.snapshots.read())) == {
        1: at("2023-01-01"),
        2: at("2023-01-02"),
    }
    assert collect_rows(spark.read.parquet(quarantine_path), "feed_id") == [(5,)]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    pools_df, snapshots_df = make_five_pool_history(spark)
    refreshed = merges.StoredDailyPoolReport(spark, f"{tmp_path}/refreshed")
    refreshed.rebuild(pools_df, snapshots_df.filter("snap_id <= 2"))
    first_day_rows = collect_multiset(refreshed.table.read().filter("snap_id = 1"))

    repeated_id, superseded_id, unknown_id = 3, 2, 99
    for snap_id in (3, 4, repeated_id, superseded_id, unknown_id):
        refreshed.apply(pools_df, snapshots_df, snap_id)
        assert (
            collect_multiset(refreshed.table.read().filter("snap_id <= 2"))
            == first_day_rows
        )

    rebuilt = merges.StoredDailyPoolReport(spark, f"{tmp_path}/rebuilt")
    rebuilt.rebuild(pools_df, snapshots_df)
    assert collect_multiset(refreshed.table.read()) == collect_multiset(
        rebuilt.table.read()
    )


def test_empty_snapshot_supersedes_earlier_snapshot_on_same_day(spark, tmp_path):
    pools_df = pool_rows(spark, pool("DATA", 1))
    snapshots_df = headers(spark, {1: "2023-01-01 06:00", 2: "2023-01-01 18:00"})
    report = merges.StoredDailyPoolReport(spark, str(tmp_path))
    row_counts = []
    for snap_id in (1, 2, 1):
        report.apply(pools_df, snapshots_df, snap_id)
        row_counts.append(report.table.read().count())
    assert row_counts == [1, 0, 0]


def test_file_register_tracks_changes_and_retains_dropped_files(spark, tmp_path):
    def merge_and_collect(space_by_file: dict[int, int | None]) -> dict[int, tuple]:
        rows = [
            make_file_row(None, number) | {"space": space}
            for number, space in space_by_file.items()
        ]
        register.merge(frame(spark, SRC_FILE, rows * 2))
        rows = collect_rows(
            register.table.read(), "file_number", "old_space", "new_space", "state"
        )
        return {number: tuple(values) for number, *values in rows}

    seed_rows = [
        make_file_row(1, number, space)
        for number, space in enumerate([5, None, None, 8], 1)
    ]
    register = merges.FileRegister(spark, str(tmp_path))
    register.seed(
        file_rows(spark, *seed_rows, make_file_row(2, 9)), headers(spark, {1: None})
    )
    assert merge_and_collect({1: 6, 2: None, 3: 0, 5: 1}) == {
        1: (5, 6, "resized"),
        2: (None, None, "unchanged"),
        3: (None, 0, "resized"),
        4: (8, None, "dropped"),
        5: (None, 1, "created"),
    }
    second_merge = merge_and_collect({1: 6})
    assert (second_merge[1], second_merge[4], second_merge[5]) == (
        (6, 6, "unchanged"),
        (8, None, "dropped"),
        (1, None, "dropped"),
    )
