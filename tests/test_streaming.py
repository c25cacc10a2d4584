"""Tests for streaming jobs, with a restart for each delivery and injected mid-batch failures."""

import os
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from poolgauge.operators.forecast import fit_usage_trends
from poolgauge.schemas import FILE_SNAPSHOTS, POOL_FEED
from poolgauge.sources.history import History
from poolgauge.streaming import alerts, ingest, reports
from tests.faults import stopping_before
from tests.rows import (
    make_arrow_table,
    at,
    collect_multiset,
    make_five_pool_history,
    headers,
    collect_rows,
    make_feed_message,
    make_file_row,
)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes rows to the inbox, runs a job and returns its result.

    With `stop_before`, the first attempt fails before modifying that table and is retried.
    """

    def write_and_run(job, *rows, schema=POOL_FEED, stop_before=None):
        if rows:
            pq.write_table(
                make_arrow_table(schema, rows), inbox / f"{uuid.uuid4()}.parquet"
            )
        if stop_before:
            with stopping_before(stop_before.path):
                job.catch_up(job.watch(str(inbox)))
        job.catch_up(job.watch(str(inbox)))
        return job.result()

    return write_and_run


def test_ingest_deduplicates_readings_keeping_earliest_arrival(spark, folder, deliver):
    job = ingest.FeedIngest(spark, folder)
    first_message = make_feed_message(1, 7, "2024-03-01", usable=1)
    deliver(
        job,
        make_feed_message(2, 7, "2024-03-01", usable=2),
        first_message,
        first_message,
    )
    stored_df = deliver(
        job,
        first_message,
        make_feed_message(3, 7, "2024-03-01", arrived="2024-03-09", usable=3),
        make_feed_message(4, 6, "2024-02-01", arrived="2024-03-09", usable=4),
        make_feed_message(5, 8, None, arrived="2024-03-09"),
        stop_before=job.history.snapshots,
    )
    assert sorted(collect_rows(stored_df, "snap_id", "usable_file_mb")) == [
        (6, 4),
        (7, 1),
    ]
    assert sorted(collect_rows(job.history.snapshots.read(), "snap_id")) == [(6,), (7,)]
    assert collect_rows(job.quarantine.read(), "feed_id") == [(5,)]


def test_ingest_keeps_earliest_arrival_when_processed_out_of_order(
    spark, folder, deliver
):
    pools_df, snapshots_df = make_five_pool_history(spark)
    job = ingest.FeedIngest(
        spark, folder, History(spark, f"{folder}/history").load(snapshots_df, pools_df)
    )
    other_pool_message = make_feed_message(3, 7, "2024-03-01", name="FRA", number=2)
    deliver(job, make_feed_message(2, 7, "2024-03-01", usable=2), other_pool_message)

    earliest_message = make_feed_message(1, 7, "2024-03-01", usable=1)
    already_collected = make_feed_message(0, 4, "2023-01-01")
    stored_df = deliver(
        job, earliest_message, already_collected, stop_before=job.history.snapshots
    )
    ingested_df = stored_df.filter("snap_id = 7")
    assert sorted(collect_rows(ingested_df, "name", "usable_file_mb")) == [
        ("DATA", 1),
        ("FRA", 500),
    ]
    assert collect_multiset(
        stored_df.filter("snap_id < 7"), *pools_df.columns
    ) == collect_multiset(pools_df)


def test_ingest_does_not_commit_header_before_pool_rows(spark, folder, deliver):
    job = ingest.FeedIngest(spark, folder)
    with stopping_before(job.history.pool_snapshots.path):
        deliver(job, make_feed_message(1, 7, "2024-03-01"))
    assert job.history.snapshots.read().isEmpty()


def test_daily_window_closes_six_hours_after_day_ends(spark, folder, deliver):
    job = reports.DailySnapshots(spark, folder)
    deliver(
        job,
        make_feed_message(1, 1, "2024-03-09 08:00"),
        make_feed_message(2, None, "2024-03-09 09:00"),
    )
    days_df = deliver(
        job,
        make_feed_message(3, 2, "2024-03-09 20:00", arrived="2024-03-10 05:59:59.999"),
        make_feed_message(4, 3, "2024-03-09 23:00", arrived="2024-03-10 06:00"),
        make_feed_message(5, 0, "2024-03-01 23:00", arrived="2024-03-10 06:00"),
        stop_before=job.days,
    )
    assert sorted(collect_rows(days_df)) == [
        (date(2024, 3, 1), None, 0, 1),
        (date(2024, 3, 9), 2, 2, 1),
    ]


def test_trend_counts_every_delivery_in_one_state_row_per_pool(
    spark, folder, inbox, deliver
):
    job = reports.PoolTrends(spark, folder)
    messages = [
        make_feed_message(day, day, f"1970-01-{day:02}", usable=1000 - 10 * day)
        for day in range(1, 20)
    ]
    assert collect_rows(deliver(job, messages[0], messages[0])) == [
        ("DATA", 2, None, None)
    ]

    for part in range(2):
        pq.write_table(
            make_arrow_table(POOL_FEED, messages[part::2]), inbox / f"{part}.parquet"
        )
    query = job.start(job.watch(str(inbox), files_per_batch=1))
    query.awaitTermination()
    assert collect_rows(job.result()) == [
        ("DATA", 21, pytest.approx(10), pytest.approx(10))
    ]
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [1, 1]


def test_late_row_does_not_overwrite_newer_pool_state(spark, folder, deliver):
    job = reports.LatestPoolState(spark, folder)
    deliver(
        job,
        make_feed_message(1, 5, "2024-03-05"),
        make_feed_message(2, 5, "2024-03-05", name="FRA"),
    )
    state_df = deliver(
        job,
        make_feed_message(3, 4, "2024-03-04", arrived="2024-03-09", usable=1),
        make_feed_message(
            4, 5, "2024-03-05", arrived="2024-03-09", name="FRA", usable=None
        ),
        stop_before=job.state,
    )
    assert collect_multiset(state_df, "name", "feed_id", "space_used") == {
        ("DATA", 1, 500): 1,
        ("FRA", 4, None): 1,
    }


def test_later_snapshot_replaces_entire_day_in_report(spark, folder, deliver):
    job = reports.DailyPoolReport(spark, folder)
    deliver(
        job,
        make_feed_message(1, 1, "2024-03-01 06:00"),
        make_feed_message(2, 2, "2024-03-02 06:00"),
        make_feed_message(3, 2, "2024-03-02 06:00", name="FRA", number=2),
    )
    deliver(job, make_feed_message(4, 3, "2024-03-02 18:00"), stop_before=job.report)
    report_df = deliver(
        job,
        make_feed_message(
            5, 2, "2024-03-02 06:00", arrived="2024-03-09", name="LATE", number=3
        ),
        make_feed_message(
            6, 1, "2024-03-01 06:00", arrived="2024-03-09", name="RENAMED"
        ),
    )
    assert sorted(collect_rows(report_df, "snap_id", "name")) == [
        (1, "RENAMED"),
        (3, "DATA"),
    ]


def test_low_space_alert_is_unique_per_pool_and_day_and_never_retracted(
    spark, folder, deliver
):
    job = alerts.LowSpaceAlerts(spark, folder)
    low_space_message = make_feed_message(1, 2, "2024-03-01 09:00", usable=99)
    assert deliver(job, make_feed_message(0, 1, "2024-02-01", usable=100)).isEmpty()
    assert collect_rows(deliver(job, low_space_message), "messages", "severity") == [
        (1, "low")
    ]
    alerts_df = deliver(
        job,
        low_space_message,
        make_feed_message(2, 2, "2024-03-01 09:00", arrived="2024-03-09", usable=900),
        make_feed_message(3, 1, "2024-03-01 06:00", arrived="2024-03-09", usable=0),
        stop_before=job.alerts,
    )
    assert collect_rows(alerts_df) == [
        ("DATA", date(2024, 3, 1), at("2024-03-01 06:00"), 0, 2, "full")
    ]


def test_forecast_deviation_is_flagged_once(spark, folder, deliver):
    def make_reading(feed_id: int, used_mb: int, name: str = "FRA") -> dict:
        return make_feed_message(
            feed_id, 9, "2023-03-01", name=name, total=5000, usable=5000 - used_mb
        )

    job = alerts.ForecastDeviations(
        spark, folder, fit_usage_trends(*make_five_pool_history(spark))
    )
    deliver(
        job,
        make_reading(1, 4251),
        make_reading(2, 4250),
        make_reading(3, 0, "ARCH"),
        make_reading(4, 0, "NEW"),
    )
    flagged_df = deliver(
        job,
        make_reading(1, 4251),
        *[make_reading(5, 3749)] * 2,
        stop_before=job.flagged,
    )
    assert sorted(collect_rows(flagged_df, "feed_id", "expected_mb", "direction")) == [
        (1, 4000, "above"),
        (5, 4000, "below"),
    ]


def test_silent_pool_raises_one_alert_per_reporting_gap(spark, folder, deliver):
    job = alerts.SilentPools(spark, folder)
    initial_messages = [
        make_feed_message(1, 1, "2024-03-10 00:00"),
        make_feed_message(2, 1, "2024-03-10 00:00", name="FRA"),
    ]
    deliver(job, *initial_messages, make_feed_message(3, 2, "2024-03-10 12:00"))
    assert job.result(as_of=at("2024-03-10 12:00")).isEmpty()
    assert collect_rows(job.result(as_of=at("2024-03-10 12:30"))) == [
        ("FRA", at("2024-03-10 00:00"), 1)
    ]

    recovery_message = make_feed_message(5, 4, "2024-03-10 20:00", name="FRA")
    later_messages = [
        make_feed_message(6, 5, "2024-03-11 00:00"),
        make_feed_message(7, 6, "2024-03-11 09:00"),
    ]
    alerts_after_feed_end_df = deliver(
        job, recovery_message, *later_messages, stop_before=job.unanswered
    )
    expected_alerts = [("DATA", 6), ("FRA", 1), ("FRA", 4)]
    alerts_at_last_message_df = job.result(as_of=at("2024-03-11 09:00"))
    assert (
        sorted(collect_rows(alerts_at_last_message_df, "name", "last_snap_id"))
        == expected_alerts[1:]
    )
    assert (
        sorted(collect_rows(alerts_after_feed_end_df, "name", "last_snap_id"))
        == expected_alerts
    )


@pytest.mark.parametrize("order", [(0, 2, 3, 1), (3, 2, 1, 0)])
def test_out_of_order_files_do_not_raise_false_alerts(spark, folder, inbox, order):
    for position, day in enumerate(order):
        rows = [
            make_feed_message(8 * day + n, 1, f"2024-03-0{day + 1} {3 * n:02}:00")
            for n in range(8)
        ]
        pq.write_table(make_arrow_table(POOL_FEED, rows), inbox / f"{day}.parquet")
        os.utime(inbox / f"{day}.parquet", (86_400 + position,) * 2)
    job = alerts.SilentPools(spark, folder)
    job.catch_up(job.watch(str(inbox), files_per_batch=1))
    assert job.result(as_of=at("2024-03-05 09:00")).isEmpty()


@pytest.mark.parametrize(
    "kind", [ingest.FeedIngest, reports.PoolTrends, reports.LatestPoolState]
)
def test_micro_batch_is_read_once(spark, folder, inbox, kind):
    job = kind(spark, folder)
    rows = [make_feed_message(n, 1, "2024-03-01", number=n) for n in range(5)]
    pq.write_table(make_arrow_table(POOL_FEED, rows), inbox / "feed.parquet")
    query = job.start(job.watch(str(inbox)))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)


@pytest.mark.parametrize("kind", [reports.PoolTrends, reports.LatestPoolState])
def test_micro_batch_writes_only_affected_pools(spark, folder, deliver, kind):
    job = kind(spark, folder)
    before_df = deliver(
        job, *(make_feed_message(n, 1, "2024-03-01", name=f"P{n}") for n in range(9))
    )
    after_df = deliver(job, make_feed_message(9, 2, "2024-03-02", name="P0"))
    new_files = set(after_df.inputFiles()).difference(before_df.inputFiles())
    assert (after_df.count(), spark.read.parquet(*new_files).count()) == (9, 1)


def test_file_growth_deduplicates_files_across_batches(spark, folder, deliver):
    job = reports.FileGrowth(spark, folder, headers(spark, {1: None, 2: "2024-03-01"}))
    excluded_rows = [
        make_file_row(3),
        make_file_row(1, None),
        make_file_row(1, 5, file_type="ONLINELOG"),
    ]
    deliver(
        job,
        make_file_row(1, 1, 10),
        make_file_row(2, 1, None),
        *excluded_rows,
        schema=FILE_SNAPSHOTS,
    )
    second_batch = [make_file_row(1, 1, 12), make_file_row(1, 2, 5)]
    totals_df = deliver(
        job, *second_batch, schema=FILE_SNAPSHOTS, stop_before=job.totals
    )
    assert sorted(collect_rows(totals_df)) == [
        (1, 1, None, 2, 17),
        (2, 1, at("2024-03-01"), 1, 0),
    ]

    job_with_late_header = reports.FileGrowth(spark, folder, headers(spark, {3: None}))
    assert collect_rows(job_with_late_header.result()) == [(3, 1, None, 1, 10)]


def test_large_batch_drops_string_columns_and_appends_only_new_or_larger_sizes(
    spark, folder, inbox, deliver, monkeypatch
):
    job = reports.FileGrowth(spark, folder, headers(spark, {1: None}))
    assert {dtype for _, dtype in job.prepare(job.watch(str(inbox))).dtypes} == {
        "bigint"
    }
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 1)
    for space_by_file in (
        {1: 10, 2: 20, 3: -30, 4: None},
        {1: 15, 2: 5, 4: None, 5: 100},
    ):
        rows = (
            make_file_row(1, number, space) for number, space in space_by_file.items()
        )
        totals_df = deliver(job, *rows, schema=FILE_SNAPSHOTS)
    assert collect_rows(totals_df) == [(1, 1, None, 5, 105)]
    assert job.sizes.read().count() == 6


def test_report_loader_handles_out_of_order_part_files_across_batches(
    spark, folder, inbox, deliver
):
    job = ingest.ReportFileLoader(spark, folder)
    (inbox / "report").mkdir()
    (inbox / "report/part-1.csv").write_text("footer\nDATA,,,,,\nFRA,,,,,\n")
    deliver(job)
    (inbox / "report/part-0.csv").write_text("banner\nDATA,,,,,\n")
    assert collect_rows(deliver(job), "loaded_rows", "pools") == [(3, 2)]
    assert sorted(collect_rows(job.rejects(), "line_no", "line_text")) == [
        (1, "banner"),
        (3, "footer"),
    ]


def test_report_loader_loads_file_with_old_modification_time(
    spark, folder, inbox, deliver
):
    job = ingest.ReportFileLoader(spark, folder)
    (inbox / "new.csv").write_text("NEW,,,,,\n")
    deliver(job)
    (inbox / "old.csv").write_text("OLD,,,,,\n")
    os.utime(inbox / "old.csv", (86_400, 86_400))
    assert deliver(job).count() == 2
